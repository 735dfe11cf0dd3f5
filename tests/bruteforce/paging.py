"""Brute-force reference implementations of the pagination jobs, fetching one page chain at a time."""

import datetime as dt

from tests.bruteforce import landing
from tests.bruteforce.basics import (
    CURSOR,
    KEYSET,
    NUMBERED,
    Client,
    token_paging_rule,
    chain_pages,
    group,
    integer,
    increment_token,
    with_cursor,
    records,
    request,
    time,
    titles,
    token,
)


def _has_more(text):
    return token(text, "$.more") == "true"


def _get_page_rows(data, style, rule):
    return [
        (chain_id, p.index, p.cursor, p.text)
        for chain_id, p in chain_pages(data, style, rule)
    ]


def cursor_pages(data):
    for chain_id, page in chain_pages(data, "cursor", CURSOR):
        yield chain_id, page.index, page.cursor, page.final_url, page.status, len(
            page.tries
        ), page.text


def counted_pages(data):
    def make_counter_rule(param_name, path, threshold, step):
        def has_next(text):
            return (integer(token(text, path)) or 0) > threshold

        return (
            "params",
            param_name,
            has_next,
            lambda cursor, _: increment_token(cursor, step),
        )

    yield from _get_page_rows(
        data, "offset", make_counter_rule("offset", "$.data.length()", 0, 5)
    )
    yield from _get_page_rows(
        data, "countdown", make_counter_rule("page", "$.page", 1, -1)
    )


def keyset_pages(data):
    for chain_id, page in chain_pages(data, "keyset", KEYSET):
        yield chain_id, page.index, page.cursor, token(
            page.text, "$.data[-1].seq"
        ), page.text


def computed_cursor_pages(data):
    yield from _get_page_rows(
        data,
        "computed",
        ("params", "mark", _has_more, lambda cursor, _: (cursor or "") + "x"),
    )
    yield from _get_page_rows(
        data, "scroll", ("params", "mark", _has_more, lambda cursor, _: cursor or "")
    )


def relocated_cursor_pages(data):
    for location in ("headers", "form", "cookies"):
        for chain_id, page in chain_pages(
            data, f"cursor_{location}", token_paging_rule("$.next", location, "cursor")
        ):
            yield chain_id, page.index, location, page.cursor, sorted(
                page.sent[location]
            ), page.text


def linked_pages(data):
    for chain_id, page in chain_pages(
        data, "link", token_paging_rule("$.links.next", "endpoint", None)
    ):
        yield chain_id, page.index, page.final_url, page.text


def pages_since_sync(data):
    def get_oldest_timestamp(text):
        return token(text, "$.data[-1].updated_at")

    def is_recent(text):
        return (time(get_oldest_timestamp(text)) or dt.datetime.min) >= dt.datetime(
            2025, 3, 1
        )

    for chain_id, page in chain_pages(
        data, "numbered", ("params", "page", is_recent, NUMBERED[3])
    ):
        yield chain_id, page.index, get_oldest_timestamp(page.text), is_recent(
            page.text
        ), page.text


def compound_cursor_pages(data):
    def get_cursor_parts(text):
        return [token(text, f"$.data[-1].{name}") for name in ("updated_at", "code")]

    def has_next(text):
        return _has_more(text) and "null" not in get_cursor_parts(text)

    return _get_page_rows(
        data,
        "compound",
        ("params", "after", has_next, lambda _, t: "|".join(get_cursor_parts(t))),
    )


def retried_pages(data):
    outcome_labels = {"page": "ok", "failed": "gave_up", "unanswered": "unanswered"}
    for row in data.starts("numbered"):
        for fetch in Client(data).follow(request(row), *NUMBERED, limit=4):
            error_codes = [
                attempt.status for attempt in fetch.tries if attempt.outcome == "failed"
            ]
            yield row["chain_id"], fetch.index, outcome_labels[fetch.outcome], len(
                fetch.tries
            ), error_codes, fetch.text


def budgeted_chains(data):
    for row in data.starts("cursor"):
        client = Client(data)
        fetches = client.follow(request(row), *CURSOR, budget=5)
        texts = [fetch.text for fetch in fetches if fetch.outcome == "page"]
        budget_exhausted = client.end == "budget"
        yield (
            row["chain_id"],
            sum(len(fetch.tries) for fetch in fetches),
            len(texts),
            sum(len(records(text) or []) for text in texts),
            budget_exhausted,
            client.pending if budget_exhausted else None,
        )


def page_ranges(data):
    for row in data.starts("numbered"):
        first_page = Client(data).fetch(request(row)).text
        if first_page is None:
            continue
        yield row["chain_id"], 1, first_page
        for page_no in range(
            2, (integer(token(first_page, "$.pagination.total_pages")) or 0) + 1
        ):
            text = (
                Client(data)
                .fetch(with_cursor(request(row), "params", "page", str(page_no)))
                .text
            )
            if text is not None:
                yield row["chain_id"], page_no, text


def signed_in_pages(data):
    for row in data.starts("login"):
        client = Client(data)
        access_token = token(client.fetch(request(row)).text, "$.access")
        if access_token not in ("null", ""):
            first_request = request(row, method="GET", endpoint="v2/titles", form=None)
            first_request = with_cursor(
                first_request, "headers", "authorization", f"Bearer {access_token}"
            )
            for page in client.pages(first_request, *CURSOR):
                yield row["chain_id"], page.index, page.text


def resumed_pages(data):
    checkpoints = group(
        data["saved_cursors"], lambda checkpoint: checkpoint["chain_id"]
    )
    for row in data.starts("cursor"):
        checkpoint = max(
            checkpoints[row["chain_id"]],
            key=lambda c: (c["saved_at"], c["save_id"]),
            default=None,
        )
        first_request, offset = request(row), 0
        if checkpoint and checkpoint["next_cursor"] is None:
            continue
        if checkpoint:
            first_request = with_cursor(
                first_request, "params", "cursor", checkpoint["next_cursor"]
            )
            offset = checkpoint["next_page_index"]
        for page in Client(data).pages(first_request, *CURSOR):
            yield row["chain_id"], offset + page.index, page.cursor, bool(
                checkpoint
            ), page.text


def _sync_chains(data):
    watermarks = landing.high_water_marks(data)
    for row in data.starts("numbered"):
        watermark = watermarks.get(row["chain_id"])

        def is_last_page(text, watermark=watermark):
            past_watermark = watermark and any(
                title.valid and title.updated_at < watermark for title in titles(text)
            )
            return records(text) is not None and (
                past_watermark or not NUMBERED[2](text)
            )

        rule = (
            "params",
            "page",
            lambda text: records(text) is not None and not is_last_page(text),
            NUMBERED[3],
        )
        pages = Client(data).pages(request(row), *rule)
        fetched = (
            title
            for page in pages
            for title in titles(page.text, place=(row["chain_id"], page.index))
        )
        changes = [
            title
            for title in fetched
            if title.valid and (not watermark or title.updated_at >= watermark)
        ]
        yield row["chain_id"], watermark, len(pages), bool(pages) and is_last_page(
            pages[-1].text
        ), changes


def synced_titles(data):
    stored_times = {row["code"]: row["updated_at"] for row in data["title_store"]}
    for chain_id, watermark, page_count, finished, changes in _sync_chains(data):
        newer_codes = {
            t.code
            for t in changes
            if t.code not in stored_times or stored_times[t.code] < t.updated_at
        }
        new_watermark = (
            max(t.updated_at for t in changes) if finished and changes else watermark
        )
        yield chain_id, watermark, page_count, finished, len(
            {t.code for t in changes}
        ), len(newer_codes), new_watermark


def synced_store(data):
    store = {row["code"]: (*row.values(), False) for row in data["title_store"]}
    changes = [title for chain in _sync_chains(data) for title in chain[-1]]
    for t in sorted(changes, key=lambda t: (t.place, t.position), reverse=True):
        if t.code not in store or store[t.code][5] < t.updated_at:
            store[t.code] = (
                t.code,
                t.name,
                t.kind,
                t.score,
                t.members,
                t.updated_at,
                t.deleted,
            )
    return [row[:-1] for row in store.values() if not row[-1]]
