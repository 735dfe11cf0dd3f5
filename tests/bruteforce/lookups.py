"""Reference implementations for title detail lookups, run sequentially."""

import datetime as dt
from collections import defaultdict, deque

from tests.bruteforce.basics import (
    NUMBERED,
    Client,
    chain_pages,
    member,
    parse,
    request,
    title,
    titles,
)


def fetch_title(data, url, code):
    return Client(data).fetch(request({"url": url, "endpoint": f"v2/titles/{code}"}))


def get_watchlist_entries(data):
    return {row["entry_id"]: row for row in data["watchlist"]}.values()


def _parse_title_detail(text):
    record = member(parse(text), "data")
    return title(record, found=isinstance(record, dict))


def _get_lookup_keys(data):
    return {
        (row["url"], row["code"])
        for row in data["watchlist"]
        if row["url"] and row["code"]
    }


def enriched_watchlist(data):
    for row in get_watchlist_entries(data):
        text, outcome = None, "no_key"
        if row["url"] and row["code"]:
            text = fetch_title(data, row["url"], row["code"]).text
            outcome = "unanswered" if text is None else "unreadable"
        detail = _parse_title_detail(text)
        input_values = row["entry_id"], row["user_ref"], row["code"]
        yield *input_values, (
            "found" if detail.found else outcome
        ), detail.name, detail.kind, detail.score, detail.episodes


def cached_titles(data):
    store = {row["code"]: row for row in data["title_store"]}
    for url, code in _get_lookup_keys(data):
        row = store.get(code, {})
        source = "stale" if row else "missing"
        if row and row["updated_at"] >= dt.datetime(2025, 2, 15):
            source = "store"
        else:
            detail = _parse_title_detail(fetch_title(data, url, code).text)
            if (
                detail.valid
                and detail.code == code
                and (not row or row["updated_at"] < detail.updated_at)
            ):
                source, row = "api", vars(detail)
        yield url, code, source, *map(
            row.get, ("name", "score", "members", "updated_at")
        )


def listed_details(data):
    chain_ids_by_href = defaultdict(set)
    for chain_id, page in chain_pages(data, "numbered", NUMBERED):
        for t in titles(page.text):
            if t.valid and t.href:
                chain_ids_by_href[t.href].add(chain_id)
    for href, chain_ids in chain_ids_by_href.items():
        t = _parse_title_detail(Client(data).fetch(request({"url": href}), href).text)
        yield href, len(
            chain_ids
        ), t.found, t.code, t.episodes, t.studio_name, t.synopsis


def related_titles(data):
    depths = dict.fromkeys(_get_lookup_keys(data), 0)
    queue = deque(depths)
    while queue:
        url, code = lookup_key = queue.popleft()
        detail = _parse_title_detail(fetch_title(data, url, code).text)
        yield url, code, depths[lookup_key], detail.found, detail.name
        for related_code in filter(None, detail.related or []):
            if (url, related_code) not in depths:
                depths[url, related_code] = depths[lookup_key] + 1
                queue.append((url, related_code))
