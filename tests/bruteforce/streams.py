"""Expected final output of each streaming job, computed in batch over the full input table."""

import datetime as dt
import hashlib
from itertools import count
from statistics import fmean
from typing import NamedTuple

from tests.bruteforce.basics import (
    KEYSET,
    Client,
    Dataset,
    chain_pages,
    group,
    integer,
    member,
    with_cursor,
    records,
    request,
    string,
    time,
    titles,
    token,
    whole,
)
from tests.bruteforce.landing import inferred_table
from tests.bruteforce.lookups import get_watchlist_entries, fetch_title


class _Event(NamedTuple):
    event_id: str
    ts: dt.datetime
    user: str
    code: str
    type: str
    rating: int


def _parse_events(data):
    parsers = (string, time, string, string, string, whole)
    for row in data["feed_pages"]:
        for record in records(row["value"]) or []:
            event = _Event(
                *(
                    parser(member(record, field))
                    for parser, field in zip(parsers, _Event._fields)
                )
            )
            if event.event_id and event.ts:
                yield event, row["received_at"]


def page_versions(data):
    for feed_id, page_no, text in {
        (r["feed_id"], r["page_no"], r["value"]) for r in data["feed_pages"]
    }:
        page_records = records(text)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield feed_id, page_no, digest, (
            None if page_records is None else len(page_records)
        )


def feed_progress(data):
    for feed_id, rows in group(data["feed_pages"], lambda row: row["feed_id"]).items():
        received_pages = {
            r["page_no"]
            for r in rows
            if r["page_no"] > 0 and records(r["value"]) is not None
        }
        committed_page = next(
            page_no for page_no in count() if page_no + 1 not in received_pages
        )
        max_page = max(received_pages, default=0)
        yield feed_id, committed_page, max_page, max_page - len(received_pages), max(
            r["received_at"] for r in rows
        )


def distinct_events(data):
    return {event for event, _ in _parse_events(data)}


def hourly_event_counts(data):
    on_time_events = {
        e
        for e, received_at in _parse_events(data)
        if abs(e.ts - received_at) <= dt.timedelta(hours=1)
    }
    hourly_groups = group(
        on_time_events,
        lambda e: (e.ts.replace(minute=0, second=0, microsecond=0), e.type),
    )
    for key, events in hourly_groups.items():
        ratings = [event.rating for event in events if event.rating is not None]
        yield *key, len(events), fmean(ratings) if ratings else None


def current_ratings(data):
    changes = [
        e
        for e in distinct_events(data)
        if e.user
        and e.code
        and (e.type == "unrate" or (e.type == "rate" and e.rating is not None))
    ]
    for key, events in group(changes, lambda event: (event.user, event.code)).items():
        latest = max(
            events, key=lambda e: (e.ts, e.event_id, e.type == "unrate", e.rating or 0)
        )
        if latest.type == "rate":
            yield *key, latest.rating, latest.ts, latest.event_id


def looked_up_watchlist(data):
    for row in get_watchlist_entries(data):
        if row["url"] and row["code"]:
            fetch = fetch_title(data, row["url"], row["code"])
            yield row["entry_id"], row["code"], row["added_at"], len(
                fetch.tries
            ), fetch.status, fetch.text


def resumed_keyset_titles(data):
    for chain_id, page in chain_pages(data, "keyset", KEYSET):
        for title in titles(page.text):
            yield chain_id, page.index, title.position, title.seq, title.code, title.updated_at


def announced_pages(data):
    appended_pages = {}
    for run_no, responses in sorted(
        group(data["growing_responses"], lambda row: row["run_no"]).items()
    ):
        run_data = Dataset(data.folder, responses=responses)
        for row in data["growing_requests"]:

            def fetch_page(page_no, run_data=run_data, row=row):
                return (
                    Client(run_data)
                    .fetch(with_cursor(request(row), "params", "page", str(page_no)))
                    .text
                )

            total_pages = integer(token(fetch_page(1), "$.pagination.total_pages")) or 0
            for page_no in range(1, total_pages + 1):
                if (text := fetch_page(page_no)) is not None:
                    appended_pages.setdefault(
                        (row["chain_id"], page_no), (run_no, total_pages, text)
                    )
    return [(*key, *values) for key, values in appended_pages.items()]


def growing_inferred_table(data):
    return inferred_table(data)
