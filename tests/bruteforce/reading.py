"""Brute-force reference implementations of the jobs that read from the named data source."""

from statistics import fmean

from tests.bruteforce.basics import (
    CURSOR,
    NUMBERED,
    Client,
    chain_pages,
    group,
    request,
    titles,
)

_MAIN_URL = "https://api.mainshelf.example"


def _first_page_request(url):
    return request({"url": url, "endpoint": "v2/titles", "params": {"page": "1"}})


def main_catalogue_pages(data):
    fetches = Client(data, connect_ms=5000, read_ms=3000).follow(
        _first_page_request(_MAIN_URL), *NUMBERED, budget=800
    )
    return [(fetch.text,) for fetch in fetches if fetch.outcome == "page"]


def streamed_catalogue_pages(data):
    return [
        (page.text,)
        for page in Client(data).pages(_first_page_request(_MAIN_URL), *NUMBERED)
    ]


def titles_by_kind(data):
    all_titles = [
        title for (text,) in streamed_catalogue_pages(data) for title in titles(text)
    ]
    for kind, kind_titles in group(all_titles, lambda title: title.kind).items():
        members = [title.members for title in kind_titles if title.members is not None]
        scores = [title.score for title in kind_titles if title.score is not None]
        codes = {title.code for title in kind_titles if title.code}
        aggregates = sum(members) if members else None, (
            fmean(scores) if scores else None
        )
        yield kind, len(kind_titles), len(codes), *aggregates


def all_numbered_pages(data):
    for url in {row["url"] for row in data.starts("numbered") if row["url"]}:
        yield from (
            (page.text,)
            for page in Client(data).pages(_first_page_request(url), *NUMBERED)
        )


def cursor_pages_from_sql(data):
    return [
        (chain_id, page.index, page.cursor, page.text)
        for chain_id, page in chain_pages(data, "cursor", CURSOR)
    ]
