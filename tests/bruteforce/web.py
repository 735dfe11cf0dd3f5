"""Reference implementations of the scraping jobs, using the standard library's HTML parser and URL resolver."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import takewhile
from types import SimpleNamespace
from urllib.parse import urldefrag, urljoin, urlsplit

from tests.bruteforce.basics import group, integer, member, number, parse, string


class _TagParser(HTMLParser):
    """Parse HTML into a flat list of tags, each with its trailing text. Truncated tags are ignored."""

    def __init__(self, html):
        super().__init__()
        self.tags = [SimpleNamespace(name="", attrs={}, after="")]
        self.feed(html or "")
        if self.cdata_elem:
            self.handle_data(re.sub(r"(?is)</(script|style)[\s/].*", "", self.rawdata))
        elif not re.match(r"<([a-zA-Z!?]|/.)", self.rawdata, re.S):
            self.close()

    def handle_starttag(self, tag, attrs):
        unique_attrs = {name: value or "" for name, value in reversed(attrs)}
        self.tags.append(SimpleNamespace(name=tag, attrs=unique_attrs, after=""))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.handle_starttag(f"/{tag}", [])

    def handle_data(self, data):
        self.tags[-1].after += data


def _normalize_text(tags):
    text = "".join(tag.after for tag in tags if tag.name not in ("script", "style"))
    return re.sub(r"[ \t\n\f\r]+", " ", text).strip(" ")


def _text_until(tags, start, *stop_tags):
    return _normalize_text(
        [
            tags[start],
            *takewhile(lambda tag: tag.name not in stop_tags, tags[start + 1 :]),
        ]
    )


def extract_link_targets(row, tag_names, attribute):
    def resolve_url(base_url, link):
        return urldefrag(urljoin(base_url, link.strip(" \t\n\f\r"))).url

    tags = _TagParser(row["html"]).tags
    base_hrefs = [
        tag.attrs["href"] for tag in tags if tag.name == "base" and "href" in tag.attrs
    ]
    base_url = resolve_url(row["url"], base_hrefs[0]) if base_hrefs else row["url"]
    link_attrs = (
        tag.attrs for tag in tags if tag.name in tag_names and attribute in tag.attrs
    )
    return [(resolve_url(base_url, attrs[attribute]), attrs) for attrs in link_attrs]


def page_elements(data):
    for row in data["site_pages"]:
        tags = _TagParser(row["html"]).tags
        selected_tags = [
            (i, tag)
            for i, tag in enumerate(tags)
            if tag.name in ("a", "img", "h1", "title")
        ]
        for position, (index, tag) in enumerate(selected_tags):
            attrs = [f"{name}={value}" for name, value in sorted(tag.attrs.items())]
            text = (
                ""
                if tag.name == "img"
                else _text_until(tags, index, tag.name, f"/{tag.name}")
            )
            yield row["capture_id"], position, tag.name, attrs, text


def article_paragraphs(data):
    for row in data["pages"]:
        tags = _TagParser(row["html"]).tags
        depth = 0
        position = 0
        for index, tag in enumerate(tags):
            depth = max(0, depth + {"article": 1, "/article": -1}.get(tag.name, 0))
            if tag.name == "p" and depth:
                text = _text_until(tags, index, "p", "/p", "/article")
                yield row["page_id"], position, row["url"], text
                position += 1


def _split_table_rows(tags):
    """Split the tags after a table's start tag into rows of cells, where each cell is a list of tags."""
    rows, row, cell, depth = [], None, [], 0
    for tag in tags:
        if not depth and tag.name == "/table":
            break
        if not depth and tag.name.lstrip("/") in ("tr", "td", "th"):
            cell = []
            if tag.name == "tr":
                rows.append(row := [])
            elif tag.name == "/tr":
                row = None
            elif tag.name in ("td", "th") and row is not None:
                row.append(cell)
        cell.append(tag)
        depth += {"table": 1, "/table": -1}.get(tag.name, 0)
    return rows


def _extract_table_cells(data):
    def index_by_column(row):
        colspans = [max(integer(cell[0].attrs.get("colspan")) or 1, 1) for cell in row]
        return {sum(colspans[:index]): cell for index, cell in enumerate(row)}

    for page in data["site_pages"]:
        tags = _TagParser(page["html"]).tags
        for table_index, start in enumerate(
            i for i, tag in enumerate(tags) if tag.name == "table"
        ):
            rows = _split_table_rows(tags[start + 1 :])
            for row_index, row in enumerate(rows):
                has_header = row_index and all(cell[0].name == "th" for cell in rows[0])
                headers = {
                    i: _normalize_text(cell)
                    for i, cell in index_by_column(rows[0]).items()
                    if has_header
                }
                for column_index, cell in index_by_column(row).items():
                    cell_key = page["capture_id"], table_index, row_index, column_index
                    yield *cell_key, cell[0].name == "th", headers.get(
                        column_index
                    ), _normalize_text(cell), cell


def page_tables(data):
    return [cell[:-1] for cell in _extract_table_cells(data)]


def scraped_titles(data):
    pages = {page["capture_id"]: page for page in data["site_pages"]}
    latest = {}
    links = {
        (key, attrs["href"]): url
        for key, page in pages.items()
        for url, attrs in extract_link_targets(page, ["a"], "href")
    }
    rows = group(
        _extract_table_cells(data),
        lambda cell: (pages[cell[0]]["fetched_at"], *cell[:3]),
    )
    for (_, capture_id, *_), cells in sorted(rows.items()):
        by_header = {cell[5]: cell for cell in reversed(cells)}
        if {"Code", "Name", "Score", "Members"} <= by_header.keys() and by_header[
            "Code"
        ][6]:
            code, name, score, members = (
                by_header[header][6] for header in ("Code", "Name", "Score", "Members")
            )
            hrefs = (
                tag.attrs["href"]
                for tag in by_header["Name"][7]
                if tag.name == "a" and "href" in tag.attrs
            )
            score = float(score) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", score) else None
            members = integer(re.split("[ \xa0]", members)[0])
            latest[code] = (
                code,
                name or None,
                score,
                members,
                links.get((capture_id, next(hrefs, None))),
                capture_id,
            )
    return latest.values()


def page_links(data):
    captured_urls = {row["url"] for row in data["site_pages"]}
    for row in data["site_pages"]:
        for target, count in Counter(
            target for target, _ in extract_link_targets(row, ["a"], "href")
        ).items():
            if target.startswith(("http://", "https://")):
                same_host = (
                    urlsplit(target).netloc.lower()
                    == urlsplit(row["url"]).netloc.lower()
                )
                yield row[
                    "capture_id"
                ], target, count, same_host, target in captured_urls


def embedded_items(data):
    for row in data["site_pages"]:
        json_ld_blocks = [
            parse(tag.after)
            for tag in _TagParser(row["html"]).tags
            if tag.name == "script"
            and tag.attrs.get("type", "").lower() == "application/ld+json"
        ]
        for block_index, block in enumerate(json_ld_blocks):
            for item_index, item in enumerate(
                block if isinstance(block, list) else [block]
            ):
                if isinstance(item, dict):
                    text_fields = (
                        string(item.get(name))
                        for name in ("@type", "identifier", "name")
                    )
                    rating = number(member(item, "rating", "value"))
                    yield row[
                        "capture_id"
                    ], block_index, item_index, *text_fields, rating


def listing_pages(data):
    latest_captures, next_urls = {}, {}
    for url, rows in group(data["site_pages"], lambda row: row["url"]).items():
        latest_captures[url] = max(
            rows, key=lambda row: (row["fetched_at"], row["capture_id"])
        )
        links = extract_link_targets(latest_captures[url], ["a", "link"], "href")
        next_links = (
            target
            for target, attrs in links
            if "next" in attrs.get("rel", "").lower().split()
        )
        next_urls[url] = next(next_links, None)
    for start_url in set(latest_captures) - set(next_urls.values()):
        url, visited = start_url, set()
        while url in latest_captures and url not in visited:
            yield start_url, len(visited), url, latest_captures[url]["capture_id"]
            visited.add(url)
            url = next_urls[url]
