"""Extract arrays of elements, links and table cells from an HTML column.

Each document is parsed in one pass within its partition, so no markup is shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column

from restframe.functions.arrow import map_values
from restframe.functions.markup import Markup
from restframe.functions.text import ColumnOrName
from restframe.functions.urls import resolve_url
from restframe.protocol.tokens import MAX_LONG, parse_integer

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_BOUNDARY_TAGS = frozenset("td th tr /td /th /tr /table".split())


def elements(
    html: ColumnOrName, tags: Collection[str], inside: str | None = None
) -> Column:
    """Extract the ``tag``, ``attrs`` and ``text`` of each element named in ``tags``, in document order.

    If ``inside`` is set, only elements nested in that tag match. An element's text ends at the next tag
    with the same name, or at the end of ``inside``. Script and style elements return their raw source.
    """
    tag_names = frozenset(tag.lower() for tag in tags)
    return map_values(
        partial(_parse_elements, tag_names, inside and inside.lower()),
        "array<struct<tag:string, attrs:map<string,string>, text:string>>",
        html,
    )


def links(
    html: ColumnOrName, url: ColumnOrName, tags: Collection[str], attribute: str
) -> Column:
    """Extract the absolute ``target`` URL and ``rel`` of each tag in ``tags`` that has ``attribute``."""
    tag_names = frozenset(tag.lower() for tag in tags)
    parse = partial(_parse_links, tag_names, attribute.lower())
    return map_values(parse, "array<struct<target:string, rel:string>>", html, url)


def extract_table_cells(html: ColumnOrName) -> Column:
    """Extract every table cell with its position, column heading and text."""
    return map_values(
        _parse_table_cells,
        "array<struct<table_index:int, row_index:int, col_index:bigint, is_header:boolean, "
        "heading:string, text:string>>",
        html,
    )


def extract_rows_by_headings(
    html: ColumnOrName, url: ColumnOrName, headings: Sequence[str]
) -> Column:
    """Extract the table rows that have a cell under any of ``headings``, with ``cells`` in that order.

    Each cell holds its ``text`` and the absolute URL of its first ``link``. Missing cells are null.
    If a heading is duplicated, the first occurrence is used.
    """
    return map_values(
        partial(_parse_rows_by_headings, tuple(headings)),
        "array<struct<table_index:int, row_index:int, cells:array<struct<text:string, link:string>>>>",
        html,
        url,
    )


def _parse_elements(tags: frozenset[str], inside: str | None, html: str) -> list[tuple]:
    page = Markup(html)
    ends = {}
    open_tags = {}
    depth = 0
    container_end_tag = inside and f"/{inside}"
    for index, name in enumerate(page.names):
        if (start := open_tags.pop(name.lstrip("/"), None)) is not None:
            ends[start] = index
        if name in tags and (depth or not inside):
            ends[index], open_tags[name] = len(page.names), index
        if name == inside:
            depth += 1
        elif name == container_end_tag and depth:
            depth -= 1
            ends.update(dict.fromkeys(open_tags.values(), index))
            open_tags.clear()

    def get_content(start: int) -> str:
        if page.names[start] in ("script", "style"):
            return page.source(start)
        return "" if page.names[start] in _VOID_TAGS else page.text(start, ends[start])

    return [
        (page.names[start], page.attributes(start), get_content(start))
        for start in ends
    ]


def _get_base_url(page: Markup, url: str | None) -> str:
    href = _find_first_href(page, "base", range(len(page.names)))
    return url or "" if href is None else resolve_url(url or "", href)


def _find_first_href(page: Markup, tag_name: str, tags: range) -> str | None:
    tag_attrs = (
        page.attributes(index) for index in tags if page.names[index] == tag_name
    )
    return next((attrs["href"] for attrs in tag_attrs if "href" in attrs), None)


def _parse_links(
    tags: frozenset[str], attribute: str, html: str, url: str | None
) -> list[tuple]:
    page = Markup(html)
    base_url = _get_base_url(page, url)
    tag_attrs = (
        page.attributes(index) for index, name in enumerate(page.names) if name in tags
    )
    return [
        (resolve_url(base_url, attrs[attribute]), attrs.get("rel"))
        for attrs in tag_attrs
        if attribute in attrs
    ]


@dataclass
class _Table:
    rows: list[list[int]] = field(default_factory=list)
    in_row: bool = False
    open_cell: int | None = None


class _Cell(NamedTuple):
    table_index: int
    row_index: int
    col_index: int
    is_header: bool
    heading: str | None
    text: str
    tags: range


def _parse_table_cells(html: str) -> list[tuple]:
    return [cell[:-1] for cell in _read_cells(Markup(html))]


def _parse_rows_by_headings(
    headings: tuple[str, ...], html: str, url: str | None
) -> list[tuple]:
    page, rows = Markup(html), {}
    base_url = _get_base_url(page, url)
    for cell in _read_cells(page):
        if cell.heading in headings:
            href = _find_first_href(page, "a", cell.tags)
            content = cell.text, None if href is None else resolve_url(base_url, href)
            rows.setdefault((cell.table_index, cell.row_index), {}).setdefault(
                cell.heading, content
            )
    return [
        (*row_key, list(map(cells.get, headings))) for row_key, cells in rows.items()
    ]


def _read_cells(page: Markup) -> Iterator[_Cell]:
    tables, ends = _find_cells(page)
    for table_index, table in enumerate(tables):
        headings = {}
        for row_index, row in enumerate(table.rows):
            column, texts = 0, {}
            for start in row:
                end = ends.get(start, len(page.names))
                is_header = page.names[start] == "th"
                text = texts[column] = page.text(start, end)
                yield _Cell(
                    table_index,
                    row_index,
                    column,
                    is_header,
                    headings.get(column),
                    text,
                    range(start, end),
                )
                colspan = parse_integer(page.attributes(start).get("colspan")) or 1
                column = min(column + max(colspan, 1), MAX_LONG)
            if row_index == 0 and all(page.names[start] == "th" for start in row):
                headings = texts


def _find_cells(page: Markup) -> tuple[list[_Table], dict[int, int]]:
    """Group the cells' start tags by table and row, and find the tag at which each cell ends."""
    tables, table_stack, ends = [], [], {}
    for index, name in enumerate(page.names):
        if name == "table":
            tables.append(_Table())
            table_stack.append(tables[-1])
        elif table_stack and name in _CELL_BOUNDARY_TAGS:
            table = table_stack.pop() if name == "/table" else table_stack[-1]
            if table.open_cell is not None:
                ends[table.open_cell], table.open_cell = index, None
            if name == "tr":
                table.rows.append([])
            if name in ("tr", "/tr"):
                table.in_row = name == "tr"
            elif name in ("td", "th") and table.in_row:
                table.rows[-1].append(index)
                table.open_cell = index
    return tables, ends
