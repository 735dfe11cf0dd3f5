"""Extract elements, table cells, links, embedded JSON and paginated listings from web pages.

Every operator takes a DataFrame with an ``html`` column; those that resolve links also need ``url``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from restframe.functions import html
from restframe.functions.json import (
    as_type,
    json_at,
    cast_lenient_fields,
    to_lenient_type,
    parse_json,
)
from restframe.functions.text import full_match
from restframe.functions.urls import url_host
from restframe.operators.links import follow_links
from restframe.operators.skew import greatest_per_key, skew_join
from restframe.storage import checkpoint

_REL_NEXT = r"(?i)(\A|[\t\n\f\r ])next([\t\n\f\r ]|\z)"


class CellSpec(NamedTuple):
    """The source of a scraped column: the ``text`` or ``link`` of the cell under ``heading``."""

    heading: str
    read: Callable[[Column], Column] = lambda text: F.nullif(text, F.lit(""))
    part: str = "text"


def select_elements(
    pages: DataFrame, tags: Collection[str], inside: str | None = None
) -> DataFrame:
    """Return one row per matching HTML element, with its ``position``, ``tag``, ``attrs`` and ``text``."""
    return _explode(pages, html.elements("html", tags, inside), "position")


def table_cells(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per HTML table cell."""
    return _explode(pages, html.extract_table_cells("html"))


def scrape_rows(
    pages: DataFrame, columns: Mapping[str, CellSpec], key: str
) -> DataFrame:
    """Extract the HTML table rows that contain the ``key`` cell, and parse them into typed ``columns``.

    Adds ``table_index``, ``row_index`` and a ``reason``: ``missing_cell`` if any other requested cell is
    missing, ``empty_key`` if the key is null, and null otherwise. The source column order doesn't matter.
    """
    headings = list(dict.fromkeys(spec.heading for spec in columns.values()))
    table_rows = _explode(pages, html.extract_rows_by_headings("html", "url", headings))
    cells = {
        name: F.col("cells")[headings.index(spec.heading)]
        for name, spec in columns.items()
    }
    typed_columns = {
        name: spec.read(cells[name][spec.part]) for name, spec in columns.items()
    }
    reason = F.when(F.exists("cells", lambda cell: cell.isNull()), "missing_cell").when(
        F.isnull(key), "empty_key"
    )
    return (
        table_rows.where(cells[key].isNotNull())
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("cells")
    )


def extract_embedded_json(
    pages: DataFrame, schema: StructType | str, media_type: str = "application/ld+json"
) -> DataFrame:
    """Return one row per JSON object in each page's scripts of ``media_type``, parsed with ``schema``.

    ``script_index`` is the position among the matching scripts, and ``item_index`` the position within
    a script that contains an array.
    """

    def matches_media_type(script: Column) -> Column:
        return full_match(
            F.try_element_at(script.attrs, F.lit("type")), rf"(?i)\Q{media_type}\E"
        )

    passthrough_columns = [name for name in pages.columns if name != "html"]
    scripts = _explode(
        pages,
        F.filter(html.elements("html", ["script"]), matches_media_type),
        "script_index",
    )
    schema = as_type(schema)
    json_object, json_array = (
        json_at("_document", "$", to_lenient_type(t))
        for t in (schema, ArrayType(schema))
    )
    items = F.posexplode(F.coalesce(json_array, F.array(json_object))).alias(
        "item_index", "_item"
    )
    return (
        scripts.withColumn("_document", parse_json("text"))
        .select(*passthrough_columns, "script_index", items)
        .where("_item IS NOT NULL")
        .select(
            *passthrough_columns,
            "script_index",
            "item_index",
            *cast_lenient_fields("_item", schema),
        )
    )


def extract_outgoing_links(pages: DataFrame, key: str) -> DataFrame:
    """List each page's distinct HTTP link targets, ready to be fetched.

    Each row has the number of links to the target (``n_links``), whether it is on the ``same_host``,
    and whether it is already ``captured`` in ``pages``.
    """
    links = _explode(
        pages.select(key, "url", "html"), html.links("html", "url", ["a"], "href")
    )
    same_host = url_host("target").eqNullSafe(url_host("url")).alias("same_host")
    targets = (
        links.where(F.col("target").rlike(r"\Ahttps?://"))
        .groupBy(key, "target", same_host)
        .agg(F.count("*").cast("int").alias("n_links"))
    )
    captured_urls = pages.select(
        F.col("url").alias("target"), F.lit(True).alias("captured")
    ).distinct()
    return skew_join(targets, captured_urls, "target", "left").fillna(
        {"captured": False}
    )


def extract_image_urls(pages: DataFrame) -> DataFrame:
    """List each distinct ``image_url`` with the number of pages that reference it (``n_captures``)."""
    sources = F.array_distinct(html.links("html", "url", ["img"], "src")["target"])
    image_urls = pages.select(sources.alias("sources")).select(
        F.explode("sources").alias("image_url")
    )
    return image_urls.groupBy("image_url").agg(F.count("*").alias("n_captures"))


def order_listings(
    pages: DataFrame, key: str, recency_columns: Sequence[str]
) -> DataFrame:
    """Order the pages of each listing by following their ``rel="next"`` links.

    Uses the latest capture of each URL according to ``recency_columns``. A listing starts at a page with
    no incoming next link. Returns ``start_url``, ``page_index``, ``url`` and the capture's ``key``.
    """
    candidate_links = html.links("html", "url", ["a", "link"], "href")
    next_url = F.get(
        F.filter(candidate_links, lambda link: link.rel.rlike(_REL_NEXT)), 0
    )["target"]
    # Extract links before deduplicating: parsing outdated captures is cheaper than shuffling all the HTML.
    page_links = pages.select(*{"url", key, *recency_columns}, next_url.alias("next"))
    latest_pages = checkpoint(
        greatest_per_key(page_links, ["url"], recency_columns).selectExpr(
            "url AS node", key, "next"
        )
    )

    links = latest_pages.where("next IS NOT NULL").select("node", "next")
    start_pages = latest_pages.join(
        links.selectExpr("next AS node").distinct(), "node", "anti"
    )
    return skew_join(follow_links(start_pages, links), latest_pages, "node").selectExpr(
        "start AS start_url", "int(hop) AS page_index", "node AS url", key
    )


def _explode(
    pages: DataFrame, structs: Column, index_column: str | None = None
) -> DataFrame:
    """Explode ``structs``, replacing ``html`` with each struct's fields and an optional ``index_column``."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    exploded = pages.select(*passthrough_columns, structs.alias("_found")).select(
        *passthrough_columns,
        F.posexplode("_found").alias(index_column or "_index", "_found"),
    )
    return exploded.select(
        *passthrough_columns, *filter(None, [index_column]), "_found.*"
    )
