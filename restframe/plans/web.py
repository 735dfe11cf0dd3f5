"""Jobs that extract structured data from captured web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.http import format_map_entries
from restframe.functions.text import to_integer, to_number
from restframe.operators import web
from restframe.operators.skew import greatest_per_key
from restframe.plans.tables import load_repartitioned
from restframe.storage import output_path, stage
from restframe.table import Table

_LISTED_ITEM = (
    "`@type` string, identifier string, name string, rating struct<value:double>"
)
_LISTED_TITLE = {
    "code": web.CellSpec("Code"),
    "name": web.CellSpec("Name"),
    "score": web.CellSpec(
        "Score", lambda text: F.when(text.rlike("^[0-9]"), to_number(text))
    ),
    "members": web.CellSpec(
        "Members", lambda text: to_integer(F.split(text, "[ \xa0]", 2)[0])
    ),
    "detail_url": web.CellSpec("Name", lambda link: link, part="link"),
}


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links, images, headings and titles from each captured page, with attributes and text."""
    elements_df = web.select_elements(
        _load_captures(spark, data_dir), ["a", "img", "h1", "title"]
    )
    return elements_df.withColumn("attrs", format_map_entries("attrs"))


def article_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraphs inside ``<article>`` elements, excluding menus and footers."""
    paragraphs_df = web.select_elements(
        load_repartitioned(spark, data_dir, "pages"), ["p"], inside="article"
    )
    return paragraphs_df.select("page_id", "position", "url", "text")


def page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML tables from each captured page as one row per cell."""
    cells_df = web.table_cells(_load_captures(spark, data_dir))
    return cells_df.withColumn("col_index", cells_df.col_index.try_cast("int"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each captured page's outgoing links, and whether each target has been captured."""
    links_df = web.extract_outgoing_links(
        load_repartitioned(spark, data_dir, "site_pages"), "capture_id"
    )
    return links_df.select("capture_id", "target", "n_links", "same_host", "captured")


def embedded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON-LD structured data embedded in captured pages into typed records."""
    items_df = web.extract_embedded_json(_load_captures(spark, data_dir), _LISTED_ITEM)
    return items_df.withColumnRenamed("@type", "item_type").withColumn(
        "rating", items_df.rating["value"]
    )


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the latest captured pages of each listing by following their next-page links."""
    pages_df = load_repartitioned(spark, data_dir, "site_pages")
    return web.order_listings(pages_df, "capture_id", ["fetched_at", "capture_id"])


def scraped_titles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Scrape the listings into typed rows, keep the latest per title, and quarantine incomplete rows."""
    out = out or output_path(spark, "scraped-titles")
    scraped_df = stage(
        web.scrape_rows(
            load_repartitioned(spark, data_dir, "site_pages"), _LISTED_TITLE, "code"
        )
    )
    Table(spark, f"{out}/quarantine").replace(scraped_df.where("reason IS NOT NULL"))
    order_cols = ["fetched_at", "capture_id", "table_index", "row_index"]
    latest_df = greatest_per_key(
        scraped_df.where("reason IS NULL").select(*_LISTED_TITLE, *order_cols),
        ["code"],
        order_cols,
    )
    titles_table = Table(spark, f"{out}/titles")
    titles_table.replace(latest_df.select(*_LISTED_TITLE, "capture_id"))
    return titles_table.read()


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "site_pages").select(
        "capture_id", "html"
    )
