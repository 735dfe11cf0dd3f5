"""Jobs that follow one pagination chain per input row, covering each pagination style."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.http import entry_names
from restframe.functions.json import json_token
from restframe.functions.text import to_time
from restframe.operators.chains import (
    fetch_page_ranges,
    latest_cursors,
    resume_chains,
    sign_in,
    spend_budget,
)
from restframe.operators.snapshots import high_water_marks
from restframe.operators.sync import IncrementalSync
from restframe.plans import catalogue
from restframe.plans.catalogue import BY_CURSOR, BY_PAGE_NUMBER, STORED_FIELDS, TITLE
from restframe.plans.tables import (
    api_or_recording,
    load,
    load_repartitioned,
    start_requests,
)
from restframe.protocol.settings import Paging
from restframe.protocol.tokens import MISSING
from restframe.sources.api import (
    UNLIMITED_RETRY_POLICY,
    AnyPaging,
    Api,
    ExpressionPaging,
    Keep,
    PagingChoice,
)
from restframe.storage import output_path
from restframe.table import Table

LAST_SYNC = "2025-03-01T00:00:00Z"


def cursor_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate every opaque-cursor chain, and return its pages with their request metadata."""
    pages_df = _pages(spark, data_dir, api, "cursor", BY_CURSOR).withColumnRenamed(
        "tries", "attempts"
    )
    return pages_df.select(
        "chain_id", "page_index", "cursor", "request_url", "status", "attempts", "value"
    )


def counted_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate with a fixed step, using ascending offsets or descending page numbers."""
    paging_by_style = {
        "offset": catalogue.BY_OFFSET,
        "countdown": catalogue.BY_DESCENDING_PAGE,
    }
    return _pages_by_style(spark, data_dir, api, paging_by_style).select(
        "chain_id", "page_index", "cursor", "value"
    )


def keyset_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Fetch pages with keyset pagination, starting each request after the last key received."""
    pages_df = _pages(spark, data_dir, api, "keyset", catalogue.BY_KEYSET).fillna(
        {"token": MISSING}
    )
    return pages_df.select("chain_id", "page_index", "cursor", "token", "value")


def computed_cursor_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate with a cursor computed from the previous one, or with a constant scroll cursor."""
    paging_by_style = {
        "computed": catalogue.BY_COMPUTED_CURSOR,
        "scroll": catalogue.BY_SCROLL,
    }
    return _pages_by_style(spark, data_dir, api, paging_by_style).select(
        "chain_id", "page_index", "cursor", "value"
    )


def relocated_cursor_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate APIs that take their cursor in a header, a form field or a cookie."""
    locations = ("headers", "form", "cookies")
    paging_by_style = {
        f"cursor_{loc}": replace(BY_CURSOR, cursor_in=loc) for loc in locations
    }
    cursor_in = F.substring_index("style", "_", -1)
    existing_names = F.coalesce(
        *(F.when(cursor_in == loc, entry_names(loc)) for loc in locations), F.array()
    )
    added_names = F.when(
        F.isnotnull("cursor"), F.lit([BY_CURSOR.cursor_name])
    ).otherwise(F.array())
    return _pages_by_style(spark, data_dir, api, paging_by_style).select(
        "chain_id",
        "page_index",
        cursor_in.alias("cursor_in"),
        "cursor",
        F.sort_array(F.array_union(existing_names, added_names)).alias("entry_names"),
        "value",
    )


def linked_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate by following the next-page link in each response."""
    pages_df = _pages(spark, data_dir, api, "link", catalogue.BY_NEXT_LINK)
    return pages_df.select("chain_id", "page_index", "request_url", "value")


def pages_since_sync(
    spark: SparkSession,
    data_dir: str,
    last_sync: str = LAST_SYNC,
    api: Api | None = None,
) -> DataFrame:
    """Paginate newest-first listings, stopping once a page's oldest record predates ``last_sync``."""
    oldest_updated_at = json_token("value", "$.data[-1].updated_at")
    is_recent = (to_time(oldest_updated_at) >= to_time(F.lit(last_sync))).eqNullSafe(
        True
    )
    paging = ExpressionPaging.counting(is_recent, "params", "page")
    projection = Keep(
        {"oldest": oldest_updated_at, "passed": is_recent, "value": F.col("value")}
    )
    pages_df = _pages(spark, data_dir, api, "numbered", paging, keep=projection)
    return pages_df.selectExpr(
        "chain_id", "page_index", "oldest AS token", "passed", "value"
    )


def compound_cursor_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate with custom expressions that build a compound cursor from two fields of the last record."""
    fields = (
        json_token("value", f"$.data[-1].{name}") for name in ("updated_at", "code")
    )
    updated_at, code = (F.nullif(field, F.lit(MISSING)) for field in fields)
    has_more = json_token("value", "$.more") == "true"
    paging = ExpressionPaging(
        has_more, F.concat(updated_at, F.lit("|"), code), "params", "after"
    )
    return _pages(spark, data_dir, api, "compound", paging).select(
        "chain_id", "page_index", "cursor", "value"
    )


def retried_pages(
    spark: SparkSession,
    data_dir: str,
    max_tries: int = 4,
    retry_wait_ms: int = 1000,
    api: Api | None = None,
) -> DataFrame:
    """Paginate with bounded retries, and report each page's outcome, attempt count and failed statuses."""
    requests_df = start_requests(spark, data_dir, "numbered")
    policy = replace(
        UNLIMITED_RETRY_POLICY, max_tries=max_tries, retry_wait_ms=retry_wait_ms
    )
    request_log_df = api_or_recording(spark, data_dir, api).follow(
        requests_df, BY_PAGE_NUMBER, policy
    )
    return request_log_df.where("failed_statuses IS NOT NULL").selectExpr(
        "chain_id",
        "page_index",
        "if(outcome = 'page', 'ok', end) AS outcome",
        "tries AS attempts",
        "failed_statuses",
        "value",
    )


def budgeted_chains(
    spark: SparkSession, data_dir: str, max_requests: int = 5, api: Api | None = None
) -> DataFrame:
    """Scan with a per-chain request budget, and report the resume point of each truncated chain."""
    api = api_or_recording(spark, data_dir, api)
    requests_df = start_requests(spark, data_dir, "cursor")
    policy = replace(UNLIMITED_RETRY_POLICY, max_requests=max_requests)
    return spend_budget(api, requests_df, "chain_id", BY_CURSOR, policy)


def page_ranges(
    spark: SparkSession,
    data_dir: str,
    partitions: int | None = None,
    api: Api | None = None,
) -> DataFrame:
    """Read each numbered listing's page count from its first page, then fetch the rest in parallel."""
    api = api_or_recording(spark, data_dir, api)
    requests_df = start_requests(spark, data_dir, "numbered")
    pages_df = fetch_page_ranges(
        api,
        requests_df,
        "$.pagination.total_pages",
        "page",
        UNLIMITED_RETRY_POLICY,
        partitions,
    )
    return pages_df.select("chain_id", "page_no", "value")


def signed_in_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Authenticate each account, then paginate its titles using the returned access token."""
    api = api_or_recording(spark, data_dir, api)
    login_requests_df = start_requests(spark, data_dir, "login")
    requests_df = sign_in(
        api, login_requests_df, "$.access", "v2/titles", UNLIMITED_RETRY_POLICY
    )
    return api.paginate(requests_df, BY_CURSOR, UNLIMITED_RETRY_POLICY).select(
        "chain_id", "page_index", "value"
    )


def resumed_pages(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Resume each interrupted chain from its latest saved cursor, fetching only the remaining pages."""
    out = out or output_path(spark, "resumed")
    pages_table = Table(spark, f"{out}/pages")
    cursors_table = Table(spark, f"{out}/cursors")
    saved_cursors_df = load(spark, data_dir, "saved_cursors")
    cursors_table.replace(
        latest_cursors(saved_cursors_df, "chain_id", ["saved_at", "save_id"]),
        label="initial",
    )
    api = api_or_recording(spark, data_dir, api)
    requests_df = start_requests(spark, data_dir, "cursor")
    return resume_chains(
        api,
        requests_df,
        "chain_id",
        BY_CURSOR,
        pages_table,
        cursors_table,
        UNLIMITED_RETRY_POLICY,
    )


def synced_titles(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Merge each numbered listing's changes since its high-water mark, and advance the mark when safe."""
    api = api_or_recording(spark, data_dir, api)
    title_spec = TITLE.only(*STORED_FIELDS, "deleted")
    sync = IncrementalSync(
        api,
        title_spec,
        "chain_id",
        out or output_path(spark, "sync"),
        UNLIMITED_RETRY_POLICY,
    )
    if not Table(spark, f"{sync.folder}/marks").exists():
        high_water_marks_df = high_water_marks(
            load_repartitioned(spark, data_dir, "landed_pages"), TITLE
        )
        sync.start_from(load(spark, data_dir, "title_store"), high_water_marks_df)
    return sync.run(start_requests(spark, data_dir, "numbered"))


def _pages(
    spark: SparkSession,
    data_dir: str,
    api: Api | None,
    style: str,
    paging: AnyPaging,
    **options,
) -> DataFrame:
    requests_df = start_requests(spark, data_dir, style)
    return api_or_recording(spark, data_dir, api).paginate(
        requests_df, paging, UNLIMITED_RETRY_POLICY, **options
    )


def _pages_by_style(
    spark: SparkSession,
    data_dir: str,
    api: Api | None,
    paging_by_style: Mapping[str, Paging],
) -> DataFrame:
    requests_df = start_requests(spark, data_dir, *paging_by_style)
    return api_or_recording(spark, data_dir, api).paginate(
        requests_df, PagingChoice("style", paging_by_style), UNLIMITED_RETRY_POLICY
    )
