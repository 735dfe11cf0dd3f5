"""Build, paginate and schedule DataFrames of HTTP requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.http import (
    REQUEST_PARTS,
    encode_form,
    build_request_parts,
    request_url,
    with_entry,
)
from restframe.operators.skew import (
    SLICE,
    with_running_aggregates,
    skew_join,
    range_partition_groups,
    sum_before,
)
from restframe.protocol.messages import CURSOR_LOCATIONS
from restframe.protocol.settings import require_choice
from restframe.sources.api import ExpressionPaging

Value = Column | str | None


def build_requests(df: DataFrame, **parts: Value | Mapping[str, Value]) -> DataFrame:
    """Add the seven request columns to each row, using defaults for any that are missing.

    Each part is a column or a literal; map-typed parts also accept a dict of those. Unspecified parts
    come from the row's existing columns: ``build_requests(users, url=base, params={"id": F.col("id")})``.
    """
    if unknown_parts := set(parts) - set(REQUEST_PARTS):
        raise ValueError(f"a request has no {', '.join(sorted(unknown_parts))}")
    if parts:
        df = df.withColumns({name: _part_column(part) for name, part in parts.items()})
    return df.withColumns(build_request_parts(df))


def _part_column(part: Value | Mapping[str, Value]) -> Column:
    if not isinstance(part, Mapping):
        return F.lit(part)
    keys_and_values = [
        F.lit(item).cast("string") for entry in part.items() for item in entry
    ]
    return F.create_map(*keys_and_values).cast("map<string,string>")


def split_url(full_url: Column | str) -> dict[str, Column]:
    """Split ``full_url`` into a ``url`` and ``endpoint`` that resolve to exactly the same URL."""
    pattern = r"(?s)\A(.+)(/[^/]*)\z"
    return {
        "url": F.regexp_extract(full_url, pattern, 1),
        "endpoint": F.regexp_extract(full_url, pattern, 2),
    }


def render_requests(requests: DataFrame) -> DataFrame:
    """Add the wire-format columns ``request_url``, ``query``, ``form_body`` and ``full_url``."""
    rendered = build_requests(requests).withColumns(
        {
            "request_url": request_url("url", "endpoint"),
            "query": encode_form("params"),
            "form_body": encode_form("form"),
        }
    )
    separator = F.when(F.col("query") != "", "?").otherwise("")
    return rendered.withColumn("full_url", F.concat("request_url", separator, "query"))


def get_request_cursor(cursor_in: str, cursor_name: str | None) -> Column:
    """Return a request's pagination cursor, or null if it has none."""
    if cursor_in == "endpoint":
        return F.col("endpoint")
    return F.try_element_at(cursor_in, F.lit(cursor_name))


def with_cursor(
    requests: DataFrame, cursor: Column, cursor_in: str, cursor_name: str | None = None
) -> DataFrame:
    """Set each request's cursor, preserving its other values; a null cursor leaves the request unchanged."""
    require_choice("cursor_in", cursor_in, CURSOR_LOCATIONS)
    if cursor_in not in requests.columns:
        requests = build_requests(requests)
    in_endpoint = cursor_in == "endpoint"
    updated_part = (
        cursor.cast("string")
        if in_endpoint
        else with_entry(cursor_in, cursor_name, cursor)
    )
    part = F.when(cursor.isNotNull(), updated_part).otherwise(F.col(cursor_in))
    return requests.withColumn(cursor_in, part)


def next_requests(pages: DataFrame, paging: ExpressionPaging) -> DataFrame:
    """Build the next request and its ``cursor`` for each fetched page that has a next page."""
    cursor_location = paging.cursor_in, paging.cursor_name
    pages_with_next = (
        pages.withColumn("cursor", get_request_cursor(*cursor_location))
        # Explode to block predicate pushdown below the projection, which would parse each page again.
        .withColumn("cursor", F.array(paging.token()))
        .withColumn("cursor", F.explode_outer("cursor"))
        .where("cursor IS NOT NULL AND value IS NOT NULL")
    )
    return with_cursor(pages_with_next, F.col("cursor"), *cursor_location).drop("value")


def schedule_requests(
    requests: DataFrame,
    rate_limits: DataFrame,
    order_by: Sequence[str],
    default_interval_ms: int = 1001,
) -> DataFrame:
    """Assign each request a start time that respects its host's rate limit across all tasks.

    ``rate_limits`` has one row per ``host``, with a nullable ``min_interval_ms`` and
    ``quota_per_minute``. Adds ``host``, ``slot`` (the request's position within its host by ``order_by``),
    ``interval_ms`` and ``start_ms``. Requests whose URL has no host are dropped.
    """
    quota = F.when(F.col("quota_per_minute") > 0, F.col("quota_per_minute"))
    min_interval = F.when(F.col("min_interval_ms") > 0, F.col("min_interval_ms"))
    intervals = rate_limits.select(
        "host", F.greatest(min_interval, F.ceil(60_000 / quota)).alias("interval_ms")
    )

    requests_with_host = requests.withColumn(
        "host", F.regexp_extract("url", "://([^/]*)", 1)
    )
    partitioned = range_partition_groups(
        requests_with_host.where("host != ''"), ["host"], order_by
    )
    numbered = with_running_aggregates(
        partitioned, ["host"], order_by, {"slot": sum_before(F.lit(1))}
    ).drop(SLICE)
    return (
        skew_join(numbered, intervals, "host", "left")
        .fillna({"slot": 0, "interval_ms": default_interval_ms})
        .withColumn("start_ms", F.col("slot") * F.col("interval_ms"))
    )
