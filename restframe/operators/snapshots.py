"""Compaction, reconciliation and backfill for a landing zone of raw pages from page-numbered listings.

A landed page has ``landing_id``, ``chain_id``, ``run_date``, ``page_index``, ``fetched_at`` and
``value``. A *snapshot* is one read of one listing, identified by ``chain_id`` and ``run_date``.
Deduplication prefers a readable copy of a page, then the latest, then the highest ``landing_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from restframe.functions.json import array_length, json_value, parse_json
from restframe.operators.changes import Entity
from restframe.operators.records import is_readable
from restframe.operators.requests import with_cursor
from restframe.operators.skew import (
    explode_range,
    greatest_per_key,
    prefilter_by_keys,
    skew_join,
)
from restframe.protocol.settings import Policy
from restframe.sources.api import Api, Keep
from restframe.storage import checkpoint, overwrite_partitions, stage
from restframe.table import Table

SNAPSHOT_KEY = ["chain_id", "run_date"]
PAGE_KEY = [*SNAPSHOT_KEY, "page_index"]
_DEDUP_ORDER = ["readable", "fetched_at", "landing_id"]


@dataclass(frozen=True)
class Envelope:
    """JSON paths to a response's records and pagination totals, and the name of the page number parameter."""

    records: str = "$.data"
    total_pages: str = "$.pagination.total_pages"
    total_records: str = "$.pagination.total_records"
    page_param: str = "page"


def compact(
    raw_pages: DataFrame, path: str, envelope: Envelope = Envelope()
) -> DataFrame:
    """Write deduplicated pages to ``path``, partitioned by ``run_date``, and return the full table.

    Only the partitions present in ``raw_pages`` are overwritten. ``n_fetches`` counts each page's distinct copies.
    """
    flagged_pages = raw_pages.withColumn(
        "readable", is_readable("value", envelope.records)
    )
    deduplicated = greatest_per_key(
        flagged_pages.select(*PAGE_KEY, *_DEDUP_ORDER, "value"), PAGE_KEY, _DEDUP_ORDER
    )
    # Count separately: a distinct count in the same aggregation would shuffle the page bodies twice.
    fetch_counts = raw_pages.groupBy(*PAGE_KEY).agg(
        F.count_distinct("landing_id").alias("n_fetches")
    )
    columns = [*PAGE_KEY, "landing_id", "fetched_at", "readable", "n_fetches", "value"]
    return overwrite_partitions(
        deduplicated.join(fetch_counts, PAGE_KEY), path, "run_date"
    ).select(*columns)


def check_completeness(
    raw_pages: DataFrame, entity: Entity, envelope: Envelope = Envelope()
) -> DataFrame:
    """Reconcile each snapshot against the page and record totals reported by its first page."""
    pages = _deduplicate_pages(raw_pages, envelope, entity.only().schema)
    n_missing = F.col("expected_pages") - F.count_if("expected")
    page_stats = pages.groupBy(
        *SNAPSHOT_KEY, "expected_pages", "announced_records"
    ).agg(
        F.count_if("readable").alias("readable_pages"),
        F.count_if(~F.col("readable")).alias("unreadable_pages"),
        n_missing.alias("missing_pages"),
        n_missing.eqNullSafe(0).alias("complete"),
        F.sum("n_records").alias("n_records"),
    )
    n_keys = F.count_distinct(entity.key)
    record_stats = (
        pages.select(*SNAPSHOT_KEY, F.inline("records"))
        .where(entity.is_valid())
        .groupBy(*SNAPSHOT_KEY)
        .agg(n_keys.alias("n_keys"), (F.count("*") - n_keys).alias("repeated_records"))
    )
    count_columns = ["n_records", "n_keys", "repeated_records"]
    return page_stats.join(record_stats, SNAPSHOT_KEY, "left").fillna(0, count_columns)


def diff_snapshots(
    raw_pages: DataFrame,
    entity: Entity,
    fields: Sequence[str],
    envelope: Envelope = Envelope(),
) -> DataFrame:
    """List the records ``added``, ``removed`` or ``changed`` in ``fields`` between consecutive snapshots.

    Only complete snapshots are compared, so that a missing page is never mistaken for a removal.
    """
    pages = _deduplicate_pages(raw_pages, envelope, entity.only(*fields).schema).where(
        "expected"
    )
    date_window = Window.partitionBy("chain_id").orderBy("run_date")
    adjacent_dates = (
        pages.groupBy(*SNAPSHOT_KEY)
        .agg((F.count("*") == F.max("expected_pages")).alias("complete"))
        .where("complete")
        .withColumn("date_before", F.lag("run_date").over(date_window))
        .withColumn("date_after", F.lead("run_date").over(date_window))
    )
    # Emit each record for both adjacent comparisons, so one aggregation pairs all old and new versions.
    comparison_sides = F.expr(
        """array(struct(run_date AS later_date, date_before AS previous_date, true AS is_later),
                 struct(date_after AS later_date, run_date AS previous_date, false AS is_later))"""
    )
    comparison_rows = (
        skew_join(pages, adjacent_dates, SNAPSHOT_KEY)
        .select("*", F.posexplode("records").alias("position", "record"))
        .where(entity.is_valid("record"))
        .select(
            "chain_id", "landing_id", "position", "record", F.inline(comparison_sides)
        )
        .where("later_date IS NOT NULL AND previous_date IS NOT NULL")
    )
    record = F.col("record")
    old = F.col("old")
    new = F.col("new")
    recency = F.struct(record[entity.version], "landing_id", "position")
    comparison_keys = [
        "chain_id",
        F.col("later_date").alias("run_date"),
        "previous_date",
    ]
    record_pairs = comparison_rows.groupBy(
        *comparison_keys, record[entity.key].alias(entity.key)
    ).agg(
        F.max_by(record, F.when(~F.col("is_later"), recency)).alias("old"),
        F.max_by(record, F.when(F.col("is_later"), recency)).alias("new"),
    )

    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = (
        F.when((change_type == "changed") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(fields)
    )
    return record_pairs.select(
        *SNAPSHOT_KEY,
        entity.key,
        "previous_date",
        change_type.alias("change"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
    ).where("change != 'changed' OR size(changed_fields) > 0")


def high_water_marks(
    raw_pages: DataFrame, entity: Entity, envelope: Envelope = Envelope()
) -> DataFrame:
    """Return each listing's high-water ``mark``: the latest record version across its complete snapshots."""
    pages = _deduplicate_pages(raw_pages, envelope, entity.only().schema)
    valid_records = F.filter("records", lambda record: entity.is_valid(record))
    snapshots = pages.groupBy(*SNAPSHOT_KEY).agg(
        (F.count_if("expected") == F.max("expected_pages")).alias("complete"),
        F.max(F.array_max(valid_records[entity.version])).alias("mark"),
    )
    return (
        snapshots.where("complete").groupBy("chain_id").agg(F.max("mark").alias("mark"))
    )


def find_missing_pages(
    raw_pages: DataFrame, envelope: Envelope = Envelope()
) -> DataFrame:
    """List the missing or unreadable pages of each listing's latest snapshot.

    If a snapshot reports no page count, its first page is treated as missing.
    """
    latest_snapshots = checkpoint(
        raw_pages.groupBy("chain_id").agg(F.max("run_date").alias("run_date"))
    )
    candidates = _deduplicate_pages(
        prefilter_by_keys(raw_pages, SNAPSHOT_KEY, latest_snapshots), envelope
    )
    pages = skew_join(candidates, latest_snapshots, SNAPSHOT_KEY, "semi")
    last_index = F.coalesce(F.max("expected_pages") - 1, F.lit(0)).alias("last")
    expected_pages = explode_range(
        pages.groupBy(*SNAPSHOT_KEY).agg(last_index), "page_index", 0, "last"
    )
    return expected_pages.join(pages.where("expected"), PAGE_KEY, "anti").select(
        *PAGE_KEY
    )


def backfill(
    api: Api,
    landing_table: Table,
    requests: DataFrame,
    policy: Policy = Policy(),
    envelope: Envelope = Envelope(),
) -> DataFrame:
    """Fetch missing pages using each chain's request, and append the readable ones to ``landing_table``.

    Returns each page listed by ``find_missing_pages`` with its ``value`` and ``outcome``: ``filled``,
    ``unreadable``, ``unanswered`` or ``no_request``.
    """
    raw_pages = landing_table.read()
    known_requests = requests.withColumn("_known", F.lit(True))
    missing_pages = skew_join(
        find_missing_pages(raw_pages, envelope), known_requests, "chain_id", "left"
    )
    page_requests = with_cursor(
        missing_pages, F.col("page_index") + 1, "params", envelope.page_param
    )
    projection = Keep(
        {"value": F.col("value"), "readable": is_readable("value", envelope.records)}
    )
    outcome = (
        F.when(F.isnull("_known"), "no_request")
        .when(F.isnull("value"), "unanswered")
        .when(F.col("readable"), "filled")
        .otherwise("unreadable")
    )
    responses = api.fetch(page_requests, policy, keep=projection)
    results = stage(
        responses.select(*PAGE_KEY, outcome.alias("outcome"), "value", "url")
    )

    backfilled_pages = results.where("outcome = 'filled'").withColumns(
        _landing_columns()
    )
    landing_table.append(
        backfilled_pages.join(raw_pages, ["landing_id", *PAGE_KEY], "anti").select(
            *raw_pages.columns
        )
    )
    return results.drop("url")


def _landing_columns() -> dict[str, Column]:
    # The ID depends only on the page key and body, so a refetched page is detected as a duplicate.
    return {
        "landing_id": F.shiftrightunsigned(F.xxhash64(*PAGE_KEY, "value"), 1),
        "host": F.regexp_extract("url", "://([^/]*)", 1),
        "fetched_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
    }


def _deduplicate_pages(
    raw_pages: DataFrame, envelope: Envelope, schema: StructType | None = None
) -> DataFrame:
    """Parse each page once, deduplicate, and flag readable pages within the reported range as ``expected``."""
    parsed_columns = {
        "n_records": array_length("document", envelope.records),
        "total_pages": json_value("document", envelope.total_pages, LongType()),
        "total_records": json_value("document", envelope.total_records, LongType()),
    }
    if schema:
        parsed_columns["records"] = json_value(
            "document", envelope.records, ArrayType(schema)
        )
    parsed_pages = (
        raw_pages.withColumn("document", parse_json("value"))
        .withColumns(parsed_columns)
        .withColumn("readable", F.isnotnull("n_records"))
        .select(*PAGE_KEY, *_DEDUP_ORDER, *parsed_columns)
    )
    deduplicated = stage(greatest_per_key(parsed_pages, PAGE_KEY, _DEDUP_ORDER))
    reported_totals = deduplicated.where("page_index = 0 AND readable").selectExpr(
        *SNAPSHOT_KEY,
        "if(total_pages >= 1, total_pages, NULL) AS expected_pages",
        "total_records AS announced_records",
    )
    is_expected = F.expr(
        "readable AND (page_index BETWEEN 0 AND expected_pages - 1) IS TRUE"
    )
    return skew_join(deduplicated, reported_totals, SNAPSHOT_KEY, "left").withColumn(
        "expected", is_expected
    )
