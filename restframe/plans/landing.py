"""Jobs that parse, validate, merge and backfill the raw pages in the landing zone."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.json import json_token
from restframe.operators import snapshots
from restframe.operators.changes import (
    explode_to_child_table,
    estimate_distinct_growth,
    history,
    upsert,
)
from restframe.operators.inference import infer_and_load
from restframe.operators.ingestion import quarantine_invalid_records
from restframe.operators.records import detect_schema_drift, flatten_records, records
from restframe.operators.skew import deduplicate_by_key
from restframe.plans.catalogue import STORED_FIELDS, TITLE
from restframe.plans.tables import (
    api_or_recording,
    load,
    load_repartitioned,
    repartition_if_small,
    start_requests,
)
from restframe.sources.api import UNLIMITED_RETRY_POLICY, Api
from restframe.storage import output_path, stage
from restframe.table import Table

_LANDING_ORDER = ["landing_id", "position"]
_TOKEN_PATHS = {
    "has_next": "$.pagination.has_next_page",
    "total_pages": "$['pagination']['total_pages']",
    "n_records": "$.data.length()",
    "first_name": "$.data[0].name",
    "last_code": "$.data[-1].code",
}


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract string values from every landed page by JSON path, using the same logic as pagination."""
    token_cols = (
        json_token("value", path).alias(name) for name, path in _TOKEN_PATHS.items()
    )
    return (
        load_repartitioned(spark, data_dir, "landed_pages")
        .select("landing_id", *token_cols)
        .distinct()
    )


def typed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed pages into typed records, including nested fields, arrays, dates and timestamps."""
    scalar_fields = ("code", "name", "kind", "episodes", "score", "members")
    schema = TITLE.only(*scalar_fields, "aired", "studio", "genres").schema
    nested_exprs = ("aired.from AS aired_from", "studio.name AS studio_name")
    titles_df = records(_load_distinct_pages(spark, data_dir, "landing_id"), schema)
    return titles_df.selectExpr(
        "landing_id", "position", *scalar_fields, *nested_exprs, "genres", "updated_at"
    )


def record_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages into one row per leaf value, without a schema."""
    return flatten_records(_load_distinct_pages(spark, data_dir, "landing_id"))


def inferred_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all records with an inferred schema, rescuing values with mismatched types; return the schema."""
    out = out or output_path(spark, "inferred")
    for name, df in (
        infer_and_load(_load_distinct_pages(spark, data_dir, "landing_id"))
        ._asdict()
        .items()
    ):
        Table(spark, f"{out}/{name}").replace(df)
    return Table(spark, f"{out}/schema").read()


def rejected_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write valid titles to a table, quarantine invalid records, and return the rejection reasons."""
    out = out or output_path(spark, "screened-titles")
    accepted_table = Table(spark, f"{out}/accepted")
    quarantine_table = Table(spark, f"{out}/quarantine")
    pages_df = _load_distinct_pages(
        spark, data_dir, "landing_id", "chain_id", "run_date"
    )
    accepted_table.replace(
        quarantine_invalid_records(pages_df, TITLE, quarantine_table)
    )
    return quarantine_table.read().select(
        "landing_id", "position", "chain_id", "run_date", "reason"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed for each host, and when they appeared."""
    return detect_schema_drift(
        _load_distinct_pages(spark, data_dir, "host", "run_date"), "host", "run_date"
    )


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct titles per host, to show whether scans still find new ones."""
    titles_df = TITLE.only().valid_records(
        _load_distinct_pages(spark, data_dir, "host", "run_date")
    )
    growth_df = estimate_distinct_growth(titles_df, "host", "run_date", "code")
    return growth_df.withColumnRenamed("distinct_keys", "distinct_titles")


def upsert_titles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest landed record for each title into a copy of the title store."""
    target_table = Table(spark, out or output_path(spark, "titles"))
    target_table.replace(load(spark, data_dir, "title_store"), label="initial")
    latest_df = TITLE.newest(
        _load_valid_titles(spark, data_dir, *STORED_FIELDS, "deleted"), _LANDING_ORDER
    )
    return upsert(target_table, latest_df, TITLE, deleted=F.col("deleted"))


def normalize_titles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Normalize the current titles into a parent table and three child tables; return the child tables' union."""
    out = out or output_path(spark, "normalized-titles")
    scalar_fields = ("name", "kind", "episodes", "score", "members", "synopsis")
    titles_df = _load_valid_titles(
        spark,
        data_dir,
        *scalar_fields,
        "aired",
        "studio",
        "genres",
        "related",
        "deleted",
    )
    current_df = stage(
        TITLE.newest(titles_df, _LANDING_ORDER).where("deleted IS NOT TRUE")
    )
    aired_exprs = ("aired.from AS aired_from", "aired.to AS aired_to")
    Table(spark, f"{out}/title").replace(
        current_df.selectExpr("code", *scalar_fields, *aired_exprs, "updated_at")
    )

    child_dfs = {
        "genre": explode_to_child_table(current_df, "code", "genres"),
        "related": explode_to_child_table(current_df, "code", "related"),
        "studio": current_df.where("studio.code != ''").selectExpr(
            "code", "0 AS ordinal", "studio.code AS item", "studio.name AS item_name"
        ),
    }
    written_dfs = []
    for relation, child_df in child_dfs.items():
        table = Table(spark, f"{out}/{relation}")
        table.replace(child_df)
        written_dfs.append(table.read().withColumn("relation", F.lit(relation)))
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), written_dfs
    )
    return union_df.select("code", "relation", "ordinal", "item", "item_name")


def title_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each title's name, kind, score and deleted flag."""
    tracked_fields = ("name", "kind", "score", "deleted")
    titles_df = _load_valid_titles(spark, data_dir, *tracked_fields).fillna(
        {"deleted": False}
    )
    table = Table(spark, out or output_path(spark, "title-history"))
    table.replace(history(titles_df, TITLE, tracked_fields, _LANDING_ORDER))
    return table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed by diffing consecutive complete snapshots of each listing."""
    return snapshots.diff_snapshots(
        load_repartitioned(spark, data_dir, "landed_pages"), TITLE, STORED_FIELDS
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed snapshot against the page and record counts reported by the API."""
    report_df = snapshots.check_completeness(
        load_repartitioned(spark, data_dir, "landed_pages"), TITLE
    )
    return report_df.select(
        *snapshots.SNAPSHOT_KEY,
        "expected_pages",
        "readable_pages",
        "unreadable_pages",
        "missing_pages",
        "complete",
        "announced_records",
        "n_records",
        F.col("n_keys").alias("n_titles"),
        "repeated_records",
    )


def backfill_pages(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Backfill a copy of the landed pages, fetching only the gaps in each listing's latest snapshot."""
    landing_table = Table(spark, out or output_path(spark, "landing"))
    landing_table.replace(load(spark, data_dir, "landed_pages"), label="initial")
    api = api_or_recording(spark, data_dir, api)
    requests_df = start_requests(spark, data_dir)
    backfilled_df = snapshots.backfill(
        api, landing_table, requests_df, UNLIMITED_RETRY_POLICY
    )
    return backfilled_df.select(
        "chain_id", "page_index", "run_date", "outcome", "value"
    )


def compact_landing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the landing zone, deduplicating pages and partitioning by date."""
    return snapshots.compact(
        load(spark, data_dir, "landed_pages"), out or output_path(spark, "compacted")
    )


def _load_distinct_pages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load landed pages deduplicated by ``landing_id``, for jobs that are sensitive to duplicates."""
    pages_df = deduplicate_by_key(
        load(spark, data_dir, "landed_pages"), "landing_id"
    ).select(*columns, "value")
    return repartition_if_small(pages_df, f"{data_dir}/landed_pages.parquet")


def _load_valid_titles(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load all valid landed titles. Duplicates are kept to avoid shuffling the pages."""
    pages_df = load_repartitioned(spark, data_dir, "landed_pages").select(
        "landing_id", "value"
    )
    return TITLE.only(*fields).valid_records(pages_df)
