"""End-to-end ingestion from scan configurations to a validated, deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.operators.changes import Entity
from restframe.operators.configs import check_routes, parse_configs, run_scans
from restframe.sources.api import Api
from restframe.sources.live import LiveApi
from restframe.storage import stage
from restframe.table import Table


def quarantine_invalid_configs(
    configs: DataFrame, key: str, quarantine: Table, api: Api | None = None
) -> DataFrame:
    """Return the output of ``parse_configs``, and write its validation errors to ``quarantine``.

    For a live ``api``, routes are validated as well.
    """
    scans = parse_configs(configs)
    if isinstance(api, LiveApi):
        validated = check_routes(scans, api.connection)
        scans = validated.withColumn(
            "problem", F.coalesce("problem", "route_problem")
        ).drop("route_problem")
    quarantine.replace(scans.where("problem IS NOT NULL").select(key, "problem"))
    return scans


def quarantine_invalid_records(
    pages: DataFrame, entity: Entity, quarantine: Table
) -> DataFrame:
    """Return the valid records in ``pages``, and write rejected rows with their reasons to ``quarantine``."""
    validated = stage(entity.checked_records(pages))
    quarantine.replace(validated.where("reason IS NOT NULL").drop(*entity.schema.names))
    return validated.where("reason IS NULL").drop("reason", "content")


def ingest(
    api: Api, configs: DataFrame, key: str, entity: Entity, output_dir: str
) -> DataFrame:
    """Run every configured scan, and keep the latest valid record per key with its ``n_seen`` count.

    Writes five tables under ``output_dir``: ``rejected_configs``, ``scans`` with each scan's outcome,
    ``pages``, ``rejected_records`` and ``records``, which is returned. Once the pages are written, a
    rerun with the same directory reuses them and makes no API calls.
    """
    spark = configs.sparkSession
    rejected_configs, scans, pages, rejected_records, records = (
        Table(spark, f"{output_dir}/{name}")
        for name in (
            "rejected_configs",
            "scans",
            "pages",
            "rejected_records",
            "records",
        )
    )
    if not pages.exists():
        scan_log = run_scans(
            api, quarantine_invalid_configs(configs, key, rejected_configs, api), key
        )
        raw_pages = scan_log.where("outcome = 'page' OR end IS NOT NULL")
        pages.replace(
            raw_pages.select(key, "page_index", "value", "attempt_no", "end", "problem")
        )
    # If a scan's last request returned no page, its final row has a null value.
    n_pages = "page_index + int(value IS NOT NULL) AS pages"
    final_rows = pages.read().where("end IS NOT NULL")
    scans.replace(
        final_rows.selectExpr(
            key, "end AS outcome", "problem", "attempt_no AS attempts", n_pages
        )
    )
    fetched_pages = (
        pages.read().where("value IS NOT NULL").select(key, "page_index", "value")
    )
    valid_records = quarantine_invalid_records(fetched_pages, entity, rejected_records)
    latest_records = entity.newest(
        valid_records, [key, "page_index", "position"], F.count("*").alias("n_seen")
    )
    records.replace(latest_records.drop("page_index", "position"))
    return records.read()
