"""Jobs driven by a table of scan configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.operators.configs import (
    audit_requests,
    check_routes,
    parse_configs,
    report_outcomes,
    run_scans,
)
from restframe.operators.ingestion import ingest, quarantine_invalid_configs
from restframe.plans.catalogue import STORED_FIELDS, TITLE
from restframe.plans.tables import api_or_recording, load_repartitioned
from restframe.protocol.config import ADVANCE_MODES
from restframe.protocol.settings import Connection
from restframe.sources.api import Api
from restframe.sources.live import LiveApi
from restframe.storage import output_path, stage
from restframe.table import Table

_PROXY = "substr(connection.proxy, length('http://') + 1)"


def validate_configs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each configuration's validation error or effective settings, and quarantine invalid ones."""
    quarantine_table = Table(spark, out or output_path(spark, "rejected-configs"))
    scans = quarantine_invalid_configs(
        load_repartitioned(spark, data_dir, "scan_configs"), "scan_id", quarantine_table
    )
    when_clauses = " ".join(
        f"WHEN '{mode}' THEN '{config_value}'"
        for config_value, mode in ADVANCE_MODES.items()
    )
    settings = {
        "method": "method",
        "endpoint": "endpoint",
        "num_partitions": "num_partitions",
        "num_values": "policy.max_requests",
        "wait_ms": "policy.pause_ms",
        "max_redirects": "policy.max_redirects",
        "compress": "policy.compress",
        "proxy": _PROXY,
        "paging": f"CASE paging.advance {when_clauses} END",
    }
    effective_settings = (
        f"if(problem IS NULL, {sql}, NULL) AS {name}" for name, sql in settings.items()
    )
    return scans.selectExpr("scan_id", "problem", *effective_settings)


def configured_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Run every valid configuration, and return one row per successful response."""
    attempt_log = run_scans(
        api_or_recording(spark, data_dir, api),
        _load_scan_configs(spark, data_dir),
        "scan_id",
    )
    return attempt_log.where("outcome = 'page'").select(
        "scan_id", "page_index", "value"
    )


def request_audit(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Write an audit log of every request the scans send, omitting potentially sensitive values."""
    audit_table = Table(spark, out or output_path(spark, "request-audit"))
    audit_table.replace(
        audit_requests(
            api_or_recording(spark, data_dir, api),
            _load_scan_configs(spark, data_dir),
            "scan_id",
        )
    )
    return audit_table.read()


def paced_attempts(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Return the earliest start time of each scan attempt and the delay that follows it."""
    attempt_log = run_scans(
        api_or_recording(spark, data_dir, api),
        _load_scan_configs(spark, data_dir),
        "scan_id",
        keep=(),
    )
    return attempt_log.select(
        "scan_id", F.col("attempt_no").cast("int"), "outcome", "start_ms", "pause_ms"
    )


def scan_outcomes(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Report the final outcome of each configured scan, with its cost and output metrics."""
    return report_outcomes(
        api_or_recording(spark, data_dir, api),
        _load_scan_configs(spark, data_dir),
        "scan_id",
    )


def scans_by_route(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Run each scan with its own route (proxy and TLS settings), and report the route with the result.

    This shows which scans skip certificate verification, and whether failures share a route. A scan whose
    route the client cannot use, such as one with a Java keystore, has a ``route_problem`` and is skipped.
    """
    default_connection = api.connection if isinstance(api, LiveApi) else Connection()
    scans = check_routes(_load_scan_configs(spark, data_dir), default_connection).where(
        "problem IS NULL"
    )
    tls_fields = ("verify_tls", "ca_bundle", "client_cert", "tls_versions", "ciphers")
    route_exprs = [
        f"{_PROXY} AS proxy",
        *(f"connection.{name}" for name in tls_fields),
        "route_problem",
    ]
    routes = stage(scans.selectExpr("scan_id", *route_exprs))
    routable_scans = _load_scan_configs(spark, data_dir).join(
        routes.where("route_problem IS NOT NULL"), "scan_id", "anti"
    )
    final_attempts = run_scans(
        api_or_recording(spark, data_dir, api), routable_scans, "scan_id", keep=()
    ).where("end IS NOT NULL")
    page_count_expr = "page_index + int(outcome = 'page') AS pages"
    results = final_attempts.selectExpr(
        "scan_id", "attempt_no AS attempts", page_count_expr, "end AS outcome"
    )
    return routes.join(results, "scan_id", "left").fillna(
        {"attempts": 0, "pages": 0, "outcome": "unusable_route"}
    )


def ingest_titles(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Scan every API, land the raw pages, validate them and write one current row per title."""
    titles = ingest(
        api_or_recording(spark, data_dir, api),
        load_repartitioned(spark, data_dir, "scan_configs"),
        "scan_id",
        TITLE.only(*STORED_FIELDS, "deleted"),
        out or output_path(spark, "ingestion"),
    )
    is_deleted = F.expr("deleted IS TRUE AS deleted")
    return titles.select(
        "code", *STORED_FIELDS, "updated_at", is_deleted, "scan_id", "n_seen"
    )


def ingest_live(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Ingest titles from the live APIs, and report each scan's outcome or rejection reason."""
    out = out or output_path(spark, "live-ingestion")
    ingest_titles(spark, data_dir, out, api or LiveApi(concurrency=16))
    rejected_configs, scan_results = (
        Table(spark, f"{out}/{name}").read() for name in ("rejected_configs", "scans")
    )
    report = scan_results.unionByName(rejected_configs, allowMissingColumns=True)
    return report.fillna({"outcome": "unusable", "attempts": 0, "pages": 0})


def _load_scan_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_configs(load_repartitioned(spark, data_dir, "scan_configs"))
