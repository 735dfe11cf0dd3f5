"""Reports on recorded HTTP traffic, aggregated across all scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restframe.operators.traffic import (
    audit_rate_limits,
    daily_health,
    latency_quantiles,
)
from restframe.plans.tables import load


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's daily volume, failures, throttling and traffic."""
    return daily_health(load(spark, data_dir, "responses"))


def host_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's connect and read latency percentiles for tuning timeouts."""
    return latency_quantiles(load(spark, data_dir, "responses"))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit combined traffic against each host's rate limits, since scans are throttled independently."""
    return audit_rate_limits(
        load(spark, data_dir, "responses"), load(spark, data_dir, "api_hosts")
    )
