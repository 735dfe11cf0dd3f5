"""Reports on recorded HTTP traffic for tuning retries, timeouts and rate limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.functions.http import is_success
from restframe.functions.text import epoch_micros
from restframe.operators.skew import (
    with_running_aggregates,
    last_before,
    skew_join,
    range_partition_groups,
    sum_before,
)

_THROTTLED = 429
_MINUTE_MICROS = 60_000_000
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_health(responses: DataFrame) -> DataFrame:
    """Report request counts by status category, total body size and mean latency per host and day."""
    status = F.col("status")
    n_requests = F.count("*")
    n_ok = F.count_if(is_success())
    is_throttled = status == _THROTTLED
    is_server_error = status.between(500, 599)
    return responses.groupBy("host", F.to_date("sent_at").alias("day")).agg(
        n_requests.alias("n_requests"),
        n_ok.alias("n_ok"),
        F.count_if(is_throttled).alias("n_throttled"),
        F.count_if(is_server_error).alias("n_server_error"),
        F.count_if(status.isNull()).alias("n_no_status"),
        F.count_if(~(is_success() | is_throttled | is_server_error)).alias("n_other"),
        F.count_if(F.col("attempt") > 1).alias("n_repeats"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("body_bytes"),
        (n_ok / n_requests).alias("ok_share"),
        F.avg(F.col("connect_ms").cast("long") + F.col("read_ms")).alias("mean_ms"),
    )


def latency_quantiles(
    responses: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate connect and read latency percentiles per host, using successful responses only."""
    latencies = responses.where(is_success()).selectExpr(
        "host", "connect_ms AS connect", "read_ms AS read"
    )
    phase_latencies = latencies.unpivot(
        "host", ["connect", "read"], "phase", "ms"
    ).where("ms IS NOT NULL")
    quantiles = F.percentile_approx(
        "ms", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return phase_latencies.groupBy("host", "phase").agg(
        F.count("*").alias("n"),
        F.max("ms").alias("max_ms"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def audit_rate_limits(responses: DataFrame, limits: DataFrame) -> DataFrame:
    """Check each host's traffic against its ``quota_per_minute`` and ``min_interval_ms``.

    Each request emits a +1 event when it is sent and a -1 event a minute later. The request count in a
    one-minute sliding window is then a running sum, which can be computed in parallel for a busy host.
    """
    delta_events = F.expr(f"""array(struct(micros AS time, 1 AS change),
                  struct(micros + {_MINUTE_MICROS} AS time, -1 AS change))""")
    is_send_event = F.col("change") > 0
    event_counts = (
        responses.withColumn("micros", epoch_micros("sent_at"))
        .select("host", "status", F.inline(delta_events))
        .groupBy("host", "time")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(is_send_event).alias("sent"),
            F.count_if(is_send_event & (F.col("status") == _THROTTLED)).alias(
                "throttled"
            ),
        )
    )
    aggregates = {
        "load_before": sum_before("net"),
        "previous": last_before(F.expr("if(sent > 0, time, NULL)")),
    }
    keys, order_by = ["host"], ["time"]
    timeline = with_running_aggregates(
        range_partition_groups(event_counts, keys, order_by), keys, order_by, aggregates
    ).where("sent > 0")

    n_sent = F.col("sent")
    min_interval_micros = F.col("min_interval_ms").cast("long") * 1000
    requests_per_minute = F.coalesce("load_before", F.lit(0)) + F.col("net")
    interval_violation = (
        (F.col("time") - F.col("previous") < min_interval_micros)
        .eqNullSafe(True)
        .cast("long")
    )
    simultaneous_violations = (min_interval_micros > 0).cast("long") * (n_sent - 1)
    return (
        skew_join(timeline, limits, "host", "left")
        .groupBy("host")
        .agg(
            F.sum(n_sent).alias("n_requests"),
            F.max(requests_per_minute).alias("peak_per_minute"),
            F.sum(
                (requests_per_minute > F.col("quota_per_minute")).cast("long") * n_sent
            ).alias("n_over_quota"),
            F.sum(interval_violation + simultaneous_violations).alias("n_too_soon"),
            F.sum("throttled").alias("n_throttled"),
        )
    )
