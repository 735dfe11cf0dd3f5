"""Replay retries using aggregations instead of a loop to find each request's final attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.operators.skew import skew_join
from restframe.protocol.settings import Policy
from restframe.sources.keys import request_key

LOOKUP_KEY = ["request", "skip"]

_NO_LIMIT = 2**31 - 1
_FAILED = "status NOT BETWEEN 200 AND 299"


def find_final_attempts(
    responses: DataFrame, policy: Policy, lookups: DataFrame | None = None
) -> DataFrame:
    """Find each request's first attempt that is not retried, whether or not it was recorded.

    ``lookups`` holds distinct pairs of a ``request`` and the number of recorded attempts to ``skip``.
    By default, every recorded request is resolved. Returns ``attempts``, the final attempt's
    ``response_id`` and ``status``, and ``failed_status``. Lookups whose first attempt was not
    recorded are omitted. Implemented as two aggregations, so a request may have any number of rows.
    """
    max_attempts = min(filter(None, (policy.max_tries, policy.max_requests, _NO_LIMIT)))
    should_retry = (
        f"({_FAILED} AND attempt < {max_attempts} AND {_retriable(policy)}) IS TRUE"
    )
    recorded = responses.selectExpr(
        f"{request_key('url')} AS request",
        "attempt",
        "response_id",
        f"if({_timed_out(policy)}, NULL, status) AS status",
    )
    if lookups is None:
        recorded = recorded.withColumn("skip", F.lit(0))
    else:
        recorded = skew_join(recorded, lookups, "request")
        recorded = recorded.withColumn("attempt", F.expr("try_subtract(attempt, skip)"))

    # Each retried attempt emits a placeholder for the next one, so gaps in the recording also get a row.
    current_attempt = (
        "struct(attempt, response_id AS own_id, bigint(NULL) AS previous_id)"
    )
    next_attempt = "struct(attempt + 1 AS attempt, bigint(NULL) AS own_id, response_id AS previous_id)"
    explode_expr = f"inline(if({should_retry}, array({current_attempt}, {next_attempt}), array({current_attempt})))"
    attempts = (
        recorded.where(f"attempt BETWEEN 1 AND {max_attempts}")
        .selectExpr(*LOOKUP_KEY, "status", explode_expr)
        .groupBy(*LOOKUP_KEY, "attempt")
        .agg(
            F.expr("min(own_id) AS response_id"),
            F.expr("min_by(status, own_id) AS status"),
            F.expr("min_by(status, previous_id) AS previous_status"),
        )
    )
    final_attempt_expr = f"if({should_retry}, NULL, attempt)"
    final_attempts = attempts.groupBy(*LOOKUP_KEY).agg(
        F.expr("min(attempt) AS earliest"),
        F.expr(f"min({final_attempt_expr}) AS attempts"),
        F.expr(f"min_by(response_id, {final_attempt_expr}) AS response_id"),
        F.expr(f"min_by(status, {final_attempt_expr}) AS status"),
        F.expr(
            f"min_by(if({_FAILED}, status, previous_status), {final_attempt_expr}) AS failed_status"
        ),
    )
    return final_attempts.where("earliest = 1").drop("earliest")


def _retriable(policy: Policy) -> str:
    if policy.retry_statuses is None:
        return "true"
    return f"status IN ({', '.join(map(str, policy.retry_statuses)) or 'NULL'})"


def _timed_out(policy: Policy) -> str:
    timeouts = {
        "connect_ms": policy.connect_timeout_ms,
        "read_ms": policy.read_timeout_ms,
    }
    return (
        " OR ".join(
            f"{column} > {timeout_ms}"
            for column, timeout_ms in timeouts.items()
            if timeout_ms
        )
        or "false"
    )
