"""Brute-force reference implementations of the traffic reports, computed from sorted lists."""

import datetime as dt
from bisect import bisect_right
from collections import Counter
from itertools import pairwise
from statistics import fmean

from tests.bruteforce.basics import group


def _classify_status(status):
    if status in (None, 429):
        return status
    return {2: "ok", 5: "server"}.get(status // 100, "other")


def host_health(data):
    for key, rows in group(
        data["responses"], lambda r: (r["host"], r["sent_at"].date())
    ).items():
        status_counts = Counter(_classify_status(row["status"]) for row in rows)
        timings = ((row["connect_ms"], row["read_ms"]) for row in rows)
        latencies_ms = [sum(timing) for timing in timings if None not in timing]
        yield (
            *key,
            len(rows),
            *(
                status_counts[category]
                for category in ("ok", 429, "server", None, "other")
            ),
            sum(row["attempt"] > 1 for row in rows),
            sum(len(row["body"] or b"") for row in rows),
            status_counts["ok"] / len(rows),
            fmean(latencies_ms) if latencies_ms else None,
        )


def rate_limit_audit(data):
    limits = {row["host"]: row for row in data["api_hosts"]}
    window = dt.timedelta(minutes=1)
    for host, rows in group(data["responses"], lambda row: row["host"]).items():
        min_interval_ms, quota = map(
            limits.get(host, {}).get, ("min_interval_ms", "quota_per_minute")
        )
        timestamps = sorted(row["sent_at"] for row in rows)
        rolling_counts = [
            bisect_right(timestamps, ts) - bisect_right(timestamps, ts - window)
            for ts in timestamps
        ]
        intervals_ms = [
            (later - earlier) / dt.timedelta(milliseconds=1)
            for earlier, later in pairwise(timestamps)
        ]
        yield (
            host,
            len(rows),
            max(rolling_counts),
            None if quota is None else sum(count > quota for count in rolling_counts),
            (
                None
                if min_interval_ms is None
                else sum(interval < min_interval_ms for interval in intervals_ms)
            ),
            sum(row["status"] == 429 for row in rows),
        )
