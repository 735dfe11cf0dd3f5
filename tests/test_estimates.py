"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from restframe.operators.changes import estimate_distinct_growth
from restframe.operators.traffic import latency_quantiles
from restframe.plans.landing import distinct_titles
from restframe.plans.traffic import host_latencies
from tests.bruteforce.basics import group
from tests.bruteforce.landing import exact_distinct_titles


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_latency_percentiles_are_within_rank_error_bound(spark, request, tables):
    data = request.getfixturevalue(tables)
    successful_responses = [
        row for row in data["responses"] if 200 <= (row["status"] or 0) <= 299
    ]
    timings = [
        (row["host"], phase, row[f"{phase}_ms"])
        for row in successful_responses
        for phase in ("connect", "read")
    ]
    groups = group(
        (timing for timing in timings if timing[2] is not None),
        lambda timing: timing[:2],
    )
    rows = host_latencies(spark, data.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        latencies = sorted(timing[2] for timing in groups[row[:2]])
        assert (row.n, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.001 * row.n + 1 for rank in ranks
            )


def test_percentiles_for_host_spanning_many_partitions(spark):
    latency_exprs = "int(id * 7919 % 500000) AS connect_ms", "int(NULL) AS read_ms"
    responses_df = spark.range(0, 500_000, numPartitions=40).selectExpr(
        "'h' AS host", "200 AS status", *latency_exprs
    )
    (row,) = latency_quantiles(responses_df).collect()
    assert row[4:] == pytest.approx((250_000, 475_000, 495_000), abs=500)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_distinct_title_estimates_are_close_to_exact_counts(spark, request, tables):
    data = request.getfixturevalue(tables)
    estimated = sorted(distinct_titles(spark, data.folder).collect())
    exact = sorted(exact_distinct_titles(data))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_distinct_counts_when_cardinality_far_exceeds_sketch_size(spark):
    columns = "'h' AS host", "id DIV 300000 AS day", "string(id % 400000) AS code"
    df = spark.range(600_000).selectExpr(*columns)
    first_day, second_day = sorted(
        estimate_distinct_growth(df, "host", "day", "code").collect()
    )
    assert first_day[3:] + second_day[3:] == pytest.approx(
        (300_000, 300_000, 300_000, 400_000), rel=0.03
    )
