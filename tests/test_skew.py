"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from restframe import RecordedApi
from restframe.operators.links import breadth_first_search, follow_links
from restframe.operators.skew import (
    SLICE,
    with_running_aggregates,
    explode_range,
    first_after,
    last_before,
    prefilter_by_keys,
    skew_join,
    range_partition_groups,
    sum_before,
)
from restframe.storage import BucketedTable
from restframe.streaming.repeats import deduplicate_within_partitions
from tests.support import BASE_URL, Recording, assert_rows_equal, settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.shuffle.partitions": "32",
}


def create_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "if(id % 2 = 0, -1, id % 997) AS key")


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    with settings(spark, LARGE_TABLE_CONF):
        df = create_skewed_df(spark, 30_000)
        joined_df = skew_join(df, df.groupBy("key").count(), "key", "left")
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operator", [RecordedApi.fetch, RecordedApi.follow])
def test_duplicate_requests_trigger_skew_handling_in_both_joins(spark, operator):
    recording = Recording()
    for key in range(-1, 997):
        recording.add(str(key), str(key))
    with settings(spark, LARGE_TABLE_CONF):
        requests_df = create_skewed_df(spark, 30_000).selectExpr(
            "id", f"'{BASE_URL}' AS url", "string(key) AS endpoint"
        )
        responses_df = operator(RecordedApi(recording.frame(spark)), requests_df)
        assert (
            sum(row.value == row.endpoint for row in responses_df.collect()) == 30_000
        )
        assert (
            responses_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("skew=true")
            == 2
        )


def test_range_partitioned_running_aggregates_match_window_functions(spark):
    df = create_skewed_df(spark, 5000).withColumn(
        "rare", F.expr("if(id % 1234 < 2, id, NULL)")
    )
    key_window = Window.partitionBy("key").orderBy("id")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_non_null = F.last("rare", ignorenulls=True)
    expected_df = df.select(
        "*",
        F.sum("rare").over(preceding),
        last_non_null.over(preceding),
        last_non_null.over(following),
    )
    with settings(spark, LARGE_TABLE_CONF):
        partitioned_df = range_partition_groups(df, ["key"], ["id"])
        assert partitioned_df.where("key = -1").select(SLICE).distinct().count() > 10
        aggregates = {
            "a": sum_before("rare"),
            "b": last_before("rare"),
            "c": first_after("rare"),
        }
        assert_rows_equal(
            with_running_aggregates(partitioned_df, ["key"], ["id"], aggregates).drop(
                SLICE
            ),
            expected_df,
        )


def test_prefilter_broadcasts_only_small_key_sets(spark):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 40)
    assert_rows_equal(prefilter_by_keys(df, ["id"], keys_df), keys_df)
    assert prefilter_by_keys(df, ["id"], keys_df, size=10**9) is df


def test_explode_range_supports_max_long_upper_bound(spark):
    df = spark.createDataFrame([(2**63 - 1,)], "last long")
    exploded_df = explode_range(df, "number", 2**63 - 100, "last").select("number")
    assert_rows_equal(exploded_df, [(number,) for number in range(2**63 - 100, 2**63)])


def test_bucketed_join_shuffles_only_unbucketed_side(spark):
    with settings(spark, LARGE_TABLE_CONF), BucketedTable(
        spark, "id"
    ) as bucketed_table:
        unmatched_df = (
            spark.range(0, 200, 10)
            .selectExpr("id + 1 AS id")
            .join(bucketed_table.add(spark.range(100)), "id", "anti")
        )
        assert (
            unmatched_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
        assert unmatched_df.count() == 10
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_explode_range_distributes_large_range_across_all_partitions(spark):
    df = spark.createDataFrame([(1000,), (2,), (1,), (None,)], "last long")
    exploded_df = explode_range(df, "number", 2, "last", partitions=4)
    assert_rows_equal(
        exploded_df, [(2, 2), *((1000, number) for number in range(2, 1001))]
    )
    assert exploded_df.select(F.spark_partition_id()).distinct().count() == 4


def test_deduplicates_within_each_partition(spark):
    duplicates_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, NULL, 'hot') AS key"
    )
    assert_rows_equal(
        deduplicate_within_partitions(duplicates_df), [(None,), ("hot",)] * 3
    )


def test_pointer_doubling_matches_sequential_traversal(spark):
    rng = random.Random(3)
    links = {
        node: node + 1 if rng.random() < 0.97 else rng.randrange(300)
        for node in range(300)
    }
    start_nodes = rng.sample(range(310), 25)
    expected = []
    for start in start_nodes:
        path, node = [], start
        while node is not None and node not in path:
            expected.append((start, node, len(path)))
            path.append(node)
            node = links.get(node)
    paths_df = follow_links(
        spark.createDataFrame([(start,) for start in start_nodes], "node int"),
        spark.createDataFrame(list(links.items()), "node int, next int"),
    )
    assert_rows_equal(paths_df, expected)


def test_breadth_first_search_has_no_depth_limit_and_visits_each_key_once(spark):
    def get_neighbors(frontier_df, _):
        return frontier_df.select(F.expr("explode(array((id + 1) % 20, id, 0)) AS id"))

    assert_rows_equal(
        breadth_first_search(spark.range(1), lambda df: df, get_neighbors),
        [(n, n) for n in range(20)],
    )
