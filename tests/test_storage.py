"""Tests for atomic table commits under job failures, and for storage of intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from restframe import Table
from restframe.storage import checkpoint, releasing_intermediates, shared_folder, stage
from tests.support import assert_rows_equal, intermediate_files


def test_failed_commit_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where("assert_true(id < 99) IS NULL"))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(0,), (1,)])


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "00000002.more.stopped.0"))
    assert not table.has("stopped")
    assert_rows_equal(table.read(), [(0,)])


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    for label, start in [("a", 0), ("b", 1), ("a", 2)]:
        table.append(spark.range(start, start + 1), label)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.read("b"), [(1,)])


def test_alternating_writers_see_each_others_commits(spark, tmp_path):
    tables = [Table(spark, str(tmp_path)) for _ in range(2)]
    for i in range(3):
        tables[i % 2].append(spark.range(i, i + 1))
    assert [table.version() for table in tables] == [3, 3]


def test_merge_compaction_preserves_data(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = Table(spark, str(tmp_path))
    for _ in range(4):
        table.merge(
            spark.range(1).withColumn("n", F.lit(1)), sum_by_id, compact_after=2
        )
    assert_rows_equal(table.read(), [(0, 3), (0, 1)])


def test_intermediate_results_are_staged_in_shared_folder(spark):
    files = stage(spark.range(1)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    staged_df = stage(spark.range(3))
    files_before = intermediate_files(spark)
    with releasing_intermediates(spark):
        checkpoint(stage(staged_df))
        assert intermediate_files(spark) > files_before
    assert intermediate_files(spark) == files_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
