"""Tests for the side outputs of batch jobs and the safety of reruns."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from restframe import Table, handle_failures
from restframe.operators import snapshots
from restframe.plans import configured, images, landing, paging, web
from restframe.plans.tables import load
from tests.bruteforce import basics
from tests.bruteforce import paging as slow_paging
from tests.support import assert_rows_equal, intermediate_files, write_table


class FailBeforeCommitTable(Table):
    """A table that simulates a job interruption just before the commit."""

    def replace(self, df, label=""):
        raise InterruptedError


def read(spark, path):
    return Table(spark, str(path)).read()


def test_ingestion_quarantines_invalid_input_and_reruns_from_landed_pages(
    spark, odd, tmp_path
):
    output_dir = tmp_path / "out"
    titles = configured.ingest_titles(spark, odd.folder, str(output_dir)).collect()
    problems = {
        row.problem for row in read(spark, output_dir / "rejected_configs").collect()
    }
    assert problems == {
        "no_url",
        "bad_json",
        "bad_type",
        "bad_budget",
        "bad_filter",
        "bad_cursor",
    }
    assert not read(spark, output_dir / "rejected_records").isEmpty()

    for name in ("responses", "scan_configs"):
        write_table(tmp_path, name, [])
    assert_rows_equal(
        configured.ingest_titles(spark, str(tmp_path), str(output_dir)), titles
    )


def test_every_record_is_either_accepted_or_rejected(spark, odd, tmp_path):
    landing.rejected_records(spark, odd.folder, str(tmp_path))
    accepted_df = read(spark, tmp_path / "accepted")
    rejected_df = read(spark, tmp_path / "quarantine")
    pages_by_id = {row["landing_id"]: row["value"] for row in odd["landed_pages"]}
    expected_keys = [
        (landing_id, title.position)
        for landing_id, body in pages_by_id.items()
        for title in basics.titles(body)
    ]
    combined_df = accepted_df.unionByName(
        rejected_df.where("position >= 0"), allowMissingColumns=True
    )
    assert_rows_equal(combined_df.select("landing_id", "position"), expected_keys)
    for row in rejected_df.collect():
        body = pages_by_id[row.landing_id]
        if row.position < 0:
            assert row.content == body
        else:
            assert basics.parse(row.content) == basics.records(body)[row.position]


def test_repeated_upsert_changes_only_action_column(spark, odd, tmp_path):
    first_run_df = landing.upsert_titles(spark, odd.folder, str(tmp_path))
    second_run_df = landing.upsert_titles(spark, odd.folder, str(tmp_path))
    assert_rows_equal(second_run_df, first_run_df.withColumn("action", F.lit("kept")))


def test_every_child_row_has_exactly_one_parent(spark, odd, tmp_path):
    child_df = landing.normalize_titles(spark, odd.folder, str(tmp_path))
    assert (
        child_df.join(read(spark, tmp_path / "title"), "code").count()
        == child_df.count()
        > 0
    )


def test_backfill_appends_each_page_once(spark, odd, tmp_path):
    # The first run recovers listing 1's page count, which the next run uses to find its other missing pages.
    for expected in ([(0, 1), (1, 0)], [(1, 1)], []):
        backfill_df = landing.backfill_pages(spark, odd.folder, str(tmp_path))
        assert_rows_equal(
            backfill_df.where("outcome = 'filled'").select("chain_id", "page_index"),
            expected,
        )
    assert read(spark, tmp_path).count() == len(odd["landed_pages"]) + 3


def test_compacting_one_date_preserves_other_partitions(spark, odd, tmp_path):
    output_dir = f"{tmp_path}/out"
    run_date = dt.date(2025, 3, 3)
    landed_df = load(spark, odd.folder, "landed_pages")
    rows_before = snapshots.compact(landed_df, output_dir).collect()
    compacted_df = snapshots.compact(
        landed_df.where((landed_df.run_date == run_date) & (landed_df.page_index == 0)),
        output_dir,
    )
    assert_rows_equal(
        compacted_df,
        [row for row in rows_before if row.run_date != run_date or row.page_index == 0],
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select(compacted_df.columns), compacted_df
    )
    recompacted_df = snapshots.compact(compacted_df, f"{tmp_path}/again")
    assert_rows_equal(recompacted_df.drop("n_fetches"), compacted_df.drop("n_fetches"))


def test_handle_failures_keeps_drops_or_raises(spark):
    responses_df = spark.createDataFrame(
        [("page", 200), ("failed", 503)], "outcome string, status int"
    )
    assert [
        handle_failures(responses_df, mode).count() for mode in ("keep", "drop")
    ] == [2, 1]
    with pytest.raises(PySparkException, match="ended failed, with status 503"):
        handle_failures(responses_df).collect()


def test_resuming_cyclic_chains_is_idempotent(spark, samples, tmp_path):
    counts = [
        paging.resumed_pages(spark, str(samples / "sf0.1"), str(tmp_path)).count()
        for _ in range(3)
    ]
    assert counts == [read(spark, tmp_path / "pages").count(), 0, 0]


def test_authentication_does_not_leak_credentials_to_intermediate_files(spark, odd):
    files_before = intermediate_files(spark)
    assert paging.signed_in_pages(spark, odd.folder).collect()
    new_files = intermediate_files(spark) - files_before
    assert new_files
    for file in new_files:
        content = (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "made-up" not in str(content)


def test_sync_interrupted_before_watermark_commit_does_not_lose_or_undelete_rows(
    spark, sample, tmp_path, monkeypatch
):
    def fail_on_watermark_commit(table, df, label=""):
        if table.path.endswith("marks") and not label:
            raise InterruptedError
        original_replace(table, df, label)

    original_replace = Table.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_watermark_commit)
        paging.synced_titles(spark, sample.folder, str(tmp_path))
    watermarks = [(row[0], row[-1]) for row in slow_paging.synced_titles(sample)]
    for column in ("new_mark", "old_mark"):
        assert_rows_equal(
            paging.synced_titles(spark, sample.folder, str(tmp_path)).select(
                "chain_id", column
            ),
            watermarks,
        )
        assert_rows_equal(
            read(spark, tmp_path / "current"), slow_paging.synced_store(sample)
        )


def test_schema_inference_types_columns_without_data_loss(spark, tmp_path):
    records = [
        {"n": 1, "N": "x", "position": [1.5, "2", 3], "a.b": {"c": True}, "e": {}},
        {"n": 2, "position": None, "a.b": {"c": None}, "": []},
        {"n": {"deep": 1}, "a.b": [{"c": 3}]},
        7,
    ]
    write_table(
        tmp_path,
        "landed_pages",
        [{"landing_id": 1, "value": json.dumps({"data": records})}, {"value": "{"}],
    )
    landing.inferred_table(spark, str(tmp_path), str(tmp_path))
    typed_df = read(spark, tmp_path / "records")
    assert typed_df.schema.simpleString() == (
        "struct<landing_id:bigint,position:int,_2:array<string>,N:string,a.b:struct<c:boolean>,"
        "e:struct<_empty:boolean>,n_2:bigint,position_2:array<double>>"
    )
    assert_rows_equal(
        typed_df.drop("landing_id"),
        [
            (0, None, "x", (True,), (None,), 1, [1.5, None, 3.0]),
            (1, [], None, (None,), None, 2, None),
            (2, *[None] * 6),
        ],
    )
    expected_rescued = [
        (1, 0, "$.position[]", '"2"'),
        (1, 2, "$.n", '{"deep":1}'),
        (1, 2, "$.a\\.b", '[{"c":3}]'),
    ]
    assert_rows_equal(read(spark, tmp_path / "rescued"), expected_rescued)
    rejected_df = read(spark, tmp_path / "rejected")
    assert_rows_equal(
        rejected_df.select("reason", "content"),
        [("not_object", "7"), ("not_json", "{")],
    )


def test_scraping_is_idempotent_and_quarantines_incomplete_rows(spark, odd, tmp_path):
    first_run_df, second_run_df = (
        web.scraped_titles(spark, odd.folder, str(tmp_path)) for _ in range(2)
    )
    assert_rows_equal(second_run_df, first_run_df)
    quarantine_df = read(spark, tmp_path / "quarantine")
    assert_rows_equal(
        quarantine_df.select("code", "reason"),
        [(None, "empty_key"), ("T3", "missing_cell")],
    )


def test_retraining_detector_in_same_directory_is_idempotent(spark, odd, tmp_path):
    assert_rows_equal(
        *(images.learned_detections(spark, odd.folder, str(tmp_path)) for _ in range(2))
    )
