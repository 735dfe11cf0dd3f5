"""Tests that streaming jobs produce the same tables regardless of input order, batching and restarts."""

import json
import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from restframe import Table, records
from restframe.plans import streams
from restframe.plans.catalogue import BY_KEYSET, TITLE
from restframe.plans.tables import api_or_recording, load, load_stream
from restframe.sources.api import UNLIMITED_RETRY_POLICY
from restframe.streaming.chains import ChainIngestion
from restframe.streaming.sinks import (
    batch_append_sink,
    run_available_now,
    run_until_idle,
)
from tests.bruteforce import streams as slow
from tests.playback import live
from tests.support import assert_rows_equal, write_table


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash just after the last batch was written."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("page_versions", "feed_pages"),
        ("feed_progress", "feed_pages"),
        ("distinct_events", "feed_pages"),
        ("hourly_event_counts", "feed_pages"),
        ("current_ratings", "feed_pages"),
        ("looked_up_watchlist", "watchlist"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, sample, tmp_path, name, table
):
    rows = random.Random(5).sample(sample[table] * 2, 2 * len(sample[table]))
    write_table(tmp_path, "responses", sample["responses"])
    run_job = partial(
        getattr(streams, name), spark, str(tmp_path), str(tmp_path / "out")
    )
    for batch in (rows[:100], rows[100:600]):
        write_table(tmp_path, table, batch)
        run_job()
    delete_last_commits(tmp_path / "out")
    write_table(tmp_path, table, rows[600:])
    assert_rows_equal(run_job(), getattr(slow, name)(sample))


def test_stateful_stream_micro_batches_have_aqe_enabled(spark, odd, tmp_path):
    def select_aqe_setting(batch_df):
        return batch_df.selectExpr(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        ).distinct()

    watchlist_df = load_stream(spark, odd.folder, "watchlist").dropDuplicates()
    assert_rows_equal(
        run_available_now(
            batch_append_sink(watchlist_df, str(tmp_path), select_aqe_setting)
        ),
        [(True,)],
    )


def test_invalid_and_late_events_are_quarantined(spark, odd, tmp_path):
    streams.distinct_events(spark, odd.folder, str(tmp_path))
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/table").select("reason").distinct()
    )
    expected = "empty_body not_json no_data_array not_object bad_event_id bad_ts"
    assert {row.reason for row in reasons_df.collect()} == set(expected.split())

    streams.hourly_event_counts(spark, odd.folder, str(tmp_path))
    late_df = spark.read.parquet(f"{tmp_path}/not_on_time/table")
    assert_rows_equal(late_df.groupBy("event_id").count(), [("b", 127)])


def test_chains_resume_from_saved_cursors_after_restart(spark, odd, tmp_path):
    parse_titles = partial(records, schema=TITLE.only("seq").schema)
    api = api_or_recording(spark, odd.folder)
    ingestion = ChainIngestion(
        api, BY_KEYSET, "chain_id", parse_titles, str(tmp_path), UNLIMITED_RETRY_POLICY
    )
    requests_df = load_stream(spark, odd.folder, "start_requests").where(
        "style = 'keyset'"
    )
    columns = ("chain_id", "page_index", "position", "seq", "code", "updated_at")
    expected = list(slow.resumed_keyset_titles(odd))

    first_page_rows = [row for row in expected if row[1] == 0]
    assert_rows_equal(
        run_available_now(ingestion.sink(requests_df, pages_per_leg=1)).select(
            *columns
        ),
        first_page_rows,
    )
    delete_last_commits(tmp_path)
    assert_rows_equal(
        run_until_idle(ingestion.sink(requests_df, pages_per_leg=1)).select(*columns),
        expected,
    )

    version_before = Table(spark, f"{tmp_path}/table").version()
    ingestion_without_api = replace(ingestion, api=None)
    assert_rows_equal(
        run_available_now(ingestion_without_api.sink(requests_df)).select(*columns),
        expected,
    )
    assert Table(spark, f"{tmp_path}/table").version() == version_before


def test_saved_cursors_contain_no_credentials(spark, odd, tmp_path):
    # The token is a dummy test value.
    auth_fields = {"headers": {"authorization": "Bearer not-a-real-token"}}
    for table in ("start_requests", "responses"):
        write_table(tmp_path, table, [row | auth_fields for row in odd[table]])
    output_dir = tmp_path / "out"
    assert_rows_equal(
        streams.resumed_keyset_titles(spark, str(tmp_path), str(output_dir)),
        slow.resumed_keyset_titles(odd),
    )
    for file in filter(Path.is_file, output_dir.rglob("*")):
        content = (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "not-a-real-token" not in str(content)


def test_open_chain_with_missing_request_raises(spark, odd, tmp_path):
    empty_df = load(spark, odd.folder, "start_requests").where("chain_id < 0")
    api = api_or_recording(spark, odd.folder)
    ingestion = ChainIngestion(
        api,
        BY_KEYSET,
        "chain_id",
        lambda df: df,
        str(tmp_path),
        reread=lambda: empty_df,
    )
    with pytest.raises(
        StreamingQueryException, match="the request of an open chain is gone"
    ):
        run_available_now(
            ingestion.sink(load_stream(spark, odd.folder, "start_requests"))
        )


def test_schema_evolution_adds_columns_in_place_and_rewrites_only_on_type_change(
    spark, tmp_path
):
    output_dir = tmp_path / "out"

    def ingest_page(landing_id, *page_records):
        page = {"landing_id": landing_id, "value": json.dumps({"data": page_records})}
        write_table(tmp_path, "landed_pages", [page, page])
        streams.growing_inferred_table(spark, str(tmp_path), str(output_dir))
        return (
            Table(spark, f"{output_dir}/{name}").read().drop("position")
            for name in ("records", "rescued")
        )

    ingest_page(1, {"n": 1, "s": {"x": True}})
    delete_last_commits(output_dir)
    typed_df, rescued_df = ingest_page(
        2, {"n": "two", "s": {"x": False, "y": [2.5]}, "t": "new"}, {"n": 3}
    )
    assert_rows_equal(
        typed_df,
        [
            (1, 1, (True, None), None),
            (2, None, (False, [2.5]), "new"),
            (2, 3, None, None),
        ],
    )
    assert_rows_equal(rescued_df, [(2, "$.n", '"two"')])
    assert not list(output_dir.glob("records/*.whole.*"))

    typed_df, rescued_df = ingest_page(3, {"n": "four"})
    assert_rows_equal(
        typed_df.select("landing_id", "n"),
        [(1, None), (2, "two"), (2, None), (3, "four")],
    )
    assert_rows_equal(rescued_df, [(1, "$.n", "1"), (2, "$.n", "3")])


def test_announced_pages_are_ingested_exactly_once_from_live_api_after_restart(
    spark, odd, tmp_path
):
    def run_job(run_no):
        responses = [row for row in odd["growing_responses"] if row["run_no"] == run_no]
        return streams.announced_pages(
            spark, odd.folder, str(tmp_path), live(responses, partitions=2)
        )

    run_job(1)
    delete_last_commits(tmp_path)
    assert_rows_equal(run_job(2), slow.announced_pages(odd))
