"""Tests for the REST data source: options, schemas, partitioning, SQL views and streaming reads."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from restframe import create_view, read_api, read_api_stream, register
from restframe.protocol.client import Transport
from restframe.protocol.messages import Response
from restframe.sources import replay
from restframe.sources.options import ReadOptions, serialize_options
from restframe.sources.readers import split_evenly
from restframe.streaming.sinks import append_sink, run_available_now, run_until_idle
from tests.playback import Playback
from tests.support import BASE_URL, Recording, assert_rows_equal

NUMBERED_OPTIONS = {
    "endpoint": "items",
    "params": {"page": 1},
    "tokenPath": "$.more",
    "continueOp": "eq",
    "continueValue": "true",
    "advance": "increment",
    "cursorName": "page",
}
GZIPPED_BODY = gzip.compress(b"plain")


def page(page_number, total_pages):
    return json.dumps(
        {"page": page_number, "total": total_pages, "more": page_number < total_pages}
    )


class FolderTransport(Transport):
    """Serve pages from files in the URL's directory, so tests can change responses while a stream runs."""

    def send(self, url, request, policy, connection):
        page_file = Path(url.removeprefix(BASE_URL)).with_name(request.params["page"])
        return (
            Response(200, body=page_file.read_bytes())
            if page_file.exists()
            else Response(404)
        )


def exchanges():
    recording = Recording().add("a/items", status=503, params={"page": "2"})
    for page_number in range(1, 6):
        recording.add(
            "a/items", page(page_number, 5), params={"page": str(page_number)}
        )
    recording.add("b/items", page(1, 2), params={"page": "1"})
    recording.add("b/items", status=404, params={"page": "2"})
    recording.add("packed/", GZIPPED_BODY, reply={"content-encoding": "gzip"})
    recording.add("it's/a\\b", "quoted")
    for page_number in range(1, 5):
        recording.add("scroll/", page(page_number, 4))
    return recording


def network():
    return Playback(exchanges().rows)


LIVE_OPTIONS = {"transport": f"{__name__}:network"}


@pytest.fixture(scope="module")
def recording(spark):
    return exchanges().frame(spark)


def test_paginated_read_returns_one_row_per_page(spark, recording):
    pages_df = read_api(spark, f"{BASE_URL}/a", recording=recording, **NUMBERED_OPTIONS)
    assert pages_df.dtypes == [("value", "string")]
    assert_rows_equal(pages_df, [(page(n, 5),) for n in range(1, 6)])


@pytest.mark.parametrize(
    ("budget", "pages"), [({"maxPages": 3}, 3), ({"maxRequests": 3}, 2)]
)
def test_max_pages_counts_pages_and_max_requests_counts_attempts(
    spark, recording, budget, pages
):
    assert (
        read_api(
            spark, f"{BASE_URL}/a", recording=recording, **NUMBERED_OPTIONS, **budget
        ).count()
        == pages
    )


@pytest.mark.parametrize("is_live", [False, True])
def test_multi_url_read_applies_user_schema_and_error_mode(spark, recording, is_live):
    urls = [f"{BASE_URL}/a", f"{BASE_URL}/b"]
    options = {
        **NUMBERED_OPTIONS,
        **(LIVE_OPTIONS if is_live else {"recording": recording}),
        "retryStatuses": [503],
    }

    successful_df = read_api(spark, urls, "body string", onError="drop", **options)
    assert (successful_df.columns, successful_df.count()) == (["body"], 6)
    with_errors_df = read_api(
        spark, urls, onError="keep", includeMetadata=True, **options
    )
    assert_rows_equal(
        with_errors_df.where("page_index = 1"),
        [
            (1, "2", f"{BASE_URL}/a/items", 200, 2, page(2, 5), None),
            (1, "2", f"{BASE_URL}/b/items", 404, 1, None, "http_status"),
        ],
    )
    with pytest.raises(PySparkException, match="http_status"):
        read_api(spark, urls, **options).collect()
    with pytest.raises(
        (PySparkException, ValueError), match="one string or binary column"
    ):
        read_api(spark, urls, "a string, b string", **options).collect()


def test_live_read_accepts_dataframe_of_urls(spark, tmp_path):
    for page_number in (1, 2):
        (tmp_path / str(page_number)).write_text(page(page_number, 2))
    urls_df = spark.createDataFrame([(f"{BASE_URL}{tmp_path}",)] * 2, "url string")
    pages_df = read_api(
        spark,
        urls_df,
        transport=f"{__name__}:FolderTransport",
        numPartitions=2,
        **NUMBERED_OPTIONS,
    )
    assert_rows_equal(pages_df, [(page(1, 2),), (page(2, 2),)] * 2)


def test_page_ranges_are_split_across_partitions(spark, recording):
    pages_df = read_api(
        spark,
        f"{BASE_URL}/a",
        numPages=5,
        numPartitions=3,
        includeMetadata=True,
        **NUMBERED_OPTIONS,
        **LIVE_OPTIONS,
    )
    assert_rows_equal(
        read_api(
            spark,
            f"{BASE_URL}/a",
            recording=recording,
            numPages=5,
            includeMetadata=True,
            **NUMBERED_OPTIONS,
        ),
        pages_df,
    )
    partitions_df = pages_df.selectExpr("spark_partition_id()", "value")
    assert_rows_equal(
        partitions_df,
        [
            (partition_id, page(n, 5))
            for n, partition_id in enumerate([0, 0, 1, 1, 2], start=1)
        ],
    )


def test_split_evenly_returns_balanced_chunks():
    assert [len(chunk) for chunk in split_evenly(range(800), 3)] == [267, 267, 266]
    assert split_evenly("ab", 3) == ["a", "b"]
    assert split_evenly([], 3) == []


def test_decompression_can_be_disabled(spark, recording):
    assert_rows_equal(
        read_api(spark, f"{BASE_URL}/packed", recording=recording), [("plain",)]
    )
    assert_rows_equal(
        read_api(spark, f"{BASE_URL}/packed", recording=recording, decompress=False),
        [(GZIPPED_BODY,)],
    )


def test_read_requires_base_url(spark):
    with pytest.raises(PySparkException, match="needs a base URL"):
        register(spark).read.format("rest").load()
    with pytest.raises(ValueError, match="needs a base URL"):
        read_api(spark, "")


def test_create_view_escapes_special_characters(spark, recording):
    create_view(
        spark, "odd view", f"{BASE_URL}/it's", endpoint="a\\b", recording=recording
    )
    assert_rows_equal(spark.sql("SELECT value FROM `odd view`"), [("quoted",)])


def test_register_does_not_create_table_function(spark):
    assert not register(spark).catalog.functionExists("rest_pages")


def test_view_paginates_live_api_for_each_input_row(spark):
    apis_df = spark.sql(
        "SELECT name, :base || name AS url FROM VALUES ('a'), ('b') AS apis(name)",
        {"base": f"{BASE_URL}/"},
    )
    create_view(
        spark,
        "live_pages",
        apis_df,
        **NUMBERED_OPTIONS | LIVE_OPTIONS | {"onError": "drop"},
    )
    counts_df = spark.sql("SELECT name, count(*) FROM live_pages GROUP BY name")
    assert_rows_equal(counts_df, [("a", 5), ("b", 1)])


@pytest.mark.parametrize(
    ("budget", "pages"), [({}, 50_000), ({"maxRequests": 800}, 800)]
)
def test_long_recorded_chain_is_split_across_partitions(
    spark, recording, monkeypatch, budget, pages
):
    monkeypatch.setattr(replay, "_BLOCK_PAGES", pages // 4)
    responses_df = spark.range(1, 50_001).selectExpr(
        "id AS response_id",
        "'GET' AS method",
        f"'{BASE_URL}/items' AS url",
        "map('page', string(id)) AS params",
        "1 AS attempt",
        "200 AS status",
        "binary(to_json(struct(id AS page, id < 50000 AS more))) AS body",
    )
    create_view(
        spark,
        "long_chain",
        BASE_URL,
        recording=responses_df.unionByName(recording, True),
        **NUMBERED_OPTIONS,
        **budget,
    )
    pages_df = spark.sql(
        "SELECT spark_partition_id() task, bigint(get_json_object(value, '$.page')) page FROM long_chain"
    )
    totals_df = pages_df.selectExpr(
        "count(DISTINCT task)", "count(*)", "count(DISTINCT page)", "max(page)"
    )
    assert_rows_equal(totals_df, [(4, pages, pages, pages)])


def test_replay_requires_matching_scan_options(spark):
    saved_replay = replay.write_replay(
        spark.sql("SELECT 300L AS page_index, 'x' AS value"),
        ReadOptions.parse({}),
        BASE_URL,
    )
    assert_rows_equal(read_api(spark, BASE_URL, replay=saved_replay), [("x",)])
    with pytest.raises(PySparkException, match="other settings"):
        read_api(spark, BASE_URL, replay=saved_replay, endpoint="other").collect()


def test_options_override_config_file(tmp_path):
    config_file = tmp_path / "scan.json"
    config_file.write_text(
        '{"endpoint": "a", "requestMethod": "POST", "waitMili": null, "numValues": 300}'
    )
    scan = ReadOptions.parse({"configFile": str(config_file), "ENDPOINT": "b"}).scan
    assert (scan.request.endpoint, scan.request.method) == ("b", "POST")
    assert (scan.policy.pause_ms, scan.policy.max_requests) == (1001, 300)


@pytest.mark.parametrize(
    "options",
    [
        {"advance": "jump", "cursorName": "x"},
        {"advance": "token"},
        {"advance": "increment", "cursorName": "page"},
        {"tokenPath": "$..next", "cursorName": "x"},
        {"cursorIn": "body", "cursorName": "x"},
        {"continueOp": "gt", "continueValue": "1.5", "cursorName": "x"},
        {"compress": "zip"},
        {"maxPages": "0"},
        {"minIntervalMs": "-1"},
        {"numPages": "3"},
        {"onError": "ignore"},
        {"params": "[]"},
    ],
)
def test_invalid_options_are_rejected_at_parse_time(options):
    with pytest.raises(ValueError):
        ReadOptions.parse(options)


def test_credentials_do_not_leak_into_errors_or_reprs():
    # The secret is a dummy test value.
    with pytest.raises(ValueError) as exc_info:
        ReadOptions.parse({"headers": '{"authorization": made-up-secret'})
    options = {
        "headers": '{"authorization": "made-up-secret"}',
        "clientKeyPassword": "made-up-secret",
    }
    assert "secret" not in str(exc_info.value) + repr(ReadOptions.parse(options))


@pytest.mark.parametrize("is_live", [False, True])
def test_stream_paginates_across_micro_batches(spark, recording, tmp_path, is_live):
    options = NUMBERED_OPTIONS | (LIVE_OPTIONS if is_live else {"recording": recording})
    stream_df = read_api_stream(
        spark,
        f"{BASE_URL}/a",
        progressPath=tmp_path / "notes",
        maxPagesPerTrigger=2,
        **options,
    )
    for _ in range(2):
        assert_rows_equal(
            run_until_idle(append_sink(stream_df, str(tmp_path))),
            [(page(n, 5),) for n in range(1, 6)],
        )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def make_batch_runner(spark, base_dir, **options):
    """Return a function that publishes pages, restarts the stream and runs one micro-batch."""

    def run_batch(*page_bodies):
        for body in page_bodies:
            (base_dir / str(json.loads(body)["page"])).write_text(body)
        transport = f"{__name__}:FolderTransport"
        stream_df = read_api_stream(
            spark,
            f"{BASE_URL}{base_dir}",
            transport=transport,
            **NUMBERED_OPTIONS,
            **options,
        )
        return sorted(
            row.value
            for row in run_available_now(
                append_sink(stream_df, str(base_dir))
            ).collect()
        )

    return run_batch


def test_restarted_stream_polls_last_page_until_next_page_is_available(spark, tmp_path):
    run_batch = make_batch_runner(
        spark, tmp_path, progressPath=tmp_path / "notes", pollIntervalMs=0
    )
    assert run_batch(page(1, 1)) == run_batch() == [page(1, 1)]
    assert run_batch(page(1, 2), page(2, 2)) == [page(1, 1), page(1, 2), page(2, 2)]


def test_restarted_stream_reads_only_new_pages_when_total_increases(spark, tmp_path):
    run_batch = make_batch_runner(spark, tmp_path, totalPagesPath="$.total")
    assert run_batch(page(1, 2), page(2, 2)) == [page(1, 2), page(2, 2)]
    assert run_batch(page(1, 3), page(3, 3)) == [page(1, 2), page(2, 2), page(3, 3)]
