"""Streaming jobs. Each processes all available input files, and resumes when rerun with the same ``out``."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.operators.records import record_count, records
from restframe.plans.catalogue import BY_KEYSET, EVENT, TITLE
from restframe.plans.lookups import title_lookup
from restframe.plans.tables import api_or_recording, load, load_stream
from restframe.sources.api import UNLIMITED_RETRY_POLICY, Api
from restframe.sources.recorded import RecordedApi
from restframe.storage import output_path
from restframe.streaming import feeds
from restframe.streaming.announced import PageRangeIngestion
from restframe.streaming.chains import ChainIngestion
from restframe.streaming.inferred import schema_inference_sink
from restframe.streaming.repeats import deduplicate_stream
from restframe.streaming.sinks import append_sink, run_available_now
from restframe.table import Table

_HOUR = timedelta(hours=1)
_EVENT_COLUMNS = (
    "event_id",
    "ts",
    "`user` AS user_ref",
    "code",
    "type AS event_type",
    "rating",
)


def page_versions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append a polled page to a table only when its content is new."""
    out = out or output_path(spark, "page-versions")
    pages_df = load_stream(spark, data_dir, "feed_pages").select(
        "feed_id", "page_no", "value"
    )
    versions_df = feeds.deduplicate_page_versions(pages_df).withColumn(
        "n_records", record_count()
    )
    return run_available_now(append_sink(versions_df, out)).drop("value")


def feed_progress(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the page up to which each feed is complete and safe to commit."""
    out = out or output_path(spark, "feed-progress")
    return run_available_now(
        feeds.feed_progress(load_stream(spark, data_dir, "feed_pages"), out)
    )


def distinct_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate events from overlapping polls, append them to a table, and quarantine invalid records."""
    out = out or output_path(spark, "events")
    pages_df = load_stream(spark, data_dir, "feed_pages").select("delivery_id", "value")
    events_df = deduplicate_stream(
        EVENT.valid_records(pages_df).selectExpr(*_EVENT_COLUMNS)
    )
    rejected_df = EVENT.only().checked_records(pages_df).where("reason IS NOT NULL")
    return run_available_now(
        append_sink(events_df, f"{out}/events"),
        append_sink(rejected_df, f"{out}/quarantine"),
    )


def hourly_event_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count distinct events per hour and type; quarantine records timestamped over an hour from their poll.

    By default, deliveries may arrive in any order, and no on-time event is dropped as late. If deliveries
    never lag the latest one by more than a known delay, pass it as ``disorder`` to allow state eviction.
    """
    out = out or output_path(spark, "hourly-counts")
    events_df = EVENT.valid_records(load_stream(spark, data_dir, "feed_pages"))
    is_on_time = feeds.is_on_time("ts", _HOUR)
    counts_sink = feeds.window_count_sink(
        events_df.where(is_on_time).selectExpr(*_EVENT_COLUMNS),
        f"{out}/counts",
        "ts",
        _HOUR,
        ["event_type"],
        F.avg("rating").alias("mean_rating"),
        disorder=None if disorder is None else disorder + 2 * _HOUR,
    )
    return run_available_now(
        counts_sink, append_sink(events_df.where(~is_on_time), f"{out}/not_on_time")
    )


def current_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and title from change events that may arrive out of order."""
    out = out or output_path(spark, "ratings")
    changes_df = (
        EVENT.valid_records(load_stream(spark, data_dir, "feed_pages"))
        .selectExpr(*_EVENT_COLUMNS)
        .where("user_ref != '' AND code != ''")
        .where("event_type = 'unrate' OR event_type = 'rate' AND rating IS NOT NULL")
        .selectExpr(
            "user_ref",
            "code",
            "rating",
            "ts AS rated_at",
            "event_id",
            "event_type = 'unrate' AS unrated",
        )
    )
    order_cols = ["rated_at", "event_id", "unrated", "rating"]
    return run_available_now(
        feeds.upsert_sink(changes_df, out, ["user_ref", "code"], order_cols, "unrated")
    )


def looked_up_watchlist(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Call the detail API for each incoming watchlist entry, and append one response per entry."""
    out = out or output_path(spark, "watchlist-details")
    watchlist_df = load_stream(spark, data_dir, "watchlist").drop("user_ref")
    responses_df = run_available_now(
        feeds.lookup_sink(
            watchlist_df, out, title_lookup(spark, data_dir, api), "entry_id"
        )
    )
    status_expr = "if(outcome = 'page', status, NULL) AS status"
    return responses_df.selectExpr(
        "entry_id", "code", "added_at", "attempts", status_expr, "value"
    )


def growing_inferred_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream landed records into a typed table, evolving its schema as new fields appear; return the schema."""
    pages_df = deduplicate_stream(
        load_stream(spark, data_dir, "landed_pages").select("landing_id", "value"),
        ["landing_id"],
    )
    return run_available_now(
        schema_inference_sink(pages_df, out or output_path(spark, "inferred-stream"))
    )


def resumed_keyset_titles(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Ingest the keyset APIs in two runs: fetch each first page, then restart and fetch the remaining pages.

    The short first run makes some data from every API available early. The second run resumes from
    the saved state, which includes each chain's cursor but not its credentials.
    """
    ingestion = ChainIngestion(
        api_or_recording(spark, data_dir, api),
        BY_KEYSET,
        "chain_id",
        partial(records, schema=TITLE.only("seq").schema),
        out or output_path(spark, "keyset-titles"),
        UNLIMITED_RETRY_POLICY,
        reread=lambda: load(spark, data_dir, "start_requests").where(
            "style = 'keyset'"
        ),
    )
    requests_df = load_stream(spark, data_dir, "start_requests").where(
        "style = 'keyset'"
    )
    run_available_now(ingestion.sink(requests_df, pages_per_leg=1))
    titles_df = run_available_now(ingestion.sink(requests_df))
    return titles_df.select(
        "chain_id", "page_index", "position", "seq", "code", "updated_at"
    )


def announced_pages(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Stream the growing listings, restarting for each recorded run and appending only the new pages.

    If ``api`` is provided, each call performs one additional run.
    """
    out = out or output_path(spark, "announced-pages")
    load_responses = partial(load, spark, data_dir, "growing_responses")

    def get_api_for_run(run_no: int) -> Api:
        return api or RecordedApi(load_responses().where(F.col("run_no") == run_no))

    requests_df = load(spark, data_dir, "growing_requests")
    runs_table = Table(spark, f"{out}/runs")
    ingestion = PageRangeIngestion(
        get_api_for_run,
        requests_df,
        "chain_id",
        "$.pagination.total_pages",
        out,
        UNLIMITED_RETRY_POLICY,
    )
    create_sink = partial(
        ingestion.sink,
        spark.readStream.schema("run_no int").parquet(f"{runs_table.path}/*"),
    )
    for (run_no,) in (
        [(runs_table.version() + 1,)]
        if api
        else sorted(load_responses().select("run_no").distinct().collect())
    ):
        runs_table.append(
            spark.sql(f"SELECT {run_no} AS run_no"), label=f"run-{run_no}"
        )
        run_available_now(create_sink())
    return create_sink().read()
