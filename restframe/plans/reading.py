"""Jobs that read APIs through the ``rest`` data source in batch, SQL and streaming queries."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from restframe.operators.records import records
from restframe.plans.catalogue import TITLE
from restframe.plans.tables import load, start_requests
from restframe.sources.live import LiveApi
from restframe.sources.options import connection_options
from restframe.sources.rest import create_view, read_api, read_api_stream
from restframe.storage import output_path
from restframe.streaming.sinks import append_sink, run_until_idle

MAIN_CATALOGUE = "https://api.mainshelf.example"

_CONFIG_FILE = Path(__file__).with_name("numbered_titles.json")
_UNLIMITED_RETRY_OPTIONS = {
    "maxRetries": "unlimited",
    "connectTimeoutMs": 0,
    "readTimeoutMs": 0,
    "onError": "drop",
}
_NUMBERED_TITLES_OPTIONS = {
    "endpoint": "v2/titles",
    "params": {"page": "1"},
    "tokenPath": "$.pagination.has_next_page",
    "continueOp": "eq",
    "continueValue": "true",
    "advance": "increment",
    "cursorName": "page",
    **_UNLIMITED_RETRY_OPTIONS,
}
_OPAQUE_CURSOR_OPTIONS = {
    "tokenPath": "$.next",
    "continueOp": "ne",
    "continueValue": "null",
    "cursorName": "cursor",
    **_UNLIMITED_RETRY_OPTIONS,
}


def main_catalogue_pages(
    spark: SparkSession, data_dir: str, api: LiveApi | None = None
) -> DataFrame:
    """Read the main catalogue as one row per page, using settings from a configuration file."""
    source_options = _source_options(spark, data_dir, api)
    return read_api(
        spark, MAIN_CATALOGUE, configFile=_CONFIG_FILE, onError="drop", **source_options
    )


def titles_by_kind(
    spark: SparkSession, data_dir: str, api: LiveApi | None = None
) -> DataFrame:
    """Register the main catalogue as a SQL view, and aggregate its records by kind."""
    source_options = _source_options(spark, data_dir, api)
    create_view(
        spark,
        "main_catalogue",
        MAIN_CATALOGUE,
        **_NUMBERED_TITLES_OPTIONS | source_options,
    )
    return spark.sql(
        """
        SELECT kind,
               count(*) AS n_records,
               count(DISTINCT nullif(code, '')) AS n_titles,
               sum(members) AS total_members,
               avg(score) AS mean_score
        FROM {titles}
        GROUP BY kind
        """,
        titles=records(
            spark.table("main_catalogue"), TITLE.only("kind", "members", "score").schema
        ),
    )


def all_numbered_pages(
    spark: SparkSession, data_dir: str, api: LiveApi | None = None
) -> DataFrame:
    """Read all numbered catalogues into a ``body`` column, in a single scan with a shared configuration."""
    urls_df = (
        start_requests(spark, data_dir, "numbered")
        .where("url != ''")
        .select("url")
        .distinct()
    )
    source_options = _source_options(spark, data_dir, api)
    return read_api(
        spark, urls_df, "body string", **_NUMBERED_TITLES_OPTIONS | source_options
    )


def cursor_pages_from_sql(
    spark: SparkSession, data_dir: str, api: LiveApi | None = None
) -> DataFrame:
    """Select the opaque-cursor chains in SQL, register their pages as a view, and query it."""
    requests_df = spark.sql(
        "SELECT * EXCEPT (style) FROM {requests} WHERE style = 'cursor'",
        requests=start_requests(spark, data_dir),
    )
    source_options = _source_options(spark, data_dir, api)
    create_view(
        spark,
        "cursor_pages",
        requests_df,
        includeMetadata=True,
        **_OPAQUE_CURSOR_OPTIONS | source_options,
    )
    return spark.sql("SELECT chain_id, page_index, cursor, value FROM cursor_pages")


def streamed_catalogue_pages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    api: LiveApi | None = None,
) -> DataFrame:
    """Stream the main catalogue's pages into a table until the source is idle."""
    out = out or output_path(spark, "catalogue-pages")
    options = _NUMBERED_TITLES_OPTIONS | _source_options(spark, data_dir, api)
    pages_df = read_api_stream(
        spark, MAIN_CATALOGUE, progressPath=f"{out}/progress", **options
    )
    return run_until_idle(append_sink(pages_df, out))


def _source_options(
    spark: SparkSession, data_dir: str, api: LiveApi | None
) -> dict[str, object]:
    """Build source options from the connection settings and limits of ``api``, defaulting to recorded responses."""
    if api is None:
        return {"recording": load(spark, data_dir, "responses")}
    return {
        **connection_options(api.connection),
        "transport": f"{api.transport.__module__}:{api.transport.__qualname__}",
        "maxRetries": api.max_tries - 1 if api.max_tries else "unlimited",
        "connectTimeoutMs": api.timeout_ms,
        "readTimeoutMs": api.timeout_ms,
    }
