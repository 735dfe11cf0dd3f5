"""The ``rest`` data source: paginated APIs for ``spark.read``, ``spark.readStream`` and SQL."""

from __future__ import annotations

import json
import weakref
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader

from restframe.functions.http import REQUEST_PARTS
from restframe.functions.json import as_type
from restframe.functions.text import quoted
from restframe.operators.requests import build_requests, with_cursor
from restframe.operators.skew import explode_range
from restframe.session import prepare
from restframe.sources.live import LiveApi
from restframe.sources.options import FAILURE_OUTCOMES, ReadOptions, serialize_options
from restframe.sources.readers import BatchReader, default_schema, page_parts
from restframe.sources.recorded import RecordedApi
from restframe.sources.replay import ReplayReader, write_replay
from restframe.streaming.readers import (
    ChainStreamReader,
    PageRangeStreamReader,
    ReplayStreamReader,
)

FORMAT = "rest"

_registered_sessions = weakref.WeakSet()


class RestDataSource(DataSource):
    """Data source that paginates from each base URL and returns one row per page."""

    def __init__(self, options: dict[str, str]) -> None:
        super().__init__(options)
        self._urls = _validate_urls(
            json.loads(options.get("paths", "[]")) or [options.get("path")]
        )
        self._settings = ReadOptions.parse(options)
        if self._settings.replay and len(self._urls) > 1:
            raise ValueError("a replay holds the pages of one base URL")

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return default_schema(self._settings)

    def reader(self, schema: StructType) -> DataSourceReader:
        if self._settings.replay:
            return ReplayReader(self._settings, schema, self._urls[0])
        return BatchReader(self._settings, schema, self._urls)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if len(self._urls) > 1:
            raise ValueError(
                "a stream reads one base URL; use ChainIngestion for a table of them"
            )
        if self._settings.replay:
            return ReplayStreamReader(self._settings, schema, self._urls[0])
        if self._settings.total_pages_path:
            return PageRangeStreamReader(self._settings, schema, self._urls[0])
        return ChainStreamReader(self._settings, schema, self._urls[0])


def register(spark: SparkSession) -> SparkSession:
    """Register the ``rest`` data source with the session if it is not already registered."""
    if spark not in _registered_sessions:
        prepare(spark)
        spark.dataSource.register(RestDataSource)
        _registered_sessions.add(spark)
    return spark


def read_api(
    spark: SparkSession,
    urls: str | Sequence[str] | DataFrame,
    schema: StructType | str | None = None,
    recording: DataFrame | None = None,
    **options: object,
) -> DataFrame:
    """Read the pages of one or more base URLs into a DataFrame, using the same options for each.

    ``urls`` may be a DataFrame of any size with a ``url`` column. Columns named after request fields
    override the corresponding options, and all other columns are passed through. If ``recording`` is
    given, responses are replayed from it instead of being fetched over the network.
    """
    if not isinstance(urls, DataFrame):
        paths = _validate_urls([urls] if isinstance(urls, str | None) else urls)
        if recording is None or len(paths) == 1:
            source_options = _source_options(paths[0], schema, recording, options)
            return register(spark).read.load(paths, FORMAT, schema, **source_options)
        urls = _urls_to_df(spark, paths)
    settings = ReadOptions.parse(serialize_options(options))
    schema = as_type(schema or default_schema(settings))
    extra_cols = [name for name in urls.columns if name not in REQUEST_PARTS]
    fields = page_parts(settings, schema)
    return (
        _pages(urls, settings, fields, recording)
        .select(*map(quoted, extra_cols), *fields)
        .toDF(*extra_cols, *schema.names)
    )


def read_api_stream(
    spark: SparkSession,
    url: str,
    schema: StructType | str | None = None,
    recording: DataFrame | None = None,
    **options: object,
) -> DataFrame:
    """Read the pages of a base URL as an append-only stream with the same schema as ``read_api``."""
    return register(spark).readStream.load(
        url, FORMAT, schema, **_source_options(url, schema, recording, options)
    )


def create_view(
    spark: SparkSession,
    name: str,
    urls: str | DataFrame,
    recording: DataFrame | None = None,
    **options: object,
) -> None:
    """Create or replace a temporary SQL view over an API, using the given data source options.

    If ``urls`` is a DataFrame of requests, such as a SQL query result, the view contains the pages for every row.
    """

    def to_sql_literal(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    if isinstance(urls, DataFrame):
        read_api(spark, urls, None, recording, **options).createOrReplaceTempView(
            quoted(name)
        )
        return
    view_options = {"path": urls, **_source_options(urls, None, recording, options)}
    options_sql = ", ".join(
        f"{to_sql_literal(key)} {to_sql_literal(value)}"
        for key, value in view_options.items()
    )
    register(spark).sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} USING {FORMAT} OPTIONS ({options_sql})"
    )


def _validate_urls(urls: Sequence[str | None]) -> list[str]:
    if not urls or not all(urls):
        raise ValueError(f"the {FORMAT} source needs a base URL to load")
    return list(urls)


def _urls_to_df(spark: SparkSession, urls: list[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.explode(F.lit(urls)).alias("url"))


def _source_options(
    url: str,
    schema: StructType | str | None,
    recording: DataFrame | None,
    options: dict[str, object],
) -> dict[str, str]:
    """Serialize the options. Any recording is replayed here because the data source cannot perform joins."""
    urls = _validate_urls([url])
    serialized = serialize_options(options)
    if recording is None:
        return serialized
    settings = ReadOptions.parse(serialized)
    fields = page_parts(settings, as_type(schema or default_schema(settings)))
    pages = _pages(
        _urls_to_df(recording.sparkSession, urls), settings, fields, recording
    )
    return serialized | {
        "replay": write_replay(
            pages.select(*dict.fromkeys(["page_index", *fields])), settings, url
        )
    }


def _pages(
    urls: DataFrame,
    settings: ReadOptions,
    fields: list[str],
    recording: DataFrame | None,
) -> DataFrame:
    """Produce the source's rows with ``Api.follow``, since a data source cannot take a DataFrame as input."""
    scan, policy = settings.scan, settings.scan.policy
    if recording is None:
        limits = {"max_tries": policy.max_tries, "timeout_ms": 0}
        api = LiveApi(
            scan.connection,
            settings.num_partitions,
            transport=settings.open_transport,
            **limits,
        )
    else:
        api = RecordedApi(recording)

    request_defaults = {
        name: value
        for name, value in vars(scan.request).items()
        if name not in urls.columns
    }
    requests = build_requests(urls, **request_defaults).withColumn(
        "_first_index", F.lit(0)
    )
    if settings.num_pages:
        with_bounds = requests.withColumn("_last_index", F.lit(settings.num_pages - 1))
        page_requests = explode_range(with_bounds, "_first_index", 0, "_last_index")
        cursor = int(scan.start().cursor) + F.col("_first_index") * scan.paging.step
        requests = with_cursor(
            page_requests, cursor, scan.paging.cursor_in, scan.paging.cursor_name
        )
        policy = replace(policy, max_pages=1)
    attempt_log = api.follow(
        requests, scan.paging, policy, keep=["body" if "body" in fields else "value"]
    )
    row_filter = F.col("outcome") == "page"
    if settings.on_error == "keep":
        row_filter |= F.isnotnull("end")
    elif settings.on_error == "fail":
        message = F.concat(F.lit("a chain ended early: "), F.coalesce("problem", "end"))
        row_filter = F.when(
            F.col("end").isin(*FAILURE_OUTCOMES), F.raise_error(message)
        ).otherwise(row_filter)
    pages = attempt_log.where(row_filter).withColumn(
        "page_index", F.col("_first_index") + F.col("page_index")
    )
    return pages.withColumnsRenamed({"tries": "attempts", "problem": "error"})
