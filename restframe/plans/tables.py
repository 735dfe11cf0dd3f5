"""Schemas and loaders for the built-in jobs' input tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restframe.session import prepare
from restframe.sources.api import Api
from restframe.sources.recorded import RecordedApi
from restframe.storage import size_in_bytes

_MAP = "map<string,string>"
_MAPS = f"params {_MAP}, headers {_MAP}, form {_MAP}, cookies {_MAP}"

SCHEMAS = {
    # One row per recorded HTTP request/response pair.
    "responses": (
        f"response_id long, host string, method string, url string, {_MAPS}, attempt int, "
        "sent_at timestamp_ntz, connect_ms int, read_ms int, status int, "
        f"response_headers {_MAP}, body binary"
    ),
    # Published rate limits for each host.
    "api_hosts": "host string, min_interval_ms int, quota_per_minute int",
    # The initial request of each chain; style is the API's pagination style.
    "start_requests": (
        f"chain_id long, style string, url string, endpoint string, method string, {_MAPS}"
    ),
    # The base URL and JSON configuration of each scan.
    "scan_configs": "scan_id long, url string, conf string",
    # Raw pages stored by earlier scans. Rows with the same landing_id are duplicates.
    "landed_pages": (
        "landing_id long, chain_id long, host string, run_date date, page_index long, "
        "fetched_at timestamp_ntz, value string"
    ),
    # The titles table before the landed pages are merged in.
    "title_store": (
        "code string, name string, kind string, score double, members long, "
        "updated_at timestamp_ntz"
    ),
    # Resume points saved by earlier scans of each chain.
    "saved_cursors": (
        "save_id long, chain_id long, next_cursor string, next_page_index long, "
        "saved_at timestamp_ntz"
    ),
    # Titles saved by users. Rows with the same entry_id are duplicates.
    "watchlist": "entry_id long, user_ref string, url string, code string, added_at timestamp_ntz",
    # One row per poll result from a page-numbered event feed.
    "feed_pages": (
        "delivery_id long, feed_id long, page_no long, received_at timestamp_ntz, value string"
    ),
    # Captured catalogue web pages (site_pages) and raw pages from other sites (pages).
    "site_pages": "capture_id long, url string, fetched_at timestamp_ntz, html string",
    "pages": "page_id long, url string, html string",
    # Image files and their manually annotated bounding boxes.
    "image_files": "image_id long, origin string, subset string, content binary",
    "image_boxes": "box_id long, image_id long, label string, x0 int, y0 int, x1 int, y1 int",
}
# Initial requests and per-run recorded responses for listings that gain pages over time.
SCHEMAS["growing_requests"] = SCHEMAS["start_requests"].replace("style string, ", "")
SCHEMAS["growing_responses"] = f"{SCHEMAS['responses']}, run_no int"

# At or above this size per core, a scan uses all cores without repartitioning.
_SPLIT_BYTES = 8 * 1024 * 1024
_MIN_TASK_BYTES = 64 * 1024
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return (
        prepare(spark).read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to decode, repartitioning it if it is too small to split."""
    return repartition_if_small(
        load(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source table at ``path`` is too small for the scan to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = size_in_bytes(df.sparkSession, path)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SPLIT_BYTES
        else df
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, scaling the micro-batch size with the cluster's parallelism."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = (
        prepare(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # The braces make the path a glob pattern, so it can match a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def api_or_recording(spark: SparkSession, data_dir: str, api: Api | None = None) -> Api:
    """Return ``api`` if provided, otherwise a ``RecordedApi`` that replays the ``responses`` table."""
    return api or RecordedApi(load(spark, data_dir, "responses"))


def start_requests(spark: SparkSession, data_dir: str, *styles: str) -> DataFrame:
    """Load the initial requests, optionally filtered to the given pagination ``styles``."""
    requests_df = load_repartitioned(spark, data_dir, "start_requests")
    return requests_df.where(requests_df.style.isin(*styles)) if styles else requests_df
