"""Test helpers for comparing results and building small tables and HTTP recordings."""

from __future__ import annotations

import datetime as dt
import json
import math
import struct
import zlib
from collections import Counter
from contextlib import contextmanager
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from restframe.plans.tables import SCHEMAS
from restframe.storage import scratch_path
from tests.bruteforce.images import PNG_SIGNATURE, predict

BASE_URL = "https://api.example"
NOON = dt.datetime(2025, 3, 1, 12)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(sorted(value.items()))
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.11g}")
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows_equal(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {str(unexpected[:3])[:900]}; "
        f"{len(missing)} rows lacking, such as {str(missing[:3])[:900]}"
    )


def arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(SCHEMAS[table_name]))
    )


def write_table(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


class Recording:
    """Builder for recorded HTTP exchanges. Each response added for a request counts as its next attempt."""

    def __init__(self):
        self.rows = []
        self._attempts = Counter()

    def add(self, url, body=None, status=200, reply=None, **columns):
        url = url if "://" in url else f"{BASE_URL}/{url}"
        if not isinstance(body, bytes | None):
            body = (body if isinstance(body, str) else json.dumps(body)).encode()
        row = {"method": "GET", "url": url, **columns}
        key_fields = ("method", "url", "params", "headers", "form", "cookies")
        request_key = _normalize_value([row.get(name) or None for name in key_fields])
        self._attempts[request_key] = row.get(
            "attempt", self._attempts[request_key] + 1
        )
        self.rows.append(
            {
                "response_id": len(self.rows),
                "host": url.split("/")[2],
                "attempt": self._attempts[request_key],
                "sent_at": NOON + dt.timedelta(seconds=len(self.rows)),
                "status": status,
                "response_headers": reply,
                "body": body,
                **row,
            }
        )
        return self

    def redirect(self, url, location, **columns):
        location = location if "://" in location else f"{BASE_URL}/{location}"
        return self.add(url, status=302, reply={"location": location}, **columns)

    def frame(self, spark):
        return spark.createDataFrame(
            arrow_table("responses", self.rows), SCHEMAS["responses"]
        )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def intermediate_files(spark):
    """Return the files in this session's scratch and checkpoint directories."""
    directories = (
        scratch_path(spark, "any").rpartition("/")[0],
        spark.sparkContext.getCheckpointDir(),
    )
    return {
        file
        for directory in directories
        for file in Path(directory.removeprefix("file:")).rglob("*")
        if file.is_file()
    }


def encode_png(pixels, filters=(0,), interlaced=False):
    """Encode a (height, width, channels) array as a PNG, cycling through the given scanline filters."""

    def encode_chunk(chunk_type, data):
        return (
            len(data).to_bytes(4)
            + chunk_type
            + data
            + zlib.crc32(chunk_type + data).to_bytes(4)
        )

    height, width, channels = pixels.shape
    passes = [pixels]
    if interlaced:
        passes = [pixels[::8, ::8]]
        for stride in (8, 4, 2):
            passes += [
                pixels[::stride, stride // 2 :: stride],
                pixels[stride // 2 :: stride, :: stride // 2],
            ]
    data = bytearray()
    for subimage in (subimage for subimage in passes if subimage.size):
        rows = [
            bytes(channels) + row.astype("uint8").tobytes()
            for row in [0 * subimage[0], *subimage]
        ]
        for filter_type, prev_row, row in zip(cycle(filters), rows, rows[1:]):
            data.append(filter_type)
            for x in range(channels, len(row)):
                data.append(
                    (
                        row[x]
                        - predict(
                            filter_type,
                            row[x - channels],
                            prev_row[x],
                            prev_row[x - channels],
                        )
                    )
                    % 256
                )
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlaced)
    compressed = zlib.compress(data)
    idat_chunks = encode_chunk(b"IDAT", compressed[:9]) + encode_chunk(
        b"IDAT", compressed[9:]
    )
    return (
        PNG_SIGNATURE
        + encode_chunk(b"IHDR", header)
        + idat_chunks
        + encode_chunk(b"IEND", b"")
    )
