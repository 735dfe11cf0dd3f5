"""Column functions for HTTP requests and response bodies.

A requests DataFrame has a base ``url`` and, optionally, an ``endpoint``, a ``method`` and the string
maps ``params``, ``headers``, ``form`` and ``cookies``. A null method defaults to GET, a null endpoint
or map is treated as empty, and entries with null values are not sent.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from restframe.functions.arrow import map_values, values_of
from restframe.functions.json import finish_tokens, start_token
from restframe.functions.text import ColumnOrName, as_column
from restframe.protocol.messages import ENCODINGS, MAP_FIELDS, unpack
from restframe.protocol.tokens import read_token
from restframe.session import prepare

REQUEST_PARTS = ("url", "endpoint", "method", *MAP_FIELDS)

_EMPTY_MAP = "CAST(map() AS MAP<STRING, STRING>)"
_DEFAULTS = {
    "url": "CAST(NULL AS STRING)",
    "endpoint": "''",
    "method": "'GET'",
    **dict.fromkeys(MAP_FIELDS, _EMPTY_MAP),
}


def build_request_parts(requests_df: DataFrame) -> dict[str, Column]:
    """Return the seven parts of each row's request as they are sent, with defaults filled in."""
    input_columns = set(requests_df.columns)
    parts = {}
    for name, default in _DEFAULTS.items():
        value_sql = (
            f"map_filter({name}, (k, v) -> v IS NOT NULL)"
            if name in MAP_FIELDS
            else name
        )
        parts[name] = F.expr(
            f"coalesce({value_sql}, {default})" if name in input_columns else default
        )
    return parts


def request_url(url: ColumnOrName, endpoint: ColumnOrName) -> Column:
    """Return ``url/endpoint``, stripping one leading slash from the endpoint; null if ``url`` is null or empty."""
    path = F.regexp_replace(F.coalesce(endpoint, F.lit("")), r"\A/", "")
    return F.concat(F.nullif(url, F.lit("")), F.lit("/"), path)


def encode_form(entries: ColumnOrName) -> Column:
    """Encode a map as an ``application/x-www-form-urlencoded`` string, sorted by key."""
    pairs = F.transform(
        _sorted_non_null_entries(entries),
        lambda entry: F.concat_ws(
            "=", F.url_encode(entry["key"]), F.url_encode(entry["value"])
        ),
    )
    return F.concat_ws("&", pairs)


def format_map_entries(entries: ColumnOrName) -> Column:
    """Format a map as an array of unencoded ``key=value`` strings, sorted by key."""
    return F.transform(
        _sorted_non_null_entries(entries),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )


def entry_names(entries: ColumnOrName) -> Column:
    """Return the sorted map keys that have non-null values."""
    return _sorted_non_null_entries(entries)["key"]


def _sorted_non_null_entries(entries: ColumnOrName) -> Column:
    return F.sort_array(
        F.map_entries(F.map_filter(entries, lambda _, value: F.isnotnull(value)))
    )


def with_entry(entries: ColumnOrName, name: Column | str, value: Column) -> Column:
    """Upsert one entry into a map, treating a null map as empty."""
    other_entries = F.map_filter(
        F.coalesce(entries, F.expr(_EMPTY_MAP)), lambda key, _: key != name
    )
    return F.map_concat(other_entries, F.create_map(F.lit(name), value.cast("string")))


def body_bytes(body: ColumnOrName, encoding: Column) -> Column:
    """Decompress a body by its content encoding. Return empty bytes if it is null, and null if it is corrupt."""
    body = F.coalesce(body, F.lit(b""))
    is_compressed = encoding.isin(*ENCODINGS)
    decompressed = map_values(
        unpack, BinaryType(), F.when(is_compressed, body), encoding
    )
    return F.when(is_compressed, decompressed).otherwise(body)


def body_text(body: ColumnOrName, encoding: Column) -> Column:
    """Decompress a body and decode it as UTF-8, with U+FFFD for invalid bytes; null if decompression fails.

    Only compressed or malformed bodies leave the JVM.
    """
    text, undecoded = _split_text_and_binary(body, encoding)
    return F.coalesce(text, map_values(_decode_body, StringType(), undecoded, encoding))


def extract_body_token(
    body: ColumnOrName, encoding: Column, path: str | Column
) -> Column:
    """Return the ``token`` at ``path`` and a ``broken`` flag for corrupt bodies, in a single Python UDF call."""
    prepare(SparkSession.active())
    text, undecoded = _split_text_and_binary(body, encoding)
    token_udf = F.arrow_udf(
        _read_body_tokens, "token string, broken boolean"
    ).asNondeterministic()
    return token_udf(
        start_token(F.when(F.lit(path).isNotNull(), text), path), undecoded, encoding
    )


def _split_text_and_binary(
    body: ColumnOrName, encoding: Column
) -> tuple[Column, Column]:
    """Return ``(text, null)`` for an uncompressed, valid UTF-8 body, and ``(null, bytes)`` otherwise."""
    body = F.coalesce(body, F.lit(b""))
    is_plain_text = ~encoding.isin(*ENCODINGS).eqNullSafe(True) & F.is_valid_utf8(
        body.cast("string")
    )
    return F.when(is_plain_text, body.cast("string")), F.when(~is_plain_text, body)


def _read_body_tokens(readings, bodies, encodings):
    tokens = values_of(finish_tokens(readings))
    corrupt = [False] * len(bodies)
    for index, (body, encoding, path) in enumerate(
        zip(*map(values_of, (bodies, encodings, readings.field("path"))))
    ):
        if body is not None:
            text = _decode_body(body, encoding)
            tokens[index], corrupt[index] = (
                read_token(text, path) if text and path else None
            ), text is None
    return pa.StructArray.from_arrays(
        [pa.array(tokens, pa.string()), pa.array(corrupt)], ["token", "broken"]
    )


def _decode_body(body: bytes, encoding: str | None) -> str | None:
    decompressed = unpack(body, encoding)
    return None if decompressed is None else decompressed.decode(errors="replace")


def response_header(name: str, headers: ColumnOrName = "response_headers") -> Column:
    """Look up a response header by its lowercase name; null if it is absent."""
    return F.try_element_at(headers, F.lit(name))


def is_success(status: ColumnOrName = "status") -> Column:
    """Return whether the status code is 2xx; null if the status is null."""
    return as_column(status).between(200, 299)
