"""Hash keys for looking up requests in a recording and for identifying rows.

Strings are length-prefixed, so different requests can never serialize to the same text.
Functions that return SQL also take SQL expressions as arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restframe.functions.text import quoted
from restframe.protocol.messages import MAP_FIELDS

_DIGEST_DIGITS = 32
_PRECISE_TIMESTAMP_OPTIONS = "map('timestampFormat', 'y-M-d H:m:s.SSSSSSXXX', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"


def entry_text(map_name: str, name: str, value: str) -> str:
    """Return SQL that serializes one map entry, yielding null for a null value."""
    return f"concat({map_name}, ':', length({name}), ':', {name}, length({value}), ':', {value})"


def request_key(url: str, without_entry: str = "NULL") -> str:
    """Return SQL that hashes ``url``, the ``method`` column and all request map entries except ``without_entry``."""
    all_entries = f"concat({', '.join(map(_entry_texts, MAP_FIELDS))})"
    sorted_entries = (
        f"sort_array(array_remove({all_entries}, coalesce({without_entry}, '')))"
    )
    return digest(
        f"concat_ws('\\n', length(method), method, length({url}), {url}, {sorted_entries})"
    )


def digest(text: str) -> str:
    """Return SQL that hashes text to 128 bits; 64 bits would collide across billions of requests."""
    return f"unhex(left(sha2({text}, 256), {_DIGEST_DIGITS}))"


def row_digest(*columns: str) -> Column:
    """Hash the values of the named columns, regardless of their types."""
    return F.expr(
        digest(
            f"to_json(struct({', '.join(map(quoted, columns))}), {_PRECISE_TIMESTAMP_OPTIONS})"
        )
    )


def _entry_texts(name: str) -> str:
    entry_sql = entry_text(f"'{name}'", "e.key", "e.value")
    return f"coalesce(transform(map_entries({name}), e -> {entry_sql}), array())"
