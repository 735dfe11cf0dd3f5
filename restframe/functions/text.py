"""Strict parsers for string columns. Malformed values return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def non_empty(text: ColumnOrName) -> Column:
    """Return true for a non-empty string, and false for an empty string or null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def to_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _read(text, r"[+-]?[0-9]+", "bigint")


def to_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and fractional part as a double."""
    return _read(text, r"[+-]?[0-9]+(?:\.[0-9]+)?", "double")


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _read(text, _DATE, "date")


def to_time(text: ColumnOrName, data_type: str = "timestamp_ntz") -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SSZ`` with up to six fractional digits, ignoring the session time zone."""
    return _read(text, _TIME, data_type)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch, ignoring the session time zone."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(full_match(text, pattern), text.try_cast(data_type))
