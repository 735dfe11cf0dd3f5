"""Arrow plumbing for the few steps that Spark has no built-in function for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from restframe.functions.text import ColumnOrName
from restframe.session import prepare

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 8 * 1024 * 1024


def map_values(
    function: Callable, data_type: DataType | str, *columns: ColumnOrName
) -> Column:
    """Apply ``function`` to each row, batched by Arrow; a null first argument gives null.

    The result is marked non-deterministic so that the optimizer doesn't copy the call into a
    filter and pay for it twice. Project it to a named column before using it more than once.
    """
    prepare(SparkSession.active())
    if isinstance(data_type, str):
        data_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays):
        rows = zip(*map(values_of, arrays))
        return pa.array(
            [None if row[0] is None else function(*row) for row in rows], arrow_type
        )

    apply.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(apply, data_type).asNondeterministic()(*columns)


def values_of(array: pa.Array) -> list:
    """Like ``to_pylist``, but several times faster where NumPy can keep the values as they are."""
    is_text = array.type in (pa.string(), pa.binary())
    is_plain = pa.types.is_integer(array.type) or pa.types.is_boolean(array.type)
    if array.null_count == len(array):
        return [None] * len(array)
    if is_text or (is_plain and not array.null_count):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Go through Arrow batches row by row."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def rows_to_batches(
    rows: Iterable[Sequence],
    schema: StructType,
    size: Callable[[Sequence], int] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Gather rows into Arrow batches of bounded length and, given a row's ``size``, bytes."""
    arrow_schema = to_arrow_schema(schema)
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += size(row) if size else 0
        if len(pending) >= _MAX_BATCH_ROWS or pending_bytes >= _MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*pending)), schema=arrow_schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema=arrow_schema)


def text_size(row: Sequence) -> int:
    """Return the total length of a row's texts and byte strings."""
    return sum(len(value) for value in row if isinstance(value, str | bytes))
