"""Skew-tolerant deduplication for streams with heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key (all columns by default), regardless of how late duplicates arrive."""
    return deduplicate_within_partitions(stream, keys).dropDuplicates(
        keys and list(keys)
    )


def deduplicate_within_partitions(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Unlike in batch queries, streaming ``dropDuplicates`` has no map-side partial aggregation, so it
    would shuffle every duplicate of a row to a single task.
    """
    keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
