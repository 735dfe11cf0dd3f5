"""Exactly-once table sinks, and helpers that run them until all available input is processed.

A sink's ``folder`` contains its ``table`` and ``checkpoint`` directories. Restarting with the same
``folder`` resumes where the previous run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from restframe.storage import intermediate_path, releasing_intermediates
from restframe.table import Table

Transform = Callable[[DataFrame], DataFrame]


class Sink(NamedTuple):
    """A configured stream ``writer`` and a ``read`` function that returns its output so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def append_sink(stream: DataFrame, folder: str) -> Sink:
    """Append a stream's rows to a Parquet table."""
    table_path = f"{folder}/table"
    writer = stream.writeStream.format("parquet").option("path", table_path)
    return Sink(
        with_checkpoint(writer, folder),
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(table_path),
    )


def batch_append_sink(
    stream: DataFrame,
    folder: str,
    transform: Transform,
    on_commit: Callable[[Table, int], None] | None = None,
) -> Sink:
    """Apply ``transform`` to each micro-batch and append the result, skipping batches already committed.

    ``on_commit`` is called with the table and batch ID after each commit, and again if the batch is replayed.
    """
    table = Table(stream.sparkSession, f"{folder}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_label(batch_id)):
            with releasing_intermediates(stream.sparkSession):
                table.append(
                    transform(_stage_in_session(stream.sparkSession, batch_df)),
                    batch_label(batch_id),
                )
        else:
            _force_evaluation(batch_df)
        if on_commit:
            with releasing_intermediates(stream.sparkSession):
                on_commit(table, batch_id)

    return Sink(
        with_checkpoint(stream.writeStream.foreachBatch(append_batch), folder),
        lambda: (
            table.read() if table.exists() else transform(create_empty_batch(stream))
        ),
    )


def merge_sink(
    stream: DataFrame, folder: str, combine: Transform, mode: str = "append"
) -> Sink:
    """Merge each micro-batch into a table using ``combine``; see ``Table.merge``."""
    table = Table(stream.sparkSession, f"{folder}/table")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_label(batch_id)):
            table.merge(batch_df, combine, batch_label(batch_id))
        else:
            _force_evaluation(batch_df)

    return Sink(
        with_checkpoint(
            stream.writeStream.outputMode(mode).foreachBatch(merge_batch), folder
        ),
        lambda: combine(table.read() if table.exists() else create_empty_batch(stream)),
    )


def run_available_now(*sinks: Sink) -> DataFrame:
    """Run the sinks concurrently on all currently available input and return the first sink's table."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return sinks[0].read()


def run_until_idle(sink: Sink) -> DataFrame:
    """Run a sink until idle, including batches triggered by its own output, and return its table."""
    query = sink.writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sink.read()


def with_checkpoint(writer: DataStreamWriter, folder: str) -> DataStreamWriter:
    """Set the stream's checkpoint location to a subdirectory of ``folder``."""
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"batch-{batch_id}"


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    )
    return stream.sparkSession.range(0).select(*null_cols)


def _stage_in_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Stage a batch and reload it in ``spark``, since a stateful stream's session disables skew handling."""
    path = intermediate_path(spark, "batch")
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def _force_evaluation(batch_df: DataFrame) -> None:
    # A stateful query only commits state for batches that are fully consumed.
    batch_df.write.format("noop").mode("append").save()
