"""Stream processing for polled feeds whose pages may be duplicated, grow, or arrive late or out of order.

Each delivery has a ``feed_id``, a 1-based ``page_no``, a ``received_at`` timestamp and a ``value``.
Results are independent of batch sizes and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import epoch_micros, from_epoch_micros
from restframe.operators.lookups import Lookup
from restframe.operators.records import is_readable
from restframe.operators.skew import greatest_per_key
from restframe.streaming.repeats import (
    deduplicate_stream,
    deduplicate_within_partitions,
)
from restframe.streaming.sinks import Sink, batch_append_sink, merge_sink

_PAGES_PER_WORD = 62


def deduplicate_page_versions(deliveries: DataFrame) -> DataFrame:
    """Emit each distinct version of a page once. State stores ``value_sha256`` rather than the page body."""
    hashed_df = deliveries.withColumn("value_sha256", F.sha2("value", 256))
    return deduplicate_stream(hashed_df, ["feed_id", "page_no", "value_sha256"])


def feed_progress(
    deliveries: DataFrame, folder: str, records_path: str = "$.data"
) -> Sink:
    """Track each feed's last contiguous page and the number of missing pages after it.

    Received pages are stored as a bitmap with one row per word, so a long feed's state is distributed
    across tasks and merged with ``bit_or``. Reading the sink returns ``committed_page``, ``highest_page``,
    ``missing_pages`` and ``last_received_at``.
    """
    page_index = F.when(
        (F.col("page_no") >= 1) & is_readable("value", records_path),
        F.col("page_no") - 1,
    )
    page_bits = deliveries.withColumn("index", page_index).selectExpr(
        "feed_id",
        f"coalesce(index DIV {_PAGES_PER_WORD}, 0) AS word",
        f"coalesce(shiftleft(1L, int(index % {_PAGES_PER_WORD})), 0) AS bits",
        "received_at",
    )
    bitmap_sink = merge_sink(page_bits, folder, _merge_page_bitmaps)
    return Sink(bitmap_sink.writer, lambda: _compute_feed_progress(bitmap_sink.read()))


def _merge_page_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy("feed_id", "word").agg(
        F.bit_or("bits").alias("bits"), F.max("received_at").alias("received_at")
    )


def _compute_feed_progress(words: DataFrame) -> DataFrame:
    # A gap may fall in a bitmap word with no row, so add zero rows for word 0 and each word's successor.
    padding_expr = F.expr(
        """array(struct(word, bits), struct(word + 1 AS word, 0L AS bits),
                 struct(0L AS word, 0L AS bits))"""
    )
    padded_df = _merge_page_bitmaps(
        words.select("feed_id", "received_at", F.inline(padding_expr))
    )
    page_offset = f"try_multiply(word, {_PAGES_PER_WORD})"
    trailing_ones = "bit_count(bits & ~(bits + 1))"
    committed_page = f"min(if({trailing_ones} < {_PAGES_PER_WORD}, {page_offset} + {trailing_ones}, NULL))"
    highest_page = f"max(if(bits > 0, {page_offset} + length(bin(bits)), 0))"
    return padded_df.groupBy("feed_id").agg(
        F.expr(f"{committed_page} AS committed_page"),
        F.expr(f"{highest_page} AS highest_page"),
        F.expr(f"{highest_page} - sum(bit_count(bits)) AS missing_pages"),
        F.max("received_at").alias("last_received_at"),
    )


def is_on_time(time_col: str, tolerance: timedelta) -> Column:
    """Check whether the event time in ``time_col`` is within ``tolerance`` before or after ``received_at``."""
    diff_micros = F.abs(epoch_micros(time_col) - epoch_micros("received_at"))
    return diff_micros <= tolerance // timedelta(microseconds=1)


def window_count_sink(
    events: DataFrame,
    folder: str,
    time_col: str,
    window_duration: timedelta,
    group_cols: Sequence[str],
    *aggregates: Column,
    disorder: timedelta | None = None,
) -> Sink:
    """Count distinct ``events`` per tumbling window on ``time_col``, as ``window_start`` and ``n_events``.

    Counts are updated with each micro-batch, so open windows are included. ``disorder`` is the maximum
    time an event may lag behind the latest one. Setting it adds a watermark so Spark can evict old
    state; without it, late events are never dropped.
    """
    timestamped_df = deduplicate_within_partitions(events).withColumn(
        "_instant", F.timestamp_micros(epoch_micros(time_col))
    )
    if disorder is not None:
        timestamped_df = timestamped_df.withWatermark(
            "_instant", f"{disorder.total_seconds() + 1} seconds"
        )
    counts = (
        timestamped_df.dropDuplicates()
        .groupBy(
            F.window("_instant", f"{window_duration.total_seconds()} seconds"),
            *group_cols,
        )
        .agg(F.count("*").alias("n_events"), *aggregates)
    )
    window_start = from_epoch_micros(F.unix_micros("window.start")).alias(
        "window_start"
    )
    return merge_sink(
        counts.select(window_start, *counts.columns[1:]),
        folder,
        lambda updates: greatest_per_key(
            updates, ["window_start", *group_cols], ["n_events"]
        ),
        mode="update",
    )


def upsert_sink(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
    deleted_col: str,
) -> Sink:
    """Upsert the latest change per key by ``order_cols``. Reads exclude rows flagged by ``deleted_col``.

    Tombstones stay in the table so that a late-arriving older change can't restore a deleted row.
    """
    latest_sink = merge_sink(
        changes, folder, lambda df: greatest_per_key(df, keys, order_cols)
    )
    return Sink(
        latest_sink.writer,
        lambda: latest_sink.read().where(~F.col(deleted_col)).drop(deleted_col),
    )


def lookup_sink(stream: DataFrame, folder: str, lookup: Lookup, key: str) -> Sink:
    """Deduplicate by ``key``, enrich with ``lookup`` and append. Each distinct lookup runs once per batch."""
    deduplicated_df = deduplicate_stream(stream.where(lookup.has_key()), [key])
    return batch_append_sink(deduplicated_df, folder, lookup.enrich)
