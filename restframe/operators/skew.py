"""Skew-resistant joins, deduplication and running aggregates for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName, as_column
from restframe.storage import checkpoint, stage

SLICE = "_slice"

# Chunk sizes for splitting a range level by level, so that no array exceeds 4,096 elements.
_RANGE_CHUNK_SIZES = (2**54, 2**42, 2**30, 2**18, 2**6, 1)
_MAX_BROADCAST_KEYS = 4_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if it shuffles both sides for that join. A side that was just
    grouped by the join key is not shuffled again, leaving the hot key in one task. Joining on a
    struct of the keys hides that partitioning. A side known to be small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")


def prefilter_by_keys(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    keys_df: DataFrame,
    size: int | None = None,
) -> DataFrame:
    """Filter out rows whose ``keys`` are not in ``keys_df`` at scan time, ahead of a downstream join.

    Uses a broadcast semi-join on key hashes if ``keys_df`` is small enough. Otherwise ``df`` is returned
    as is, leaving filtering to the downstream join and Spark's runtime filter. ``size`` is the row count
    of ``keys_df`` and is computed if omitted.
    """
    if (keys_df.count() if size is None else size) > _MAX_BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64("*").alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "semi")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. When duplicates are rare, only rows with duplicate keys are shuffled."""
    duplicate_keys = stage(df.groupBy(key).count().where("count > 1").select(key))
    return skew_join(df, duplicate_keys, key, "anti").union(
        skew_join(df, duplicate_keys, key, "semi").dropDuplicates([key])
    )


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, with any additional ``aggregates``.

    Partial aggregation means that a hot key sends only one row per task to the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_kept")
    grouped = df.groupBy(*keys).agg(max_row, *aggregates)
    return grouped.select(*keys, "_kept.*", *grouped.columns[len(keys) + 1 :])


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a group's preceding rows, or its following rows if ``backward``."""

    combine: Callable[[Column], Column]
    value: Column
    backward: bool = False


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; null on a group's first row."""
    return RunningAggregate(F.sum, as_column(value))


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Take the last non-null ``value`` before the current row."""
    return RunningAggregate(_last_non_null, as_column(value))


def first_after(value: ColumnOrName) -> RunningAggregate:
    """Take the first non-null ``value`` after the current row."""
    return RunningAggregate(_last_non_null, as_column(value), backward=True)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, storing the partition ID in the ``SLICE`` column.

    A large group spans many partitions. Range boundaries are sampled, so the result is checkpointed
    to keep them stable across re-evaluation or executor loss.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )
    return checkpoint(partitioned_df)


def with_running_aggregates(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to the output of ``range_partition_groups``, without a window over a whole group.

    Each partition is aggregated independently. One summary row per group and partition then carries
    the values across partitions. ``order_by`` must uniquely identify each row within its group.
    """
    partition_keys = [*keys, SLICE]
    local_exprs = {}
    summary_exprs = []
    carry_exprs = []
    combined_exprs = {}
    for name, (combine, value, backward) in aggregates.items():
        direction = F.desc if backward else F.asc
        local_window = Window.partitionBy(*partition_keys).orderBy(
            *map(direction, order_by)
        )
        carry_window = Window.partitionBy(*keys).orderBy(direction(SLICE))
        carry_column = f"_carried_{name}"
        local_exprs[name] = combine(value).over(
            local_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs.append(
            combine(F.col(name))
            .over(carry_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(carry_column)
        )
        if combine is F.sum:
            summary_exprs.append(F.sum(value).alias(name))
            combined_exprs[name] = F.coalesce(
                F.col(name) + F.col(carry_column), name, carry_column
            )
        else:
            pick_nearest = F.min_by if backward else F.max_by
            summary_exprs.append(
                pick_nearest(
                    value, F.when(value.isNotNull(), F.struct(*order_by))
                ).alias(name)
            )
            combined_exprs[name] = F.coalesce(name, carry_column)

    carry_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*summary_exprs)
        .select(*partition_keys, *carry_exprs)
    )
    result_df = (
        skew_join(partitioned_df, carry_df, partition_keys)
        .withColumns(local_exprs)
        .withColumns(combined_exprs)
    )
    return result_df.select(*partitioned_df.columns, *aggregates)


def explode_range(
    df: DataFrame,
    output_column: str,
    start: int,
    stop_column: str,
    partitions: int | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to its ``stop_column``, inclusive.

    Ranges are split into chunks and distributed across ``partitions`` tasks to avoid skew from long ranges.
    """
    df = df.where(F.col(stop_column) >= start).withColumn(
        output_column, F.lit(start).cast("long")
    )
    end_expr = f"`{stop_column}`"
    for chunk_size in _RANGE_CHUNK_SIZES:
        if chunk_size == 1:
            df = df.repartition(
                partitions or df.sparkSession.sparkContext.defaultParallelism
            )
        df = df.withColumn(
            output_column,
            F.expr(f"explode(sequence(`{output_column}`, {end_expr}, {chunk_size}L))"),
        )
        end_expr = f"`{output_column}` + least(`{stop_column}` - `{output_column}`, {chunk_size - 1}L)"
    return df


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a checkpointed DataFrame to one partition per core if it has fewer than that."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
