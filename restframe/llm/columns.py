"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import quoted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def restore_column_order(original_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Reorder the columns of ``result_df`` to match ``original_df``, e.g. after a join. New columns go last."""
    positions = {name: index for index, name in enumerate(original_df.columns)}
    names = sorted(
        result_df.columns, key=lambda name: positions.get(name, len(positions))
    )
    return result_df.select(*map(quoted, names))
