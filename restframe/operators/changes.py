"""Build current-state tables, change histories and distinct counts from record snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restframe.functions.json import read_json
from restframe.functions.text import ColumnOrName, as_column
from restframe.operators.records import Check, checked_records, records
from restframe.operators.skew import (
    with_running_aggregates,
    first_after,
    greatest_per_key,
    last_before,
    range_partition_groups,
    sum_before,
)
from restframe.table import Table

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


@dataclass(frozen=True)
class Entity:
    """An API record type, located at the JSON path ``path`` within a page.

    ``key`` identifies a record and ``version`` orders its states; a valid record has both.
    """

    schema: StructType
    key: str
    version: str
    path: str = "$.data"

    def only(self, *fields: str) -> Entity:
        """Return a copy with the schema pruned to the key, the version and ``fields``."""
        names = dict.fromkeys((self.key, *fields, self.version))
        return replace(self, schema=StructType([self.schema[name] for name in names]))

    def checks(self, record: ColumnOrName | None = None) -> list[Check]:
        """Return the validation checks for top-level columns, or for the ``record`` struct if given."""
        key, version = (
            F.col(n) if record is None else as_column(record)[n]
            for n in (self.key, self.version)
        )
        return [
            Check(f"bad_{self.key}", key.cast("string") != ""),
            Check(f"bad_{self.version}", version.isNotNull()),
        ]

    def is_valid(self, record: ColumnOrName | None = None) -> Column:
        """Return whether a record passes all ``checks``."""
        has_key, has_version = (check.condition for check in self.checks(record))
        return (has_key & has_version).eqNullSafe(True)

    def valid_records(self, pages: DataFrame) -> DataFrame:
        """Extract the valid records from listing pages."""
        return records(pages, self.schema, self.path).where(self.is_valid())

    def checked_records(self, pages: DataFrame) -> DataFrame:
        """Extract all records from listing pages, with a ``reason`` for each rejected record."""
        return checked_records(pages, self.schema, self.checks(), self.path)

    def detail(self, text: Column | str = "value") -> Column:
        """Parse a detail page's record into a struct, or return null if it has none."""
        return read_json(text, self.path, self.schema)

    def newest(
        self, df: DataFrame, tiebreakers: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return the latest version for each key, breaking ties by the greatest ``tiebreakers``."""
        return greatest_per_key(
            df, [self.key], [self.version, *tiebreakers], *aggregates
        )


def upsert(
    table: Table, changes: DataFrame, entity: Entity, deleted: Column
) -> DataFrame:
    """Merge one change per key into ``table`` in a single commit, and return its new contents.

    A change applies only if it is newer than the stored row, and deletes that row if ``deleted``
    is true. The ``action`` column records whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    target_df = table.read().drop("action")
    row = F.struct(*target_df.columns)
    joined_df = target_df.select(entity.key, row.alias("old")).join(
        changes.select(
            entity.key, row.alias("new"), deleted.eqNullSafe(True).alias("deleted")
        ),
        entity.key,
        "full",
    )
    old, new = F.col("old"), F.col("new")
    should_apply = old.isNull() | (
        old[entity.version] < new[entity.version]
    ).eqNullSafe(True)
    action = (
        F.when(old.isNull(), "inserted").when(should_apply, "updated").otherwise("kept")
    )
    merged_df = joined_df.where(~(should_apply & F.col("deleted"))).select(
        F.when(should_apply, new).otherwise(old).alias("row"), action.alias("action")
    )
    table.replace(merged_df.select("row.*", "action"))
    return table.read()


def history(
    snapshots: DataFrame,
    entity: Entity,
    fields: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's ``fields`` were unchanged.

    Each row has a 1-based ``version`` and is valid from ``valid_from`` until ``valid_to``, which is null
    for the current row. For snapshots with the same timestamp, the greatest by ``tiebreakers`` is used.
    """
    keys, order_cols = [entity.key], [entity.version]
    states = snapshots.groupBy(*keys, *order_cols).agg(
        F.max_by(F.struct(*fields), F.struct(*tiebreakers)).alias("state")
    )
    partitioned_df = range_partition_groups(states, keys, order_cols)
    lagged_df = with_running_aggregates(
        partitioned_df, keys, order_cols, {"previous": last_before("state")}
    )
    changes = lagged_df.where("NOT state <=> previous").drop("previous")
    aggregates = {
        "earlier": sum_before(F.lit(1)),
        "valid_to": first_after(entity.version),
    }
    return with_running_aggregates(changes, keys, order_cols, aggregates).select(
        *keys,
        F.expr("int(coalesce(earlier, 0) + 1) AS version"),
        "state.*",
        F.col(entity.version).alias("valid_from"),
        "valid_to",
    )


def explode_to_child_table(parents: DataFrame, key: str, array_col: str) -> DataFrame:
    """Explode a string array into a child table of ``key``, ``ordinal`` and each non-empty ``item``."""
    return parents.select(key, F.posexplode(array_col).alias("ordinal", "item")).where(
        "item != ''"
    )


def estimate_distinct_growth(
    snapshots: DataFrame, source_col: str, day_col: str, key: str
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct keys for each source.

    One fixed-size HyperLogLog sketch per source and day is shuffled, regardless of the record count.
    """
    daily_df = snapshots.groupBy(source_col, day_col).agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_agg(key, _SKETCH_PRECISION).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(source_col).orderBy(day_col)
    )
    return daily_df.select(
        source_col,
        day_col,
        "n_records",
        F.hll_sketch_estimate("sketch").alias("distinct_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )
