"""Load records into a typed, nested table, inferring the schema from the full dataset.

Spark's built-in inference widens a column to string as soon as one value has a different type. Here the most
frequent JSON type is used, and mismatched values are *rescued* into a side table.

A path starts with ``$``, followed by ``.name`` for an object field or ``[]`` for array elements. Any ``.``,
``[`` or backslash in a field name is escaped with a backslash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from restframe.functions.json import (
    json_type,
    cast_lenient_fields,
    to_lenient_type,
    explode_variant,
)
from restframe.functions.text import quoted
from restframe.operators.records import checked_objects
from restframe.storage import StagedResults, checkpoint, stage

MAX_PATHS = 100_000

_PATH_COLUMNS = ("path", "parent", "name")
# JSON types in tie-breaking order, mapped to their Spark column types.
_KINDS = {
    "object": "struct",
    "array": "array",
    "string": "string",
    "number": "double",
    "boolean": "boolean",
}
_SCALAR_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
# Nesting beyond this depth is stored as variants, since Spark and Parquet process schemas recursively.
_MAX_TYPED_DEPTH = 24


class InferenceResult(NamedTuple):
    """The output of schema inference over a DataFrame of pages.

    ``schema`` lists each ``path`` with its ``data_type`` and the counts ``n_typed``, ``n_rescued`` and ``n_null``.
    ``records`` has one typed row per object. ``rescued`` has each type-mismatched ``value`` as JSON with its ``path``.
    ``rejected`` has the unparseable pages and non-object records with their ``reason`` and ``content``.
    """

    schema: DataFrame
    records: DataFrame
    rescued: DataFrame
    rejected: DataFrame


def infer_and_load(
    pages: DataFrame, path: str = "$.data", max_paths: int = MAX_PATHS
) -> InferenceResult:
    """Infer and apply the schema of the records at ``path``, preserving the pages' other columns.

    A field whose name collides with an existing column (case-insensitively) gets a suffix such as ``_2``. An object
    that is always empty gets the null field ``_empty``. Raises ``ValueError`` if there are over ``max_paths`` paths.
    """
    validated = stage(checked_objects(pages, path))
    values = flatten_values(validated)
    layout = TableLayout(
        checkpoint(count_json_types(values)), validated.columns, max_paths
    )
    rejected = validated.where("reason IS NOT NULL").drop("record")
    return InferenceResult(
        layout.schema(), layout.records(validated), layout.rescued(values), rejected
    )


class TableLayout:
    """The layout inferred from materialized ``type_counts``, for ``checked_objects`` output with these ``columns``."""

    def __init__(
        self, type_counts: DataFrame, columns: Sequence[str], max_paths: int = MAX_PATHS
    ) -> None:
        resolved_types = _resolve_types(type_counts)
        paths = resolved_types.limit(max_paths + 1).collect()
        if len(paths) > max_paths:
            raise ValueError(
                f"the records have over {max_paths} paths; flatten_records takes any number"
            )
        tree = _PathTree(paths)
        self._place = _passthrough_columns(columns)
        self._types = {(row.path, row.data_type) for row in paths}
        self._as_written, self._renamed = tree.struct("$"), tree.struct(
            "$", taken=self._place
        )
        # The path count was checked above, so tables of paths are small enough to broadcast.
        schema_paths = type_counts.sparkSession.createDataFrame(
            tree.fitting_paths(), "string"
        ).toDF("path")
        self._fitting = resolved_types.join(F.broadcast(schema_paths), "path")

    def schema(self) -> DataFrame:
        """List each path with its type and counts."""
        return self._fitting.select(
            "path", "data_type", "n_typed", "n_rescued", "n_null"
        )

    def records(self, validated: DataFrame) -> DataFrame:
        """Convert each valid object to a typed row."""
        record = F.try_variant_get(
            "record", "$", to_lenient_type(self._as_written)
        ).cast(to_lenient_type(self._renamed))
        objects = validated.where("reason IS NULL").withColumn("record", record)
        return objects.select(
            *map(quoted, self._place), *cast_lenient_fields("record", self._renamed)
        )

    def rescued(self, values: DataFrame) -> DataFrame:
        """Return the values from ``flatten_values`` that don't match their column's inferred type."""
        expected_types = F.broadcast(self._fitting.select("path", "kind"))
        mismatched = values.join(expected_types, "path").where(
            "json_type NOT IN (kind, 'null')"
        )
        return mismatched.select("_place.*", "path", F.to_json("_node").alias("value"))

    def widens(self, previous: TableLayout) -> bool:
        """Return whether this layout is backward compatible with rows written under ``previous``."""
        old, new = (
            set(_iter_leaf_fields(layout._as_written, layout._renamed))
            for layout in (previous, self)
        )
        return previous._types <= self._types and old <= new


def flatten_values(validated: DataFrame) -> DataFrame:
    """Return every nested value with its ``path``, ``parent`` and ``name``, exploding one level per pass."""
    objects = validated.where("reason IS NULL")
    passthrough_cols = _passthrough_columns(validated.columns)
    escaped_name = F.regexp_replace("_name", r"[.\[\\]", r"\\$0")
    path_segment = F.coalesce(F.concat(F.lit("."), escaped_name), F.lit("[]"))
    level = objects.select(
        F.struct(*map(quoted, passthrough_cols)), "record", F.lit("$")
    ).toDF("_place", "_node", "path")
    results = StagedResults(objects.sparkSession)
    while True:
        children = explode_variant(level, "_node").where("_index IS NOT NULL")
        child_values = children.select(
            "_place",
            F.col("_child").alias("_node"),
            F.concat("path", path_segment).alias("path"),
            F.col("path").alias("parent"),
            F.col("_name").alias("name"),
            json_type("_child").alias("json_type"),
            (F.schema_of_variant("_child") == "BIGINT").alias("is_integer"),
        )
        level = (
            results.add(child_values)
            .where("json_type IN ('object', 'array')")
            .select(level.columns)
        )
        if level.isEmpty():
            return results.read()


def count_json_types(values: DataFrame) -> DataFrame:
    """Count the values at each path by JSON type, plus how many of the numbers are integers."""
    counts = (
        F.count_if(F.col("json_type") == type_name).alias(f"n_{type_name}")
        for type_name in (*_KINDS, "null")
    )
    return values.groupBy(*_PATH_COLUMNS).agg(
        *counts, F.count_if("is_integer").alias("n_integer")
    )


def merge_type_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two ``count_json_types`` results by path."""
    totals = (
        F.sum(name).alias(name) for name in left.columns if name not in _PATH_COLUMNS
    )
    return left.unionByName(right).groupBy(*_PATH_COLUMNS).agg(*totals)


def _resolve_types(type_counts: DataFrame) -> DataFrame:
    counts = [F.col(f"n_{type_name}") for type_name in _KINDS]
    n_typed = F.greatest(*counts)
    most_common_index = F.array_position(F.array(*counts), n_typed).cast("int")
    type_index = F.when(n_typed > 0, most_common_index).otherwise(
        list(_KINDS).index("string") + 1
    )
    resolved_type = F.element_at(F.lit(list(_KINDS)), type_index)
    is_integer = (resolved_type == "number") & (F.col("n_integer") == n_typed)
    return type_counts.select(
        *_PATH_COLUMNS,
        resolved_type.alias("kind"),
        F.when(is_integer, "bigint")
        .otherwise(F.element_at(F.lit(list(_KINDS.values())), type_index))
        .alias("data_type"),
        n_typed.alias("n_typed"),
        (sum(counts) - n_typed).alias("n_rescued"),
        "n_null",
    )


def _passthrough_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in ("record", "reason", "content")]


def _iter_leaf_fields(
    source_type: DataType, target_type: DataType, field_path: tuple = ()
) -> Iterator[tuple]:
    """Yield each leaf field's path, as pairs of source and target names, and its type."""
    if isinstance(target_type, StructType):
        for source, target in zip(source_type, target_type):
            yield from _iter_leaf_fields(
                source.dataType,
                target.dataType,
                (*field_path, (source.name, target.name)),
            )
    elif isinstance(target_type, ArrayType):
        yield from _iter_leaf_fields(
            source_type.elementType, target_type.elementType, (*field_path, None)
        )
    else:
        yield field_path, target_type


class _PathTree:
    """Paths indexed by parent. A struct's children are only its fields, and an array's only its elements."""

    def __init__(self, paths: Iterable[Row]) -> None:
        self._types = {"$": "struct", **{row.path: row.data_type for row in paths}}
        self._children = defaultdict(list)
        for row in sorted(paths, key=lambda row: row.path):
            if self._types[row.parent] == ("array" if row.name is None else "struct"):
                self._children[row.parent].append(row)

    def fitting_paths(self) -> list[str]:
        """List the paths that aren't nested inside a rescued value."""
        paths = ["$"]
        for path in paths:
            paths += [child.path for child in self._children[path]]
        return paths

    def struct(
        self, path: str, taken: Sequence[str] | None = None, depth: int = 0
    ) -> StructType:
        """Build an object's struct type. If ``taken`` names are given, make its field names unique for Parquet."""
        fields = StructType()
        used_names = {"", *map(str.lower, taken or ())}
        for child in self._children[path]:
            name = child.name
            if taken is not None:
                candidates = (
                    f"{child.name}_{suffix}" if suffix > 1 else child.name
                    for suffix in count(1)
                )
                name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
                used_names.add(name.lower())
            fields.add(name, self._type(child.path, taken and (), depth + 1))
        return fields or fields.add("_empty", BooleanType())

    def _type(self, path: str, taken: Sequence[str] | None, depth: int) -> DataType:
        data_type = self._types.get(path, "string")
        if data_type in _SCALAR_TYPES:
            return _SCALAR_TYPES[data_type]
        if depth >= _MAX_TYPED_DEPTH:
            return VariantType()
        if data_type == "array":
            return ArrayType(self._type(f"{path}[]", taken, depth + 1))
        return self.struct(path, taken, depth)
