"""Parse page bodies into records: JSON with or without a schema, JSON Lines and CSV."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from restframe.functions.json import (
    array_length,
    as_type,
    get_element_json,
    json_at,
    json_type,
    cast_lenient_fields,
    to_lenient_type,
    parse_json,
    explode_variant,
)
from restframe.functions.text import to_date, to_integer, to_number, to_time
from restframe.operators.skew import skew_join
from restframe.storage import StagedResults, checkpoint

Schema = StructType | str

_LEVELS_PER_PASS = 3

# RFC 4180. A quote is special only at the start of a field; an unclosed quote consumes the remaining input.
_CSV_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD = rf"(?:{_CSV_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


class Check(NamedTuple):
    """A validation rule: a condition that a record must meet, and the rejection ``reason`` if it fails."""

    reason: str
    condition: Column


def record_count(text: Column | str = "value", path: str = "$.data") -> Column:
    """Count a page's records, or return null if it isn't JSON with an array at ``path``."""
    return array_length(parse_json(text), path)


def is_readable(text: Column | str = "value", path: str = "$.data") -> Column:
    """Return whether a page is JSON with an array of records at ``path``."""
    return record_count(text, path).isNotNull()


def records(
    pages: DataFrame, schema: Schema, path: str = "$.data", column: str = "value"
) -> DataFrame:
    """Explode each page into records, with a ``position`` and one column per field of ``schema``.

    Pages without an array at ``path`` produce no rows. A field that is missing or has the wrong JSON
    type becomes null without invalidating its record or page.
    """
    schema = as_type(schema)
    exploded = _explode_json_array(pages, path, column, to_lenient_type(schema))
    return exploded.select("*", *cast_lenient_fields("_record", schema)).drop("_record")


def checked_records(
    pages: DataFrame,
    schema: Schema,
    checks: Sequence[Check],
    path: str = "$.data",
    column: str = "value",
) -> DataFrame:
    """Like ``records``, but validate each record and add the ``reason`` and ``content`` of rejected rows.

    An unparseable page produces one row at position -1 with reason ``empty_body``, ``not_json`` or
    ``no_data_array``. A record is rejected as ``not_object``, or by the first of ``checks`` that is false or null.
    """
    schema = as_type(schema)
    exploded = _explode_page_records(pages, path, column, to_lenient_type(schema))
    return _with_rejection_reasons(
        exploded.select("*", *cast_lenient_fields("_record", schema)), checks, path
    )


def checked_objects(
    pages: DataFrame, path: str = "$.data", column: str = "value"
) -> DataFrame:
    """Like ``checked_records``, but schemaless: return each object in the variant column ``record``."""
    record = F.when(
        F.try_variant_get("_record", "$", "map<string,boolean>").isNotNull(),
        F.col("_record"),
    )
    exploded = _explode_page_records(pages, path, column, "variant").withColumns(
        {"record": record, "_record": record}
    )
    return _with_rejection_reasons(exploded, (), path)


def flatten_records(
    pages: DataFrame, path: str = "$.data", column: str = "value"
) -> DataFrame:
    """Flatten records of any depth into one row per leaf, without requiring a schema.

    Returns ``position``, the leaf's ``path`` and ``json_type``, and its ``text_value`` or
    ``number_value``. Each pass explodes a few levels; only more deeply nested values need another pass.
    """
    nodes = _explode_json_array(pages, path, column, "variant").withColumnRenamed(
        "_record", "_node"
    )
    id_cols = [*nodes.columns[:-1], "path"]
    nodes = nodes.withColumn("path", F.lit("$"))
    child_cols = {
        "path": F.expr("path || coalesce('.' || _name, '[' || _index || ']', '')"),
        "_node": F.coalesce("_child", "_node"),
    }
    has_children = "json_type IN ('array', 'object') AND length(to_json(_node)) > 2"
    value_cols = {
        "text_value": F.expr(
            "if(json_type IN ('string', 'boolean'), string(_node), NULL)"
        ),
        "number_value": F.expr("if(json_type = 'number', double(_node), NULL)"),
        "_node": F.expr(f"if({has_children}, _node, NULL)"),
    }
    results = StagedResults(pages.sparkSession)
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = (
                explode_variant(nodes, "_node")
                .withColumns(child_cols)
                .select(*id_cols, "_node")
            )
        level = results.add(
            nodes.withColumn("json_type", json_type("_node")).withColumns(value_cols)
        )
        nodes = level.where("_node IS NOT NULL").select(*id_cols, "_node")
        if nodes.isEmpty():
            return results.read().where("_node IS NULL").drop("_node")


def detect_schema_drift(
    pages: DataFrame, source_col: str, date_col: str, path: str = "$.data"
) -> DataFrame:
    """Report the fields and JSON types that each source returns, and when they were first and last seen.

    ``share`` is a fraction of the source's object records. A type ``is_new`` if it first appeared after
    the earliest of those records, and a field is ``conflicting`` if it has multiple non-null types.
    """
    exploded = _explode_json_array(
        pages.select(source_col, date_col, "value"),
        path,
        "value",
        "map<string,variant>",
    )
    # An empty object produces a row with a null field, so that it is still counted.
    fields = exploded.where("_record IS NOT NULL").select(
        source_col,
        date_col,
        F.posexplode_outer("_record").alias("index", "field", "member"),
    )
    counts = checkpoint(
        fields.groupBy(source_col, "field", json_type("member").alias("json_type")).agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(coalesce(index, 0) = 0) AS n_first"),
            F.min(date_col).alias("first_seen"),
            F.max(date_col).alias("last_seen"),
        )
    )
    totals = counts.groupBy(source_col).agg(
        F.sum("n_first").alias("n_objects"), F.min("first_seen").alias("first_day")
    )
    n_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy(source_col, "field")
    )
    return skew_join(counts.where("field IS NOT NULL"), totals, source_col).select(
        source_col,
        "field",
        "json_type",
        "n_records",
        (F.col("n_records") / F.col("n_objects")).alias("share"),
        "first_seen",
        "last_seen",
        (F.col("first_seen") > F.col("first_day")).alias("is_new"),
        (n_types > 1).alias("conflicting"),
    )


def parse_json_lines(
    files: DataFrame, schema: Schema, column: str = "value"
) -> DataFrame:
    """Parse JSON Lines into one row per non-empty line: a one-based ``line_no``, the ``line`` and its fields."""
    passthrough_cols = [name for name in files.columns if name != column]
    lines = files.select(
        *passthrough_cols, F.posexplode(F.split(column, "\n")).alias("_index", "line")
    )
    schema = as_type(schema)
    record = json_at(parse_json("line"), "$", to_lenient_type(schema))
    parsed = lines.where("line != ''").withColumn("_record", record)
    line_no = (F.col("_index") + 1).alias("line_no")
    return parsed.select(
        *passthrough_cols, line_no, "line", *cast_lenient_fields("_record", schema)
    )


def parse_csv_records(
    files: DataFrame, schema: Schema, column: str = "value"
) -> DataFrame:
    """Parse each CSV document into one row per record, matching columns by header name.

    Returns a one-based ``line_no``, the raw record as ``line``, whether it ``fits`` the header's
    field count, and the fields of ``schema``. Spark's CSV reader expects files, and ``from_csv`` a single
    record with a known layout, so neither can parse a column of whole documents.
    """
    schema = as_type(schema)
    passthrough_cols = [name for name in files.columns if name != column]
    text = F.regexp_replace(column, "\\A\ufeff", "")
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(_CSV_RECORD), 1), "")
    header_indices = F.array(
        *(F.array_position("_header", field.name).cast("int") - 1 for field in schema)
    )
    rows = (
        files.select(*passthrough_cols, lines.alias("_lines"))
        .withColumn("_header", _split_csv_fields(F.get("_lines", 0)))
        .withColumns({"_places": header_indices, "_width": F.array_size("_header")})
        .select(
            *passthrough_cols,
            "_places",
            "_width",
            F.posexplode_outer("_lines").alias("line_no", "line"),
        )
        .where("line_no > 0")
        .withColumn("_fields", _split_csv_fields(F.col("line")))
    )
    fields = (
        _cast_text(F.get("_fields", F.get("_places", index)), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    )
    field_count_matches = (F.array_size("_fields") == F.col("_width")).alias("fits")
    return rows.select(
        *passthrough_cols, "line_no", "line", field_count_matches, *fields
    )


def _explode_page_records(
    pages: DataFrame, path: str, column: str, element_type: str
) -> DataFrame:
    """Return one row per ``_record``, or a single row with a ``_reason`` for an unparseable page."""
    page_reason = (
        F.when(F.isnotnull("_records"), None)
        .when(F.coalesce(column, F.lit("")) == "", "empty_body")
        .when(F.isnull("_document"), "not_json")
        .otherwise("no_data_array")
    )
    explode_expr = f"posexplode(coalesce(_records, array(CAST(NULL AS {element_type})))) AS (position, _record)"
    return (
        pages.withColumn("_document", parse_json(column))
        .withColumn("_records", json_at("_document", path, f"array<{element_type}>"))
        .withColumn("_reason", page_reason)
        .withColumnRenamed(column, "_page")
        .selectExpr("*", explode_expr)
    )


def _with_rejection_reasons(
    df: DataFrame, checks: Sequence[Check], path: str
) -> DataFrame:
    is_page_error = F.isnotnull("_reason")
    reason = F.when(is_page_error, F.col("_reason")).when(
        F.isnull("_record"), "not_object"
    )
    for check in checks:
        reason = reason.when(~check.condition.eqNullSafe(True), check.reason)
    record_json = F.when(
        F.isnotnull("reason"), get_element_json("_document", path, "position")
    )
    rejection_cols = {
        "position": F.when(is_page_error, -1).otherwise(F.col("position")),
        "content": F.when(is_page_error, F.col("_page")).otherwise(record_json),
    }
    validated = df.withColumn("reason", reason).withColumns(rejection_cols)
    return validated.drop("_document", "_records", "_reason", "_page", "_record")


def _explode_json_array(
    pages: DataFrame, path: str, column: str, element_type: str
) -> DataFrame:
    """Explode each page's array at ``path`` into rows of ``position`` and ``_record``."""
    elements = F.posexplode(json_at("_document", path, f"array<{element_type}>"))
    parsed = pages.withColumn("_document", parse_json(column)).drop(column)
    return parsed.select("*", elements.alias("position", "_record")).drop("_document")


def _split_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        pattern = rf"(?s)\A{_CSV_QUOTED}(.*)"
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.transform(fields, unquote)


def _cast_text(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return F.nullif(text, F.lit(""))
        case IntegralType():
            return to_integer(text).try_cast(data_type)
        case DoubleType():
            return to_number(text)
        case DateType():
            return to_date(text)
        case TimestampNTZType() | TimestampType():
            return to_time(text, data_type.simpleString())
    return text.try_cast(data_type)
