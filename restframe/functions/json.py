"""Strict JSON parsing with Spark variants: documents, tokens and typed values.

``from_json`` and ``get_json_object`` accept malformed documents and coerce numbers to strings. API
data needs the opposite: a truncated page must be rejected, and a field of the wrong type must
become null without affecting other fields.

Spark's parser also rejects valid JSON that is deeply nested or has a very long string, key or
number. Only those documents, and those whose token must be extracted verbatim, fall back to Python.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_type

from restframe.functions.arrow import values_of
from restframe.functions.text import ColumnOrName, as_column, quoted, to_date, to_time
from restframe.functions.variant import to_variant
from restframe.protocol.tokens import (
    LENGTH_SUFFIX,
    MISSING,
    STEP_PATTERN,
    ensure_recursion_limit,
    load_json,
    parse_path,
    read_token,
)
from restframe.session import prepare

# Spark's parser limits: the first for nesting depth and digits per number, the second for key length.
_PARSER_LIMIT = 1000
_NAME_LIMIT = 50_000

# Spark's parser ignores anything after the first value, so the input is parsed as ``[text, sentinel]``.
# Finding the unguessable sentinel at index 1 proves that the input was exactly one value.
_END_SENTINEL = uuid.uuid4().hex
_ROOT = "$[0]"
# Booleans are the cheapest element type: other elements become null without being copied.
_ANY_ARRAY = "array<boolean>"
_JSON_TYPES = """map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object',
                     'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"""


def as_type(data_type: DataType | str) -> DataType:
    """Parse a DDL string into a ``DataType``, or return a ``DataType`` unchanged."""
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a document for ``json_at``; null unless it is exactly one JSON value."""
    return _null_if_incomplete(_parse_with_fallback(text))


def json_at(
    document: ColumnOrName, path: str = "$", data_type: str = "variant"
) -> Column:
    """Extract and cast the value at ``path``; null if it is missing or can't be cast."""
    steps = _parse_path_steps(path)
    native_steps = list(takewhile(lambda step: not _is_negative_index(step), steps))
    remaining_steps = steps[len(native_steps) :]
    # Spark's paths don't support negative indexes, so express the remaining steps as a nested type.
    for step in reversed(remaining_steps):
        is_index = isinstance(step, int)
        data_type = (
            f"array<{data_type}>" if is_index else f"struct<{quoted(step)}:{data_type}>"
        )
    value = F.try_variant_get(
        document, _ROOT + "".join(map(_format_path_step, native_steps)), data_type
    )
    for step in remaining_steps:
        is_index = isinstance(step, int)
        value = (
            F.try_element_at(value, F.lit(step + (step >= 0)))
            if is_index
            else value[step]
        )
    return value


def get_element_json(document: ColumnOrName, path: str, index: ColumnOrName) -> Column:
    """Return one element of the array at ``path`` as JSON text."""
    element_path = F.format_string(
        "%s[%s]", _resolve_negative_indexes(document, path), index
    )
    return F.to_json(F.try_variant_get(document, element_path, "variant"))


def array_length(document: ColumnOrName, path: str) -> Column:
    """Return the length of the array at ``path``; null if the value is not an array."""
    return F.array_size(json_at(document, path, _ANY_ARRAY))


def json_value(document: ColumnOrName, path: str, data_type: DataType | str) -> Column:
    """Read the value at ``path`` as ``data_type``; values with a mismatched JSON type become null."""
    data_type = as_type(data_type)
    return cast_from_lenient(
        json_at(document, path, to_lenient_type(data_type)), data_type
    )


def read_json(text: ColumnOrName, path: str, data_type: DataType | str) -> Column:
    """Like ``json_value``, but for unparsed text from which only one value is needed."""
    data_type = as_type(data_type)
    lenient = to_lenient_type(data_type)
    raw = _evaluate_once(
        _parse_with_fallback(text),
        lambda parsed: json_at(_null_if_incomplete(parsed), path, lenient),
    )
    return _evaluate_once(raw, lambda value: cast_from_lenient(value, data_type))


def to_lenient_type(data_type: DataType) -> str:
    """Return an intermediate type that lets ``cast_from_lenient`` check the original JSON types.

    Casting a whole page once is far cheaper than extracting each record and field as a variant.
    Only JSON strings can be cast to binary, so that type needs no further check.
    """
    match data_type:
        case StringType() | DateType() | TimestampNTZType() | TimestampType():
            return "binary"
        case NumericType() | BooleanType() | VariantType():
            return "variant"
        case ArrayType():
            return f"array<{to_lenient_type(data_type.elementType)}>"
        case MapType(keyType=StringType()):
            return f"map<string,{to_lenient_type(data_type.valueType)}>"
        case StructType():
            fields = (
                f"{quoted(field.name)}:{to_lenient_type(field.dataType)}"
                for field in data_type
            )
            return f"struct<{','.join(fields)}>"
    raise ValueError(f"JSON has no values of type {data_type.simpleString()}")


def cast_from_lenient(value: ColumnOrName, data_type: DataType) -> Column:
    """Cast a value from ``to_lenient_type(data_type)`` to ``data_type``."""
    value = as_column(value)
    type_name = data_type.simpleString()
    match data_type:
        case StringType() | ArrayType(elementType=StringType()) | VariantType():
            return value.cast(type_name)
        case BooleanType():
            return _cast_if_type_matches(value, "BOOLEAN", type_name)
        case IntegralType():
            return _cast_if_type_matches(value, "BIGINT", type_name)
        case FractionalType():
            return F.when(
                json_type(value) == "number", F.try_variant_get(value, "$", type_name)
            )
        case DateType():
            return to_date(value.cast("string"))
        case TimestampNTZType() | TimestampType():
            return to_time(value.cast("string"), type_name)
        case ArrayType():
            return F.transform(
                value, lambda element: cast_from_lenient(element, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: cast_from_lenient(item, data_type.valueType)
            )
    return F.when(F.isnotnull(value), F.struct(*cast_lenient_fields(value, data_type)))


def cast_lenient_fields(record: ColumnOrName, schema: StructType) -> list[Column]:
    """Cast a record from ``to_lenient_type(schema)`` to ``schema``, returning one column per field."""
    record = as_column(record)
    return [
        cast_from_lenient(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def json_type(variant: ColumnOrName) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    return F.try_element_at(
        F.expr(_JSON_TYPES), F.substring(F.schema_of_variant(variant), 1, 3)
    )


def explode_variant(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode a variant into one row per object field or array element, keeping one row if it has none.

    Adds ``_index`` (the position), ``_name`` (the key, for object fields) and ``_child`` (the value).
    """
    exploded_df = df.sparkSession.tvf.variant_explode_outer(F.col(variant_col).outer())
    return df.lateralJoin(exploded_df).toDF(*df.columns, "_index", "_name", "_child")


def json_token(text: ColumnOrName, path: str | Column) -> Column:
    """Extract the value at ``path`` from a page's text as a pagination token.

    Strings are returned unquoted and other values as compact JSON, with number formatting preserved.
    Missing values, JSON nulls and invalid JSON all return the string ``null``. Pass a column as ``path``
    to use a different path per row.
    """
    return F.coalesce(try_json_token(text, path), F.lit(MISSING))


def try_json_token(text: ColumnOrName, path: str | Column) -> Column:
    """Like ``json_token``, but return SQL null when there is no value."""
    prepare(SparkSession.active())
    return F.arrow_udf(finish_tokens, StringType())(start_token(text, path))


def start_token(text: ColumnOrName, path: str | Column) -> Column:
    """Extract a token natively where possible, returning a struct for ``finish_tokens`` to resolve in a task."""
    parsed = _parse_with_sentinel(text)
    if isinstance(path, Column):
        return _read_dynamic_path(text, parsed, path)
    if parse_path(path)[1]:
        length = array_length(
            _null_if_incomplete(parsed), path.removesuffix(LENGTH_SUFFIX)
        )
        return _build_token_result(text, F.lit(path), parsed, length.cast("variant"))
    return _build_token_result(
        text, F.lit(path), parsed, json_at(_null_if_incomplete(parsed), path)
    )


def finish_tokens(readings):
    """Resolve an Arrow array of ``start_token`` results to tokens, parsing in Python where needed."""
    tokens, texts, paths = readings.flatten()
    needs_fallback = texts.is_valid()
    fallback_tokens = map(
        read_token,
        values_of(texts.filter(needs_fallback)),
        values_of(paths.filter(needs_fallback)),
    )
    return pc.replace_with_mask(
        tokens, needs_fallback, pa.array(fallback_tokens, tokens.type)
    )


def _read_dynamic_path(text: ColumnOrName, parsed: Column, path: Column) -> Column:
    def append_step(acc: Column, step: Column) -> Column:
        index = _variant_array_size(acc["marked"], acc["steps"]) + F.btrim(
            step, F.lit("[]")
        )
        resolved_step = F.when(
            step.startswith("[-"), _format_index_step(index)
        ).otherwise(step)
        return acc.withField("steps", F.concat(acc["steps"], resolved_step))

    def extract_token(acc: Column) -> Column:
        document = _null_if_incomplete(acc["marked"])
        steps = acc["steps"]
        length = F.when(
            path.endswith(LENGTH_SUFFIX),
            _variant_array_size(document, steps).cast("variant"),
        )
        return _build_token_result(
            text,
            path,
            acc["marked"],
            length.otherwise(F.try_variant_get(document, steps, "variant")),
        )

    # Keep the parsed page in the accumulator, since Spark cannot pass nested lambdas' results to Python.
    initial = F.struct(parsed.alias("marked"), F.lit(_ROOT).alias("steps"))
    return F.aggregate(
        F.regexp_extract_all(path, F.lit(STEP_PATTERN), 0),
        initial,
        append_step,
        extract_token,
    )


def _build_token_result(
    text: ColumnOrName, path: Column, parsed: Column, value: Column
) -> Column:
    """Build a struct with the ``token``, or with the ``text`` and ``path`` that the fallback parser needs."""
    # Variants sort object keys and normalize 8.0 to 8, so only these types can be extracted losslessly.
    is_lossless = F.schema_of_variant(value).isin("STRING", "BIGINT", "BOOLEAN", "VOID")
    needs_fallback = ~is_lossless | (
        F.isnull(parsed) & (F.octet_length(text) > _PARSER_LIMIT)
    )
    token = F.when(is_lossless, F.try_variant_get(value, "$", "string"))
    return F.struct(
        token.alias("token"),
        F.when(needs_fallback, as_column(text)).alias("text"),
        path.alias("path"),
    )


def _parse_path_steps(path: str) -> tuple[str | int, ...]:
    steps, has_length_suffix = parse_path(path)
    if has_length_suffix:
        raise ValueError(f"{path!r} names a length, not a part of the document")
    return steps


def _is_negative_index(step: str | int) -> bool:
    return isinstance(step, int) and step < 0


def _format_path_step(step: str | int) -> str:
    return f"[{step}]" if isinstance(step, int) else f"['{step}']"


def _resolve_negative_indexes(document: ColumnOrName, path: str) -> Column:
    """Rewrite a path's negative indexes as offsets from the start, as Spark's functions require."""
    parts, prefix = [F.lit(_ROOT)], "$"
    for step in _parse_path_steps(path):
        if _is_negative_index(step):
            parts.append(_format_index_step(array_length(document, prefix) + step))
        else:
            parts.append(F.lit(_format_path_step(step)))
        prefix += _format_path_step(step)
    return F.concat(*parts)


def _format_index_step(index: Column) -> Column:
    """Format ``[index]``, mapping a negative index to one that is out of bounds."""
    return F.concat(F.lit("["), F.pmod(index.cast("int"), 2**31 - 1), F.lit("]"))


def _variant_array_size(document: Column, resolved_path: Column) -> Column:
    return F.array_size(F.try_variant_get(document, resolved_path, _ANY_ARRAY))


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _parse_with_fallback(text: ColumnOrName) -> Column:
    """Like ``_parse_with_sentinel``, but retry in Python if the failure may be due to Spark's parser limits."""
    text, size = as_column(text), F.octet_length(text)
    brackets = size - F.octet_length(F.replace(F.replace(text, F.lit("[")), F.lit("{")))
    # A number has at most three parts (integer, fraction, exponent), and the wrapper array adds a nesting level.
    oversized = (
        (size > _NAME_LIMIT)
        | (brackets >= _PARSER_LIMIT - 1)
        | text.rlike(f"[0-9]{{{_PARSER_LIMIT // 3}}}")
    )
    rejected = F.when(
        (size > _PARSER_LIMIT) & oversized,
        F.when(F.isnull(_parse_with_sentinel(text)), text),
    )
    prepare(SparkSession.active())
    # Spark fuses Python UDFs of the same eval type, duplicating the expressions between them. Iterator UDFs are rare.
    fallback_udf = F.arrow_udf(_parse_rejected_batches, VariantType())
    return F.coalesce(
        _parse_with_sentinel(text), fallback_udf(rejected, F.lit(_END_SENTINEL))
    )


def _parse_rejected_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, sentinels in batches:
        variants = (
            text and _as_variant(text, sentinels[0].as_py())
            for text in values_of(texts)
        )
        yield pa.array(variants, to_arrow_type(VariantType()))


def _as_variant(text: str, sentinel: str) -> dict[str, bytes] | None:
    """Encode ``[document, sentinel]`` as a variant; None for invalid JSON. Raise if valid JSON can't be encoded."""
    try:
        document = load_json(text)
    except ValueError:
        return None
    ensure_recursion_limit(text)
    return to_variant([document, sentinel])


def _null_if_incomplete(parsed: Column) -> Column:
    # Referencing ``parsed`` twice in the condition triggers subexpression elimination, so it is evaluated once.
    is_complete = F.isnotnull(parsed) & (
        F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
    )
    return F.when(is_complete, parsed)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, even in branches and lambdas where Spark would recompute it."""
    return F.transform(F.array(value), func)[0]


def _cast_if_type_matches(value: Column, variant_type: str, data_type: str) -> Column:
    type_matches = F.schema_of_variant(value) == variant_type
    return F.when(type_matches, F.try_variant_get(value, "$", data_type))
