"""Tests for JSON token and typed value extraction. Spark and the Python reader must agree on every document."""

import datetime as dt
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from restframe import json_token, records
from restframe.functions.json import json_value, parse_json
from restframe.protocol.tokens import add_step, read_token
from tests.bruteforce import basics
from tests.odd_tables import INVALID_PAGES
from tests.support import assert_rows_equal

PATHS = [
    "$",
    "$.a",
    "$['b'].a",
    "$[0]",
    "$[-1]",
    "$.a[-2].b",
    "$[-1][0]",
    "$[-1][-1].length()",
]
PATHS += ["$.length()", "$.a.length()", "$.length", "$[-1]['a b']", "$[-1].A"]
SCALARS = [
    None,
    True,
    0,
    -7,
    2**63,
    8.0,
    0.25,
    1741000000.5,
    0.0001,
    "",
    "null",
    ' é"\\\n🌙',
    "[1]",
]


def document(rng, depth=3):
    draw = rng.random() if depth else 0
    if draw < 0.25:
        return rng.choice(SCALARS)
    if draw < 0.6:
        return [document(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    keys = rng.sample(["b", "a", "A", "length", "a b"], rng.randint(0, 4))
    return {key: document(rng, depth - 1) for key in keys}


def test_python_and_spark_token_extraction_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        json.dumps(document(rng), indent=rng.choice([None, 1])) for _ in range(600)
    ] + INVALID_PAGES
    expected = [
        (text, path, basics.token(text, path)) for text in texts for path in PATHS
    ]
    python_rows = (
        (text, path, read_token(text, path)) for text in texts for path in PATHS
    )
    assert_rows_equal(
        [(*key, "null" if token is None else token) for *key, token in python_rows],
        expected,
    )

    pages_df = spark.createDataFrame([(text,) for text in texts], "value string")
    paths_df = pages_df.withColumn("path", F.explode(F.lit(PATHS)))
    assert_rows_equal(
        paths_df.withColumn("token", json_token("value", F.col("path"))), expected
    )
    literal_path_tokens = F.map_from_arrays(
        F.lit(PATHS), F.array(*(json_token("value", path) for path in PATHS))
    )
    assert_rows_equal(
        pages_df.withColumn("fixed", literal_path_tokens).select(
            "value", F.explode_outer("fixed")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "path", ["", "a", "$..a", "$.*", "$[*]", "$[1:2]", "$[-0]", "$.length().a"]
)
def test_rejects_unsupported_json_paths(spark, path):
    with pytest.raises(ValueError, match="unsupported JSON path"):
        json_token("value", path)


@given(
    st.one_of(st.integers().map(str), st.text("+-0179. ٣\n")),
    st.integers(-(2**63), 2**63 - 1),
)
def test_add_step_uses_64_bit_arithmetic(text, step):
    assert add_step(text, step) == basics.increment_token(text, step)


@pytest.mark.parametrize(
    ("text", "data_type", "expected"),
    [
        ('[1, 1.0, "1", true, 2147483648]', "array<int>", [1, None, None, None, None]),
        (
            '[1, 1.5, 1e2, "1", true, []]',
            "array<double>",
            [1.0, 1.5, 100.0, None, None, None],
        ),
        ('[true, "true", 1]', "array<boolean>", [True, None, None]),
        (
            '{"a": "x", "b": 1, "c": {}}',
            "map<string,string>",
            {"a": "x", "b": None, "c": None},
        ),
        (
            '["2024-02-29", "2025-02-29", "2025-1-1"]',
            "array<date>",
            [dt.date(2024, 2, 29), None, None],
        ),
        (
            '[{"a`.b": [1]}, {}, 3]',
            "array<struct<`a``.b`:array<long>>>",
            [([1],), (None,), None],
        ),
    ],
)
def test_type_mismatch_returns_null(spark, text, data_type, expected):
    value_col = json_value(parse_json(F.lit(text)), "$", data_type)
    assert_rows_equal(spark.range(1).select(value_col), [(expected,)])


def test_extracts_records_at_custom_path(spark):
    pages_df = spark.createDataFrame(
        [(7, '{"runs": [[], [{"n": 1}, {"n": 2}]]}')], "id int, body string"
    )
    assert_rows_equal(
        records(pages_df, "n long", "$.runs[-1]", "body"), [(7, 0, 1), (7, 1, 2)]
    )


def test_supports_arbitrary_object_keys(spark):
    keys = [
        "",
        " ",
        " a",
        "a",
        "a ",
        "\ta",
        "a.b",
        "a]",
        'a"',
        "a`",
        "a?",
        "*",
        "é🌙",
        "%s",
        "0",
        "a\nb",
    ]
    json_col = F.lit(json.dumps([{key: number for number, key in enumerate(keys)}]))
    paths = [f"$[{index}]['{key}']" for index in ("000", -1) for key in keys]
    expected = [str(number) for number in range(len(keys))] * 2
    assert_rows_equal(
        spark.range(1).select(*(json_token(json_col, path) for path in paths)),
        [expected],
    )
    paths_df = spark.createDataFrame(
        list(zip(paths, expected)), "path string, expected string"
    )
    assert_rows_equal(
        paths_df.where(json_token(json_col, paths_df.path) != paths_df.expected), []
    )


@pytest.mark.parametrize(
    ("parts", "times"),
    [
        (['"', "é", '"'], 25_000_000),
        (["", "[", "", "]"], 1500),
        (["", '{"a":', "0", "}"], 20_000),
        (["", "1"], 5000),
        (['{"', "n", '": 1}'], 60_000),
    ],
    ids=["long string", "deep array", "very deep object", "long number", "long name"],
)
def test_parses_valid_json_without_size_or_depth_limits(spark, parts, times):
    extra_json = "".join(
        part * times if index % 2 else part for index, part in enumerate(parts)
    )
    wide_record = {
        f"{prefix}{number}": number for number in range(40) for prefix in "a🌙\uffff"
    }
    text = f'{{"data": [{{"n": 1, "extra": {extra_json}, "s": ["é", 2], "x": 0.5}}, {json.dumps(wide_record)}], "next": "a"}}'
    pages_df = spark.createDataFrame(
        [("whole", text), ("cut", text[:-1])], "name string, value string"
    )
    expected = [
        ("whole", 0, 1, ["é", None], 0.5, None),
        ("whole", 1, None, None, None, 7),
    ]
    assert_rows_equal(
        records(pages_df, "n long, s array<string>, x double, `🌙7` long"), expected
    )
    tokens_df = pages_df.select(
        "name",
        json_token("value", "$.next"),
        json_token("value", F.lit("$.data.length()")),
    )
    assert_rows_equal(tokens_df, [("whole", "a", "2"), ("cut", "null", "null")])


def test_tokens_preserve_number_formatting(spark):
    text = '{"": {"b": 1.10, "a": [1E5, -0.0]}, "*": [0.00001], "n": -0}'
    expected = {
        "$['']": '{"b":1.10,"a":[1E5,-0.0]}',
        "$['*']": "[0.00001]",
        "$[''].b": "1.10",
        "$.n": "0",
    }
    assert {path: read_token(text, path) for path in expected} == expected
    assert_rows_equal(
        spark.range(1).select(*(json_token(F.lit(text), path) for path in expected)),
        [[*expected.values()]],
    )
