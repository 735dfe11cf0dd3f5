"""Tests that token counts match the result of tokenizing each full text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from restframe.llm import jobs
from restframe.llm.token_counts import count_tokens
from restframe.llm.vocabulary import is_frequent, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    generate_fuzz_texts,
    generate_words,
    sample_rows,
    with_edge_case_ids,
)

MODEL = "piece_bpe_32k.model"


def expected_counts(rows):
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL))
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("frequent", [0, 200])
def test_edge_case_counts_are_independent_of_broadcast_size(spark, frequent):
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            " ".join(generate_words(0, 2000) * 200),
            *generate_fuzz_texts(1, 1000),
        ]
    )
    conflicting_columns_df = documents(spark, rows).withColumns(
        {"n_tokens": F.lit("x"), "pre_token": F.lit(1)}
    )
    assert row_counts(
        count_tokens(conflicting_columns_df, get_tokenizer_path(MODEL), frequent)
    ) == Counter(expected_counts(rows))


def test_duplicate_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "bigint(NULL) doc_id", "'the same row' text"
    )
    counts = (
        count_tokens(duplicates_df, get_tokenizer_path(MODEL))
        .groupBy("n_tokens", F.spark_partition_id())
        .count()
        .collect()
    )
    assert {row.n_tokens for row in counts} == {
        expected_counts([(None, "the same row")])[0][2]
    }
    assert (
        sum(row["count"] for row in counts) == 20_000
        and len(counts) == spark.sparkContext.defaultParallelism
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), get_tokenizer_path(MODEL)).count() == 0


def test_broadcast_vocabulary_respects_size_limit(spark):
    frequencies_df = spark.range(1, 1001).selectExpr(
        "cast(cast(id as string) as binary) pre_token", "id frequency"
    )
    assert 50 < frequencies_df.where(is_frequent(frequencies_df, 150)).count() <= 150


def test_token_lengths_job_on_sample_data(spark, samples):
    expected = expected_counts(
        sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    )
    actual_df = jobs.token_lengths(spark, str(samples / "sf0.01"))
    assert row_counts(actual_df) == Counter((*row, row[2] > 4096) for row in expected)
