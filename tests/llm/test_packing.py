"""Test that sequence packing places every token exactly once, leaves no gaps, and uses few sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restframe.llm import jobs
from restframe.llm.packing import assemble_sequences, pack_sequences, tokenize_and_chunk
from restframe.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_exact_fit_patterns,
    plan_patterns,
)
from restframe.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    generate_fuzz_texts,
    generate_words,
    sample_rows,
    with_edge_case_ids,
)

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def filled_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=16))
@settings(deadline=None, max_examples=25)
def test_plan_assigns_every_chunk_exactly_once(counts):
    histogram = np.array([0, *counts])
    assigned_counts = np.zeros(len(counts) + 1, np.int64)
    for contents, repeats in plan_patterns(histogram):
        assert 0 < sum(length * count for length, count in contents) <= len(counts)
        for length, count in contents:
            assigned_counts[length] += count * repeats
    assert assigned_counts.tolist() == histogram.tolist()


def test_fitted_patterns_use_fewer_sequences_than_best_fit():
    histogram = np.bincount(
        [52, 27, 21] * 600 + [29, 29, 42] * 300 + [44, 28, 28] * 400, minlength=101
    )
    lengths = enumerate_exact_fit_patterns(histogram)
    fitted_histogram = np.bincount(
        lengths.ravel(), np.tile(fit_repeat_counts(lengths, histogram), 3), 101
    )
    assert fitted_histogram == pytest.approx(histogram, abs=0.1)
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) == 1300
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(histogram.tolist()))
        > 1350
    )


def test_edge_cases_round_trip_through_packing(spark):
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            "a" + " a" * 62,
            " a" * 64,
            " ".join(generate_words(0, 20_000)),
            *generate_fuzz_texts(4, 600),
        ]
    )
    chunks_df = tokenize_and_chunk(
        documents(spark, rows).withColumn("length", F.lit(0)),
        get_tokenizer_path(TOKENIZER),
        64,
        2,
    )
    packed_df = pack_sequences(
        chunks_df.withColumns({"_rank": F.lit("mine"), "offset": F.lit("old")}), 64
    )
    actual = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == Counter(
        expected_pieces(rows, 64)
    )
    assert {row["_rank"] for row in actual} == {"mine"}

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {i: len(row.ids) // 4 for i, row in sequences.items()} == filled_sequences(
        actual, 64
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_invalid_input(spark):
    assert jobs.pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_sequences(spark.createDataFrame([(5,), (None,)], "length long"), 4)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 64, 2
        )


def test_job_matches_reference_on_sample_data(spark, samples):
    expected = expected_pieces(
        sample_rows(samples / "sf0.01", "documents", "doc_id", "text"), 1024
    )
    packed_df = jobs.packed_pieces(spark, str(samples / "sf0.01"))
    assert row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    sequence_lengths = filled_sequences(packed_df.collect(), 1024)
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)
