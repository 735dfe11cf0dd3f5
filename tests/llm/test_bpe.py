"""Test that BPE encoding in Spark matches tiktoken's token IDs and decodes back to the original text."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from restframe.llm import jobs
from restframe.llm.bpe import SPLIT_PATTERN, BytePairEncoding, encode_documents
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


def load_encoders(spark, name="byte_bpe_50k.tiktoken"):
    encoder = BytePairEncoding.read(spark, get_tokenizer_path(name))
    pattern = SPLIT_PATTERN.removeprefix("(?U)")
    return encoder, tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=encoder.ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "frequent"),
    [("byte_bpe_50k.tiktoken", 200), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_edge_cases_match_tiktoken_regardless_of_broadcast_size(spark, name, frequent):
    encoder, reference = load_encoders(spark, name)
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            "".join(generate_words(0, 200)),
            " ".join(generate_words(1, 500) * 600),
            *generate_fuzz_texts(2, 1000),
        ]
    )
    conflicting_df = documents(spark, rows).withColumns(
        {"ids": F.lit("x"), "pre_token": F.lit(1)}
    )
    actual = (
        encode_documents(conflicting_df, encoder, frequent)
        .withColumn("decoded", encoder.decode("ids"))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(
            row.text or ""
        )
        assert (bytes(row.decoded), row.pre_token) == ((row.text or "").encode(), 1)


def test_encodes_very_long_word(spark):
    encoder, reference = load_encoders(spark)
    ids = documents(spark, ["a" * 500_000], 1).select(encoder.encode("text")).first()[0]
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == reference.encode_ordinary("a" * 1000) * 500
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(documents(spark, []), load_encoders(spark)[0]).collect() == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding({b"a": 0})


def test_job_matches_reference_on_sample_data(spark, samples):
    reference = load_encoders(spark)[1]
    expected = Counter()
    for doc_id, text in sample_rows(samples / "sf0.01", "documents", "doc_id", "text"):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected[
            doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        ] += 1
    assert (
        row_counts(jobs.encoding_round_trip(spark, str(samples / "sf0.01"))) == expected
    )
