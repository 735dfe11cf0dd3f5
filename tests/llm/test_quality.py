"""Test that quality metrics match brute-force counts and that the label model learns from rule votes alone."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from restframe.llm import jobs
from restframe.llm.label_model import fit_label_model
from restframe.llm.quality import assess_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    generate_fuzz_texts,
    generate_words,
    sample_rows,
    with_edge_case_ids,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def good_text(seed):
    return " ".join(f"the {word} of" for word in generate_words(seed, 40))


def test_metrics_match_reference_on_edge_cases(spark):
    repetitive_texts = [
        " ".join(generate_words(0, 8) * 2 + generate_words(1, size))
        for size in (37, 38)
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            "a\n \na\na \n\n \n#|",
            "la " * 900_000,
            *generate_fuzz_texts(3, 300),
        ]
    )
    result_df = assess_quality(documents(spark, rows).withColumn("measures", F.lit(1)))
    assert row_counts(result_df.select(BASE_COLUMNS)) == Counter(
        expected_base_metrics(*row) for row in rows
    )
    assert result_df.where("kept is null or base_failed and kept").count() == 0


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}
    true_labels = [rng.random() < 0.7 for _ in range(20_000)]
    rows = [
        [
            None if rng.random() < 0.2 else label == (rng.random() < accuracy)
            for accuracy in accuracies.values()
        ]
        for label in true_labels
    ]
    votes_df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, d boolean")
    model = fit_label_model(votes_df, {rule: F.col(rule) for rule in accuracies})
    assert model.share == pytest.approx(0.7, abs=0.03)
    assert model.on_good == pytest.approx(accuracies, abs=0.04)
    assert model.on_bad == pytest.approx(accuracies, abs=0.04)


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_text(spark):
    without_stop_words = " ".join(generate_words(99, 80))
    good_texts = [*map(good_text, range(60)), without_stop_words]
    bad_texts = [" | ".join(generate_words(seed, 40)) for seed in range(100, 110)]
    df = documents(spark, [*good_texts, *bad_texts, None]).withColumn(
        "_measures", F.col("doc_id")
    )
    assert row_counts(filter_by_quality(df)) == Counter(
        (doc_id, text, doc_id) for doc_id, text in enumerate(good_texts)
    )


def test_filter_keeps_all_clean_rows_and_handles_empty_input(spark):
    assert (
        filter_by_quality(documents(spark, map(good_text, range(200)))).count() == 200
    )
    assert (
        filter_by_quality(documents(spark, [])).count()
        == assess_quality(documents(spark, [])).count()
        == 0
    )


def test_job_agrees_with_held_out_labels(spark, samples):
    data_dir = samples / "sf0.01"
    result_df = jobs.quality_verdicts(spark, str(data_dir))
    assert row_counts(result_df.select(BASE_COLUMNS)) == Counter(
        expected_base_metrics(*row)
        for row in sample_rows(data_dir, "documents", "doc_id", "text")
    )
    predicted = dict(
        result_df.where("not base_failed").select("doc_id", "kept").collect()
    )
    matches = [
        predicted[i] == label
        for i, label in sample_rows(data_dir, "labels", "doc_id", "quality")
        if i in predicted
    ]
    assert sum(matches) >= 0.98 * len(matches)
