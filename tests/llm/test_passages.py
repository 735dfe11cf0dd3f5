"""Test that anchor-based passage deduplication matches a brute-force comparison of every window."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from restframe.llm import jobs
from restframe.llm.passages import AnchorScheme, HotKeySalter, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    generate_words,
    sample_rows,
    split_words,
)
from tests.support import settings


def brute_force_deduplicate(rows, window):
    seen, results_by_id = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results_by_id[doc_id] = (
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
    return [(doc_id, *results_by_id[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize("window", [1, 2, 5, 10, 20, 32, 50])
def test_any_two_windows_share_an_anchor_offset(window):
    scheme = AnchorScheme(window)
    offsets = np.arange(window - scheme.anchor + 1)
    anchor_masks = [scheme.is_anchor(start + offsets) for start in range(scheme.period)]
    assert all((left & right).any() for left in anchor_masks for right in anchor_masks)


@pytest.mark.parametrize(
    ("window", "batch_rows"), [(20, 10_000), (20, 16), (6, 10_000), (6, 3)]
)
def test_matches_reference_for_all_offsets_hot_keys_and_edge_cases(
    spark, window, batch_rows
):
    rng = random.Random(0)
    hot_passage = generate_words(0, 60)
    texts = [
        " ".join(
            generate_words(1000 + seed, seed % 17)
            + hot_passage
            + generate_words(2000 + seed, 3)
        )
        for seed in range(100)
    ]
    for seed in range(2 * 13 * 13):
        passage = generate_words(3000 + seed, window - seed // 169)
        texts.append(" ".join(generate_words(4000 + seed, seed % 13) + passage))
        texts.append("\n".join(generate_words(5000 + seed, seed // 13) + passage))
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(20)] + [
        "la " * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (2**62, " ".join(hot_passage)),
        (None, " ".join(hot_passage * 2)),
    ]
    rows += rows[:200]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        results = remove_repeated_passages(documents(spark, rows, 5), window).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in results
    )
    assert actual == Counter(brute_force_deduplicate(rows, window))


@pytest.mark.parametrize("unsettled", [1, 2])
def test_salts_all_but_earliest_hot_key_rows_in_a_task(unsettled):
    salter, zeros, rows = HotKeySalter(unsettled), np.zeros(10, np.int32), []
    for doc_ids in np.arange(1000).reshape(-1, 10):
        rows += salter.salt(
            {"key": np.full(10, 7)},
            {"doc": doc_ids, "variant": zeros, "position": zeros},
        ).to_pylist()
    assert [row["doc"] for row in rows] == list(range(1000))
    assert [row["doc"] for row in rows if not row["salt"]] == list(range(unsettled))


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, " a b\tc \n"), (2, "x\n\ny a  b c\nz\t"), (3, None), (3, "q a b c")]
    df = documents(spark, rows).withColumns(
        {"_doc": F.lit("mine"), "n_words": F.lit(-1)}
    )
    expected = [rows[0], (2, "x\n\ny z\t"), rows[2], (3, "q ")]
    result_df = remove_repeated_passages(df, 3, with_counts=False)
    assert row_counts(result_df) == Counter((*row, "mine", -1) for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, samples):
    expected = brute_force_deduplicate(
        sample_rows(samples / "sf0.01", "documents", "doc_id", "text"), 20
    )
    result_df = jobs.repeated_passages(spark, str(samples / "sf0.01"))
    assert row_counts(result_df) == Counter(
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    )
