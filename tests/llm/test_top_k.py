"""Tests that the threshold algorithm matches a brute-force top-k search."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from restframe.llm import jobs
from restframe.llm.top_k import SortedListIndex, quantize, search_block, top_k
from tests.llm.corpus import row_counts, sample_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def get_distinct_valid_rows(rows):
        return {
            (i, tuple(vector))
            for i, vector in rows
            if None not in (i, vector) and None not in vector
        }

    results = Counter()
    for query_id, query in get_distinct_valid_rows(queries):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in get_distinct_valid_rows(candidates)
            if i != query_id
        ]
        top_matches = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in scores
        )[:k]
        results.update(
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, 1)
        )
    return results


@pytest.mark.parametrize("block_rows", [2, 16, 10_000])
def test_handles_ties_duplicates_and_edge_cases(spark, block_rows):
    rng = random.Random(0)
    rows = [
        (i, [1, 1, -1] if i % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for i in range(150)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, [9, 9, 9]),
        (200, None),
        (205, [1, None]),
        (210, []),
        (215, [0, 0, 0]),
    ]
    rows += [
        (220, [3]),
        (225, [1, 2, 3, 4, 5]),
        (230, [2**40, -(2**40)]),
        (235, [2**62, 2**62]),
        (5, [7, 0, 0]),
    ]
    queries = [row for row in rows if (row[0] or 0) % 5 == 0]
    input_dfs = (
        spark.createDataFrame(data, SCHEMA).selectExpr("*", "0 score")
        for data in (queries, rows)
    )
    assert row_counts(top_k(*input_dfs, 5, block_rows)) == brute_force_top_k(
        queries, rows, 5
    )


def test_fewer_than_k_candidates(spark):
    df = spark.createDataFrame([(0, [1]), (1, [-4])], SCHEMA)
    assert row_counts(top_k(df, df, 5)) == Counter([(0, 1, 1, -4), (1, 1, 0, -4)])
    assert (
        top_k(df, df.limit(0), 5).count()
        == top_k(df.limit(0), df.limit(0), 5).count()
        == 0
    )


def test_upper_bound_stops_search_early():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).round()
    index = SortedListIndex(np.arange(len(vectors)), vectors)
    results = index.search(np.arange(10), vectors[:10], 5)
    scores = vectors[:10] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        results[:, 1].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.scored < 0.25 * scores.size


def test_three_round_search_when_first_round_finds_fewer_than_k(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(300)]
    queries_df, candidates_df = (
        spark.createDataFrame(data, SCHEMA) for data in (rows[:1], rows)
    )
    assert row_counts(
        top_k(queries_df, candidates_df, 40, block_rows=1)
    ) == brute_force_top_k(rows[:1], rows, 40)


def test_search_block_returns_only_candidates_ranked_above_current_kth():
    candidates = pa.table({"vec_id": [9, 3, 7, 5], "vector": [[4], [2], [2], [1]]})
    queries = pa.table(
        {
            "vec_id": [0, 1],
            "digest": [0, 0],
            "vector": [[1], [1]],
            "kth_id": [6, 6],
            "kth_score": [2, 5],
        }
    )
    results = search_block(queries, candidates, 5)
    assert results.select(["query_id", "vec_id"]).to_pydict() == {
        "query_id": [0, 0],
        "vec_id": [9, 3],
    }


def test_lower_bound_reduces_candidates_scored():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).round()
    lower_bounds = np.sort(vectors[:10] @ vectors[10:].T)[:, -5]
    baseline_index, bounded_index = (
        SortedListIndex(np.arange(1000), vectors[:1000]) for _ in range(2)
    )
    baseline_index.search(np.arange(10), vectors[:10], 5)
    bounded_index.search(np.arange(10), vectors[:10], 5, lower_bounds)
    assert bounded_index.scored < baseline_index.scored


def test_quantize_rejects_null_and_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding", 256)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]


def test_nearest_vectors_job_on_sample_data(spark, samples):
    embeddings = sample_rows(samples / "sf0.01", "embeddings", "vec_id", "embedding")
    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in embeddings]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert row_counts(jobs.nearest_vectors(spark, str(samples / "sf0.01"))) == expected
