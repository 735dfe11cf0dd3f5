"""Exact top-k search by inner product, with Fagin's threshold algorithm over blocks of candidates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName
from restframe.session import prepare
from restframe.storage import stage

_LONG = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 256
_ROUND_GROWTH_FACTOR = 16
# Placeholder for queries with fewer than k results. Every candidate outranks it.
_KTH_SENTINELS = {"kth_id": _LONG.max, "kth_score": _LONG.min}
_QUERY_NUMERIC_COLUMNS = ["vec_id", "digest", *_KTH_SENTINELS]
_MATCH_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("digest", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.int64()),
    ]
)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null if the vector or a component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, breaking ties by the smaller id.

    Both inputs have ``vec_id`` and an integer ``vector``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Each pair of query block and candidate block is searched in its own task.
    Rows are hashed by id and vector into blocks of about ``block_rows``, so identical vectors don't cause skew.

    Candidate blocks are searched in rounds of increasing size. Each query uses its current kth result as a
    threshold, which ends its list scans earlier and drops worse candidates before the shuffle. The number
    of rows shuffled per query therefore grows logarithmically with the number of blocks.

    A query never matches its own id. Rows with a null id, vector or component are ignored, and duplicate
    rows are removed. Shorter vectors are zero-padded, and scores saturate at the int64 limits.
    """
    spark = prepare(queries.sparkSession)
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    # Create at least one task per core, even for small inputs.
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / num_query_blocks
    )
    num_candidate_blocks = max(
        min_candidate_blocks, math.ceil(candidates.count() / block_rows)
    )
    blocked_queries = _assign_blocks(queries, "query_block", num_query_blocks)
    blocked_candidates = _replicate_to_blocks(
        _assign_blocks(candidates, "candidate_block", num_candidate_blocks),
        "query_block",
        range(num_query_blocks),
    )

    round_blocks = range(
        min(max(min_candidate_blocks, _ROUND_GROWTH_FACTOR), num_candidate_blocks)
    )
    initial_queries = blocked_queries.withColumns(
        {name: F.lit(value) for name, value in _KTH_SENTINELS.items()}
    )
    top_matches = _rank_top_k(
        _run_search_round(initial_queries, blocked_candidates, round_blocks, k), k
    )
    while round_blocks := range(
        round_blocks.stop,
        min(round_blocks.stop * _ROUND_GROWTH_FACTOR, num_candidate_blocks),
    ):
        top_matches = stage(top_matches)
        thresholds = (
            top_matches.where(F.col("rank") == k)
            .select(*_MATCH_SCHEMA.names)
            .toDF("vec_id", "digest", *_KTH_SENTINELS)
        )
        round_queries = blocked_queries.join(thresholds, ["vec_id", "digest"], "left")
        round_queries = round_queries.withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in _KTH_SENTINELS.items()
            }
        )
        top_matches = _rank_top_k(
            top_matches.drop("rank").unionByName(
                _run_search_round(round_queries, blocked_candidates, round_blocks, k)
            ),
            k,
        )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    """Hash each valid row to a block, deduplicating first so that repeated rows can't skew one block."""
    valid_df = df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    distinct_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).distinct()
    return distinct_df.withColumns(
        {
            "digest": F.xxhash64("vector"),
            block_col: F.pmod(F.hash("vec_id", "vector"), num_blocks),
        }
    )


def _replicate_to_blocks(df: DataFrame, block_col: str, blocks: range) -> DataFrame:
    return df.withColumn(
        block_col, F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
    )


def _run_search_round(
    blocked_queries: DataFrame,
    blocked_candidates: DataFrame,
    round_blocks: range,
    k: int,
) -> DataFrame:
    def search_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_block(queries, candidates, k)

    group_keys = ["query_block", "candidate_block"]
    round_candidates = blocked_candidates.where(
        F.col("candidate_block").between(round_blocks[0], round_blocks[-1])
    )
    cogrouped = (
        _replicate_to_blocks(blocked_queries, "candidate_block", round_blocks)
        .groupBy(*group_keys)
        .cogroup(round_candidates.groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        search_block_pair, "query_id long, digest long, vec_id long, score long"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "digest").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


class SortedListIndex:
    """An index over a block of candidates ordered by id, with one sorted list per dimension.

    ``scored`` counts the inner products computed across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        order = np.argsort(vectors, axis=0)
        self._lists = np.take_along_axis(vectors, order, axis=0)
        self._order = order
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, min_score=_LONG.min
    ) -> np.ndarray:
        """Return the top ``k`` matches per query as rows of (query index, candidate id, score).

        The lists are scanned to doubling depths, from the top where a query's component is positive and
        from the bottom where it is negative. Every visited candidate is fully scored. The components at the
        current depth give an upper bound on unseen scores, so a query stops once its kth score exceeds it.
        ``min_score`` is a query's previously known kth score; candidates below it may be omitted.
        """
        size = len(self._ids)
        unseen = np.ones(size, bool)
        active = np.arange(len(queries))
        top_matches = np.empty((0, 3), np.int64)
        kth_scores = np.full(len(queries), min_score)
        prev_depth, depth = 0, 1
        while len(active) and unseen.any():
            positive = np.maximum(queries[active], 0)
            negative = np.minimum(queries[active], 0)
            visited = np.full(size, depth == size)
            visited[
                self._order[
                    size - depth : size - prev_depth, (positive != 0).any(axis=0)
                ]
            ] = True
            visited[self._order[prev_depth:depth, (negative != 0).any(axis=0)]] = True
            new_indices = np.flatnonzero(visited & unseen)
            unseen[new_indices] = False
            if len(new_indices):
                matches = self._score(
                    active,
                    query_ids[active],
                    queries[active],
                    kth_scores[active],
                    new_indices,
                    k,
                )
                top_matches, ranks = _top_k_per_query(
                    np.concatenate((top_matches, matches)), k
                )
                np.maximum.at(
                    kth_scores,
                    top_matches[ranks == k - 1, 0],
                    top_matches[ranks == k - 1, 2],
                )
            upper_bound = _clip_to_int64(
                positive @ self._lists[size - depth] + negative @ self._lists[depth - 1]
            )
            active = active[upper_bound >= kth_scores[active]]
            prev_depth, depth = depth, min(2 * depth, size)
        return top_matches

    def _score(
        self,
        query_indices: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_scores: np.ndarray,
        candidate_indices: np.ndarray,
        k: int,
    ) -> np.ndarray:
        scores = _clip_to_int64(queries @ self._vectors[candidate_indices].T)
        ids = self._ids[candidate_indices]
        self.scored += scores.size
        meets_threshold = scores.max(axis=1) >= kth_scores
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        is_self_match = query_ids[meets_threshold, None] == ids
        scores[is_self_match] = _LONG.min
        kth_index = max(len(candidate_indices) - k, 0)
        cutoff = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
        # The ids are in ascending order, so only the first k candidates tied at the cutoff can qualify.
        is_tied = (scores == cutoff) & ~is_self_match
        rows, columns = np.nonzero(
            (scores > cutoff)
            | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= k))
        )
        return np.column_stack(
            (query_indices[rows], ids[columns], scores[rows, columns])
        )


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    matches = matches[np.lexsort((matches[:, 1], ~matches[:, 2], matches[:, 0]))]
    ranks = np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])
    return matches[ranks < k], ranks[ranks < k]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in one block, dropping any that rank below its ``kth_score`` and ``kth_id``."""
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    vectors = _to_exact_matrix(
        pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
    )
    index = SortedListIndex(candidates["vec_id"].to_numpy(), vectors[len(queries) :])
    results = []
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_ids, digests, kth_ids, kth_scores = (
            batch[name].to_numpy() for name in _QUERY_NUMERIC_COLUMNS
        )
        query_indices, ids, scores = index.search(
            query_ids, vectors[offset : offset + len(batch)], k, kth_scores
        ).T
        meets_threshold = (scores > kth_scores[query_indices]) | (
            (scores == kth_scores[query_indices]) & (ids <= kth_ids[query_indices])
        )
        results.append(
            pa.table(
                [query_ids[query_indices], digests[query_indices], ids, scores],
                schema=_MATCH_SCHEMA,
            ).filter(meets_threshold)
        )
    return pa.concat_tables(results)


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Zero-pad vectors into a matrix, using the fastest dtype that keeps their inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_abs_score = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return matrix.astype(
        np.float64
        if max_abs_score < 2**53
        else np.int64 if max_abs_score < 2**63 else object
    )
