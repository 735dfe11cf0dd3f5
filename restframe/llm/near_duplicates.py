"""Near-duplicate document clustering: Order MinHash generates candidate pairs, and banded alignment verifies them.

No step materializes all pairs in a group. Exact duplicates are collapsed first. Each text is then aligned with
the leader (minimum id) of each of its buckets, which merges a large group of near duplicates in linear time.
Buckets that still contain multiple clusters are resolved exactly by comparing tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restframe.llm.alignment import max_edit_distance, is_similar
from restframe.llm.columns import unique_column_name
from restframe.llm.components import connected_components
from restframe.llm.order_minhash import OrderMinHash, hash_with_occurrence_index
from restframe.llm.texts import (
    TextBuffer,
    Words,
    binary_array,
    sizes_to_bounds,
    map_texts,
    bounds_to_group_ids,
    struct_array,
)
from restframe.operators.skew import skew_join
from restframe.storage import stage

# Target number of words per tile block. Each text counts as at least _MIN_TEXT_WORDS words.
_BLOCK_WORDS = 1 << 18
_MIN_TEXT_WORDS = 1 << 10
_SIGNATURE_BITS = 4096


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (the minimum id in its cluster) for every row of ``documents``.

    Two texts are a candidate pair if they share any sketch. A pair becomes an edge if
    1 - edit distance / longer length is at least ``similarity``, measured in words split on ASCII whitespace.
    Clusters are the connected components of those edges. No match is dropped, regardless of bucket size.

    Null, empty and blank texts are duplicates of each other. Rows sharing an id are one document, which can match
    on any of its texts. Rows with a null id are not clustered and get a null ``class_id``. Other columns are ignored.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        digests = [
            xxhash.xxh3_128_digest(word_hashes)
            for word_hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        sketches = pa.FixedSizeListArray.from_arrays(
            sketcher.sketch(words).ravel(), sketcher.sketches
        )
        return struct_array(
            digest=pa.array(digests), n_words=words.counts, sketches=sketches
        )

    texts_df = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    summary = map_texts(
        compute_sketches, "digest binary, n_words long, sketches array<long>", "text"
    )
    sketches_df = stage(
        texts_df.select("id", summary.alias("summary")).select("id", "summary.*")
    )
    valid_df = sketches_df.where(F.col("id").isNotNull())
    deduplicated_df = valid_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.first("sketches").alias("sketches"),
    )
    members_df = _get_bucket_members(deduplicated_df)
    candidate_ids_df = members_df.select(
        F.explode(F.array("id", "leader")).alias("id")
    ).distinct()
    words_df = stage(
        texts_df.join(candidate_ids_df, "id", "semi")
        .distinct()
        .select("id", _encode_words("text").alias("words"))
    )

    components_df = connected_components(
        _find_leader_edges(members_df, words_df, similarity)
    )
    bucket_edges_df = _find_intra_bucket_edges(
        _with_cluster_id(members_df, "id", components_df), words_df, similarity
    )
    components_df = connected_components(components_df.union(bucket_edges_df))

    canonical_df = deduplicated_df.select("digest", F.col("id").alias("original"))
    clustered_df = _with_cluster_id(
        skew_join(sketches_df.select("id", "digest"), canonical_df, "digest", "left"),
        "original",
        components_df,
    )
    return clustered_df.selectExpr(
        "id AS doc_id", "if(id IS NULL, NULL, class) AS class_id"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the first row of each cluster, ordered by id and then text, plus all rows with a null id.

    ``options`` are passed to ``cluster_near_duplicates``.
    """
    canonical_df = cluster_near_duplicates(documents, **options).where(
        "doc_id = class_id"
    )
    row_number_col = unique_column_name(documents, "_number")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_df = documents.join(
        canonical_df.select("doc_id"), "doc_id", "semi"
    ).withColumn(row_number_col, row_number)
    return documents.where(F.col("doc_id").isNull()).unionByName(
        ranked_df.where(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return a row per text and sketch ``bucket``, excluding each bucket's ``leader`` (its minimum id)."""
    members_df = sketches_df.select(
        "id", "n_words", F.explode("sketches").alias("bucket")
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets_df = buckets_df.where("leader < last").drop("last")
    return stage(
        skew_join(members_df, shared_buckets_df, "bucket").where("id != leader")
    )


def _with_cluster_id(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    joined_df = skew_join(df, components_df.toDF(id_column, "class"), id_column, "left")
    return joined_df.withColumn("class", F.coalesce("class", id_column))


def _encode_words(text_column: str) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        return binary_array(words.hashes.astype(np.uint32), 4 * words.bounds)

    return map_texts(encode, "binary", text_column)


def _unpack_word_codes(codes: pa.Array) -> list[np.ndarray]:
    buffer = TextBuffer(codes)
    return np.split(buffer.data.view(np.uint32), buffer.bounds[1:-1] // 4)


def _find_leader_edges(
    members_df: DataFrame, words_df: DataFrame, similarity: float
) -> DataFrame:
    def verify_pairs(member_words: pa.Array, leader_words: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_similar(*pair, similarity)
                for pair in zip(
                    _unpack_word_codes(member_words), _unpack_word_codes(leader_words)
                )
            ]
        )

    pairs_df = members_df.select("id", "leader").distinct().join(words_df, "id")
    pairs_df = skew_join(pairs_df, words_df.toDF("leader", "leading_words"), "leader")
    compared_df = pairs_df.withColumn(
        "is_link", map_texts(verify_pairs, "boolean", "words", "leading_words")
    )
    return compared_df.where("is_link").select("id", "leader")


def _find_intra_bucket_edges(
    members_df: DataFrame, words_df: DataFrame, similarity: float
) -> DataFrame:
    """Find edges between non-leader members of a bucket that are still in different clusters.

    Buckets are grouped by their largest cluster (the ``arena`` column), so a text appears once per group.
    The largest cluster and the remaining (minority) texts are hash-partitioned into separate blocks. Each
    minority block is paired with every block to form tiles, so the largest cluster is never compared with itself.
    """
    weight = F.greatest("n_words", F.lit(_MIN_TEXT_WORDS))
    cluster_sizes_df = members_df.groupBy("bucket", "class").count()
    bucket_groups_df = cluster_sizes_df.groupBy("bucket").agg(
        F.min_by("class", F.struct(-F.col("count"), "class")).alias("arena"),
        F.count("*").alias("classes"),
    )
    unresolved_df = skew_join(
        members_df, bucket_groups_df.where("classes > 1"), "bucket"
    )
    group_members_df = stage(
        unresolved_df.select("arena", "id", "class", weight.alias("weight")).distinct()
    )

    is_minority = F.col("class") != F.col("arena")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / _BLOCK_WORDS
        )

    # Minority blocks are numbered from 0 up, and the largest cluster's blocks from -1 down.
    block_counts_df = group_members_df.groupBy("arena").agg(
        count_blocks(is_minority).alias("outer"),
        count_blocks(~is_minority).alias("inner"),
    )
    block_id = F.when(is_minority, F.pmod(F.xxhash64("id"), "outer")).otherwise(
        -1 - F.pmod(F.xxhash64("id"), "inner")
    )
    paired_blocks = F.sequence(
        F.when(is_minority, -F.col("inner")).otherwise(0), F.col("outer") - 1
    )
    candidates_df = skew_join(
        group_members_df, block_counts_df.where(F.col("outer") > 0), "arena"
    )
    replicated_df = candidates_df.join(words_df, "id").withColumns(
        {"block": block_id, "met": F.explode(paired_blocks)}
    )
    tile_key = {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    tiles_df = replicated_df.withColumns(tile_key).select(
        "arena", *tile_key, "block", "class", "words"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    return tiles_df.groupBy("arena", "low", "high").applyInArrow(
        find_edges, "id long, root long"
    )


def _find_tile_edges(tile: pa.Table, similarity: float) -> pa.Table:
    """Return a spanning forest of the clusters that have similar texts across the tile's two blocks."""
    sequences = _unpack_word_codes(tile["words"].combine_chunks())
    cluster_ids = tile["class"].to_numpy()
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    # An edit removes at most one word, so the bits set by only one text give a lower bound on the edit distance.
    sizes = np.array(list(map(len, sequences)))
    bounds = sizes_to_bounds(sizes)
    bits = (
        hash_with_occurrence_index(np.concatenate(sequences).astype(np.uint64), bounds)
        % _SIGNATURE_BITS
    )
    signatures = np.zeros((len(sizes), _SIGNATURE_BITS), np.float32)
    signatures[bounds_to_group_ids(bounds), bits] = 1
    bit_counts = signatures.sum(axis=1)
    lower_bounds = (
        np.maximum.outer(bit_counts[left], bit_counts[right])
        - signatures[left] @ signatures[right].T
    )
    is_candidate = (np.less if low == high else np.not_equal).outer(
        cluster_ids[left], cluster_ids[right]
    )
    is_candidate &= lower_bounds <= max_edit_distance(
        np.maximum.outer(sizes[left], sizes[right]), similarity
    )
    rows, columns = np.nonzero(is_candidate)
    distance_order = np.argsort(lower_bounds[rows, columns])

    merged_ids, edges = cluster_ids.copy(), []
    for i, j in zip(
        left[rows[distance_order]].tolist(), right[columns[distance_order]].tolist()
    ):
        if merged_ids[i] != merged_ids[j] and is_similar(
            sequences[i], sequences[j], similarity
        ):
            edges.append((cluster_ids[i], cluster_ids[j]))
            merged_ids[merged_ids == merged_ids[i]] = merged_ids[j]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["id", "root"]
    )
