"""Rank-based byte-level BPE, with merges implemented in Spark higher-order functions.

Token IDs are *packed* into one binary value of little-endian unsigned 32-bit integers, as training code expects.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName, as_column
from restframe.llm.columns import let
from restframe.llm.texts import (
    PreTokens,
    TextBuffer,
    binary_array,
    list_array,
    map_texts,
    struct_array,
)
from restframe.llm.vocabulary import (
    MAX_FREQUENT_PRE_TOKENS,
    Lexicon,
    is_frequent,
    count_pre_tokens,
    read_tokenizer,
)
from restframe.storage import stage

# Pre-tokenization pattern; merges never cross pre-tokens. Letter and digit classes follow the JVM's Unicode version.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ID_BYTES = 4
_LEFT_ID_MULTIPLIER = 2**31
_RANK_BUCKETS = 16_381
_LOOKUP_RESULT_SCHEMA = (
    "struct<rare: array<binary>, runs: array<struct<known: binary, then: int>>>"
)


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary in which a token's rank is both its ID and its merge order."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 bytes")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BytePairEncoding:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, read_tokenizer(spark, path).strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as packed token IDs (empty for null). For a corpus, ``encode_documents`` is much cheaper."""
        pre_tokens = F.regexp_extract_all(
            F.coalesce(as_column(text), F.lit("")), F.lit(SPLIT_PATTERN), 0
        )
        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

        def encode_pre_token(pre_token: Column) -> Column:
            characters = F.split(F.decode(pre_token.cast("binary"), "ISO-8859-1"), "")
            initial_ids = F.transform(characters, lambda byte: byte_ids[F.ascii(byte)])
            return _apply_merges(
                initial_ids, _large_literal(self._pair_ranks, "array<map<string,int>>")
            )

        return _concat_binary(
            F.transform(
                F.flatten(F.transform(pre_tokens, encode_pre_token)), _pack_token_id
            )
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed token IDs to bytes. An out-of-range ID raises an error."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            id_buffer = TextBuffer(packed_ids)
            decoded = TextBuffer(tokens.take(id_buffer.data.view("<u4")))
            return binary_array(
                decoded.data, decoded.bounds[id_buffer.bounds // _ID_BYTES]
            )

        return map_texts(decode_batch, "binary", ids)

    @cached_property
    def _pair_ranks(self) -> list[dict[int, int]]:
        """Map each mergeable pair of token IDs to the rank of the merged token.

        Spark map lookups are linear scans, so entries are split into small maps by key modulo the bucket count.
        """
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            if len(token) > 1:
                left, right = map(self.ranks.get, self._halves(token))
                buckets[(left * _LEFT_ID_MULTIPLIER + right) % _RANK_BUCKETS][
                    left * _LEFT_ID_MULTIPLIER + right
                ] = rank
        return buckets

    def _halves(self, token: bytes) -> list[bytes]:
        """Recover the pair that forms a token by applying all lower-ranked merges to its bytes."""
        parts = [bytes([byte]) for byte in token]
        token_rank = self.ranks[token]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, token_rank)
                for left, right in pairwise(parts)
            ]
            if min(ranks) >= token_rank:
                raise ValueError(
                    f"the piece of rank {token_rank} is not the merge of two earlier ones"
                )
            index = ranks.index(min(ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def count_ids(ids: ColumnOrName) -> Column:
    """Count the token IDs in a packed binary value."""
    return (F.octet_length(ids) / _ID_BYTES).cast("long")


def encode_documents(
    documents: DataFrame,
    encoding: BytePairEncoding,
    max_frequent: int = MAX_FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Add an ``ids`` column with the packed token IDs of ``text``, without shuffling the documents.

    The ``max_frequent`` most common pre-tokens in the corpus are encoded once and broadcast. Any other
    pre-token is encoded once per document that contains it. The parameter affects only performance.

    Null or empty text produces no IDs, and special tokens are treated as ordinary text. Each row is encoded
    independently and keeps its other columns; an existing ``ids`` column is replaced.
    """
    spark = documents.sparkSession
    frequencies = stage(count_pre_tokens(documents))
    frequent_df = frequencies.where(is_frequent(frequencies, max_frequent))
    encoded_df = frequent_df.repartition(spark.sparkContext.defaultParallelism).select(
        "pre_token", encoding.encode(F.col("pre_token").cast("string")).alias("ids")
    )
    lexicon = spark.sparkContext.broadcast(Lexicon(encoded_df.toArrow()))

    def lookup_batch(texts: pa.Array) -> pa.Array:
        return _lookup_token_ids(PreTokens(texts), lexicon.value)

    def assemble_ids(encoded_rare: Column) -> Column:
        def get_run_ids(run: Column) -> Column:
            return F.concat(
                run["known"], F.coalesce(encoded_rare[run["then"]], F.lit(b""))
            )

        return _concat_binary(F.transform("ids.runs", get_run_ids))

    rare_ids = F.transform(
        "ids.rare", lambda pre_token: encoding.encode(pre_token.cast("string"))
    )
    lookup_results = documents.withColumn(
        "ids", map_texts(lookup_batch, _LOOKUP_RESULT_SCHEMA, "text")
    )
    return lookup_results.withColumn("ids", let(rare_ids, assemble_ids))


def _concat_binary(parts: Column) -> Column:
    """Concatenate binary values. Only strings can be joined in linear time, and the casts preserve the bytes."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large constant as a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _apply_merges(initial_ids: Column, pair_ranks: Column) -> Column:
    """Merge adjacent token IDs in a pre-token, lowest rank first, until no mergeable pair remains.

    Each step merges every occurrence of the lowest-ranked pair from left to right, so a million identical
    bytes take only a few steps. A token ranks after both of its parts, so this equals merging one pair at a time.
    """
    pair_ranks, sentinel = pair_ranks.cast("array<map<bigint,int>>"), -1

    def remove_overlaps(ranks: Column, min_rank: Column) -> Column:
        mask = F.array_join(
            F.transform(
                ranks, lambda rank: F.when(rank == min_rank, "x").otherwise("-")
            ),
            "",
        )
        merge_flags = F.split(F.replace(mask, F.lit("xx"), F.lit("x-")), "")
        return F.transform(merge_flags, lambda flag: F.when(flag == "x", min_rank))

    def merge_pairs(ids: Column, ranks: Column, min_rank: Column) -> Column:
        def merge_selected(matches: Column) -> Column:
            def merge_at(rank: Column, i: Column) -> Column:
                return (
                    F.when(rank == min_rank, min_rank)
                    .when(F.get(matches, i - 1) == min_rank, sentinel)
                    .otherwise(ids[i])
                )

            return F.array_remove(F.transform(matches, merge_at), sentinel)

        is_identical_pair = let(
            F.array_position(ranks, min_rank),
            lambda position: ids[position - 1] == ids[position],
        )
        matches = F.when(is_identical_pair, remove_overlaps(ranks, min_rank)).otherwise(
            ranks
        )
        return F.when(min_rank.isNull(), F.array_append(ids, sentinel)).otherwise(
            let(matches, merge_selected)
        )

    def run_step(ids: Column, _: Column) -> Column:
        pair_keys = F.transform(
            ids, lambda left, i: left * _LEFT_ID_MULTIPLIER + F.get(ids, i + 1)
        )
        merge_ranks = F.transform(
            pair_keys, lambda key: pair_ranks[key % _RANK_BUCKETS][key]
        )
        return let(
            merge_ranks,
            lambda ranks: let(
                F.array_min(ranks), lambda rank: merge_pairs(ids, ranks, rank)
            ),
        )

    def skip_if_done(step_fn):
        return lambda ids, item: F.when(F.array_contains(ids, sentinel), ids).otherwise(
            step_fn(ids, item)
        )

    def run_batch(ids: Column, n_steps: Column) -> Column:
        return F.aggregate(
            F.array_repeat(n_steps, F.least(n_steps, F.size(ids))),
            ids,
            skip_if_done(run_step),
        )

    # F.aggregate cannot exit early and copies its accumulator at every step, so run the steps in growing batches.
    batch_sizes = F.lit([8, 64, 512, 4096, 2**31 - 1])
    return F.array_remove(
        F.aggregate(batch_sizes, initial_ids, skip_if_done(run_batch)), sentinel
    )


def _pack_token_id(token: Column) -> Column:
    positions = (
        F.shiftright(token, 8 * byte_index) % 256 + 1 for byte_index in range(_ID_BYTES)
    )
    return F.concat(
        *(
            F.substr(F.lit(bytes(range(256))), position, F.lit(1))
            for position in positions
        )
    )


def _lookup_token_ids(pre_tokens: PreTokens, lexicon: Lexicon) -> pa.Array:
    """Return each text's distinct lexicon misses (``rare``) and the ``runs`` of known token IDs they delimit."""
    ids = lexicon.get(pre_tokens.distinct).take(pre_tokens.codes)
    known_ids = TextBuffer(ids)
    text_indices = np.arange(len(pre_tokens.bounds))

    miss_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    miss_text_indices = np.searchsorted(pre_tokens.bounds, miss_indices, "right") - 1
    rare_keys, rare_indices = np.unique(
        miss_text_indices << 32 | pre_tokens.codes[miss_indices], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys >> 32, text_indices)

    # Each text has one run per lexicon miss, plus a final run that extends to the end of the text.
    miss_offsets = np.searchsorted(miss_indices, pre_tokens.bounds)
    run_ends = np.insert(miss_indices, miss_offsets[1:], pre_tokens.bounds[1:])
    next_rare_indices = np.insert(
        rare_indices - rare_offsets[miss_text_indices], miss_offsets[1:], -1
    )
    runs = struct_array(
        known=binary_array(known_ids.data, np.append(0, known_ids.bounds[run_ends])),
        then=pa.array(next_rare_indices, mask=next_rare_indices < 0),
    )
    return struct_array(
        rare=list_array(pre_tokens.distinct.take(rare_keys & 0xFFFFFFFF), rare_offsets),
        runs=list_array(runs, miss_offsets + text_indices),
    )
