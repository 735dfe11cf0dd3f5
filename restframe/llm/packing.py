"""Sequence packing for tokenized documents. Only documents longer than one training sequence are split."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from restframe.functions.arrow import values_of
from restframe.llm.columns import restore_column_order, unique_column_name
from restframe.llm.patterns import PackingPattern, plan_patterns
from restframe.llm.texts import (
    PreTokens,
    TextBuffer,
    binary_array,
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
    slice_batches,
)
from restframe.llm.vocabulary import read_tokenizer
from restframe.session import prepare
from restframe.storage import stage

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_PRE_TOKENS = 600_000
_MAX_CACHED_PRE_TOKEN_BYTES = 32
_PRE_TOKEN_BATCH_SIZE = 256
_MIN_SALTS = 64
_PIECES_PER_SALT = 100_000
_SLOT_FIELDS = ["length", "first_rank", "end_rank", "first_sequence", "offset", "times"]


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Encode each ``text`` with a byte-level tokenizer, append ``eos_token_id``, and chunk to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only a document's first chunk may be shorter than ``capacity``. A null or empty text yields just
    ``eos_token_id``. Each row is chunked independently, regardless of its id. Other columns are ignored.
    """
    spark = prepare(documents.sparkSession)
    definition = read_tokenizer(spark, tokenizer_path)
    _CachingEncoder(definition)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, bounds = _get_cached_encoder(broadcast_definition.value).encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, bounds[1:], eos_token_id)
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = bounds_to_group_ids(sizes_to_bounds(chunk_counts))
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                token_counts[row_indices]
                - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        token_ids, sizes_to_bounds(lengths) * _TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, starting at 0 with no gaps.

    Only the length histogram is collected to the driver. The packing plan built from it maps each length and
    rank to a slot, so rows are assigned with a join. Ranking is salted to avoid skew when many chunks have
    the same length.

    Every row gets its own slot, including duplicates. Input columns are preserved, but any existing ``sequence_id``
    or ``offset`` is overwritten. Lengths must be between 1 and ``capacity``. Empty input gives empty output.
    """
    spark, chunks_df = chunks_df.sparkSession, stage(chunks_df)
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    slots_df = spark.createDataFrame(_build_slot_table(plan_patterns(histogram)))

    salt_col, rank_col, slot_col = (
        unique_column_name(chunks_df, name) for name in ("_salt", "_rank", "_slot")
    )
    row_hash = F.xxhash64(
        *(name for name in ("doc_id", "piece", "length") if name in chunks_df.columns)
    )
    salt_counts = F.from_json(
        F.lit(str((histogram // _PIECES_PER_SALT + _MIN_SALTS).tolist())), "array<long>"
    )
    salted_df = chunks_df.withColumn(
        salt_col, F.pmod(row_hash, salt_counts[F.col("length")])
    )
    preceding_salts = (
        Window.partitionBy("length")
        .orderBy(salt_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = salted_df.groupBy("length", salt_col).agg(F.count("*").alias(rank_col))
    rank_offsets_df = counts_df.withColumn(
        rank_col, F.zeroifnull(F.sum(rank_col).over(preceding_salts))
    )
    rank_in_salt = (
        F.row_number().over(Window.partitionBy("length", salt_col).orderBy(row_hash))
        - 1
    )
    ranked_df = salted_df.join(rank_offsets_df, ["length", salt_col]).withColumn(
        rank_col, F.col(rank_col) + rank_in_salt
    )

    # The slot table is safe to broadcast: it has a few rows per length, regardless of the number of chunks.
    candidates_df = ranked_df.join(
        F.broadcast(slots_df.select("length", F.struct("*").alias(slot_col))), "length"
    )
    slot = F.col(slot_col)
    assigned_df = candidates_df.where(
        (F.col(rank_col) >= slot["first_rank"]) & (F.col(rank_col) < slot["end_rank"])
    )
    rank_in_slot = F.col(rank_col) - slot["first_rank"]
    assignment_cols = {
        "sequence_id": slot["first_sequence"] + F.floor(rank_in_slot / slot["times"]),
        "offset": slot["offset"] + rank_in_slot % slot["times"] * F.col("length"),
    }
    return restore_column_order(
        chunks_df,
        assigned_df.withColumns(assignment_cols).drop(salt_col, rank_col, slot_col),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with token ``ids`` and chunk ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Map consecutive rank ranges of each chunk length to their slots in the packing plan."""
    slots, next_rank, next_sequence_id = [], {}, 0
    for contents, repeats in plan:
        offset = 0
        for length, multiplicity in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * multiplicity
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    next_sequence_id,
                    offset,
                    multiplicity,
                )
            )
            offset += length * multiplicity
        next_sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T),
        names=_SLOT_FIELDS,
    )


class _CachingEncoder:
    """Wraps a byte-level tokenizer with a pre-token cache, so only cache misses are tokenized."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_added_token = len(
            PreTokens(
                pa.array([token.content for token in added_tokens], pa.string())
            ).codes
        ) > len(added_tokens)
        if (
            tokenizer.normalizer
            or not is_byte_level
            or pre_tokenizer.add_prefix_space
            or splits_added_token
        ):
            raise ValueError(
                "the tokenizer must be byte-level, normalize nothing and keep tokens within words"
            )
        self._known: dict[bytes, bytes] = {}
        # Vocabulary entries use one character per byte, except for added tokens.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the boundary offsets between texts."""
        pre_tokens = PreTokens(texts)
        cached_ids = pa.array(
            list(map(self._known.get, values_of(pre_tokens.distinct))), pa.binary()
        )
        is_cache_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_pre_tokens = pre_tokens.distinct.filter(is_cache_miss)
        new_ids = self._ask(new_pre_tokens)
        self._remember(
            new_pre_tokens, new_ids, np.bincount(pre_tokens.codes)[is_cache_miss]
        )
        buffer = TextBuffer(
            pc.replace_with_mask(cached_ids, is_cache_miss, new_ids).take(
                pre_tokens.codes
            )
        )
        return (
            buffer.data.view(_TOKEN_ID_DTYPE),
            buffer.bounds[pre_tokens.bounds] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _ask(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens in batches, then use token byte lengths to split the ids by pre-token."""
        strings = values_of(pre_tokens.cast(pa.string()))
        flat_ids = []
        for start in range(0, len(strings), _PRE_TOKEN_BATCH_SIZE):
            batch = [strings[start : start + _PRE_TOKEN_BATCH_SIZE]]
            flat_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        token_ids = np.array(flat_ids, _TOKEN_ID_DTYPE)
        bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[token_ids]), TextBuffer(pre_tokens).bounds
        )
        return binary_array(token_ids, bounds * _TOKEN_ID_DTYPE.itemsize)

    def _remember(
        self, pre_tokens: pa.Array, token_ids: pa.Array, counts: np.ndarray
    ) -> None:
        """Cache short pre-tokens. Once the cache is over half full, admit only those repeated within the batch."""
        free_entries = _MAX_CACHED_PRE_TOKENS - len(self._known)
        is_short = (
            pc.binary_length(pre_tokens).to_numpy() <= _MAX_CACHED_PRE_TOKEN_BYTES
        )
        admitted = np.flatnonzero(
            is_short & (counts > (free_entries < len(self._known)))
        )[:free_entries]
        self._known.update(
            zip(
                values_of(pre_tokens.take(admitted)),
                values_of(token_ids.take(admitted)),
            )
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: bytes) -> _CachingEncoder:
    """Return one encoder per Python worker, so its cache is reused across tasks."""
    # Each task has one core, so tokenizer threads would only contend with each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)
