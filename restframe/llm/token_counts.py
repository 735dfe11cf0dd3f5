"""SentencePiece token counting that encodes each distinct pre-token once, without materializing per-document ids."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from restframe.functions.arrow import values_of
from restframe.llm.texts import (
    PreTokens,
    list_array,
    map_texts,
    bounds_to_group_ids,
    struct_array,
    sum_by_group,
)
from restframe.llm.vocabulary import (
    MAX_FREQUENT_PRE_TOKENS,
    Lexicon,
    is_frequent,
    count_pre_tokens,
    read_tokenizer,
)
from restframe.operators.skew import explode_range
from restframe.storage import stage

_PARTIAL_COUNT_SCHEMA = (
    "struct<known: long, rare: array<struct<pre_token: binary, frequency: long>>>"
)


def count_tokens(
    documents: DataFrame, model_path: str, max_frequent: int = MAX_FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``documents``.

    Piece counts are computed once per distinct pre-token and joined to each document's pre-token
    frequencies. The ``max_frequent`` most common pre-tokens are broadcast to keep hot keys out of the
    shuffle; the rest use a shuffle join. This parameter affects performance only, never the result.

    Null and empty texts have no tokens. Each row is counted separately, even with a null or duplicate id, and
    copies of a duplicate row are spread across all tasks. Other columns are ignored; empty input gives empty output.
    """
    spark = documents.sparkSession
    model = read_tokenizer(spark, model_path)
    prefix = _validate_and_get_prefix(model)
    model_broadcast = spark.sparkContext.broadcast(model)

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        # A line feed never merges into a piece, so it isolates the pre-token from the model's leading space.
        prefixed = [b"\n" + pre_token for pre_token in (b"", *values_of(pre_tokens))]
        lengths = np.fromiter(
            map(
                len,
                _load_encoder(model_broadcast.value).encode(prefixed, num_threads=1),
            ),
            np.int64,
        )
        return pa.array(lengths[1:] - lengths[0])

    texts_df = documents.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.col("text") != "", F.concat(F.lit(prefix), "text")).alias("text"),
    )
    vocab_df = stage(
        count_pre_tokens(texts_df).withColumn(
            "pieces", map_texts(count_pieces, "long", "pre_token")
        )
    )
    is_common = is_frequent(vocab_df, max_frequent)
    lexicon_broadcast = spark.sparkContext.broadcast(
        Lexicon(vocab_df.where(is_common).drop("frequency").toArrow())
    )

    def count_common(texts: pa.Array) -> pa.Array:
        return _count_known_tokens(PreTokens(texts), lexicon_broadcast.value)

    key_cols = ["doc_id", "digest", "n_bytes"]
    partial_df = texts_df.select(
        *key_cols,
        map_texts(count_common, _PARTIAL_COUNT_SCHEMA, "text").alias("counts"),
    )
    rare_df = partial_df.select(
        *key_cols,
        "counts.known",
        F.posexplode_outer("counts.rare").alias("place", "rare"),
    )
    # To avoid skew, give texts without rare pre-tokens a salted join key that matches no pre-token.
    salted_key = F.concat(F.lit("no pre-token "), F.hash(*key_cols)).cast("binary")
    keyed_df = rare_df.withColumn("pre_token", F.coalesce("rare.pre_token", salted_key))
    joined_df = keyed_df.join(
        vocab_df.where(~is_common).drop("frequency"), "pre_token", "left"
    )

    is_first = F.coalesce("place", F.lit(0)) == 0
    n_tokens = F.when(is_first, F.col("known")).otherwise(0) + F.zeroifnull(
        F.col("rare.frequency") * F.col("pieces")
    )
    totals_df = joined_df.groupBy(*key_cols).agg(
        F.sum(n_tokens).alias("tokens"), F.count_if(is_first).alias("copies")
    )
    counts_df = totals_df.selectExpr(
        "doc_id", "n_bytes", "tokens div copies AS n_tokens", "copies"
    )
    return explode_range(counts_df, "copy", 1, "copies").drop("copy", "copies")


def _count_known_tokens(pre_tokens: PreTokens, lexicon: Lexicon) -> pa.Array:
    """For each text, sum the piece counts of pre-tokens in ``lexicon`` and list the rest with their frequencies."""
    pairs, frequencies = np.unique(
        bounds_to_group_ids(pre_tokens.bounds) << 32 | pre_tokens.codes,
        return_counts=True,
    )
    codes = pairs & 0xFFFFFFFF
    bounds = np.searchsorted(pairs >> 32, np.arange(len(pre_tokens.bounds)))
    piece_counts = lexicon.get(pre_tokens.distinct).fill_null(0).to_numpy()[codes]
    unknown = np.flatnonzero(piece_counts == 0)
    rare = struct_array(
        pre_token=pre_tokens.distinct.take(codes[unknown]),
        frequency=frequencies[unknown],
    )
    return struct_array(
        known=sum_by_group(frequencies * piece_counts, bounds),
        rare=list_array(rare, np.searchsorted(unknown, bounds)),
    )


@lru_cache(maxsize=1)
def _load_encoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _validate_and_get_prefix(model: bytes) -> str:
    """Validate that token counts are additive across pre-tokens and return the prefix the model adds to a text."""
    encoder = _load_encoder(model)
    probe = "A▁▁ﬁ\t\n▁"
    pieces = encoder.id_to_piece(list(range(encoder.get_piece_size())))
    normalized = encoder.normalize(probe.replace("▁", " "))
    boundary_pattern = re.compile("[^▁]▁|\n|[A-Za-z][.,]")
    if (
        not normalized.endswith(probe)
        or "<0x0A>" not in pieces
        or any(map(boundary_pattern.search, pieces))
    ):
        raise ValueError(
            "the model must fall back on bytes, normalize nothing and keep pieces within words"
        )
    return normalized.removesuffix(probe).replace("▁", " ")
