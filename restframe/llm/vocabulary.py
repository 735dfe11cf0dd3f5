"""Load tokenizer files and count the distinct pre-tokens in a corpus."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.llm.texts import PreTokens, TextBuffer, slice_batches
from restframe.session import prepare

MAX_FREQUENT_PRE_TOKENS = 1 << 20

_MAX_FREQUENT_PRE_TOKEN_BYTES = 32


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{directory}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or any URI that Spark supports."""
    if ":/" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def count_pre_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``pre_token`` (binary) in the ``text`` column with its ``frequency``."""
    prepare(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        _count_in_slices, "pre_token binary, frequency long"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )


def is_frequent(frequencies: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent pre-tokens of up to 32 bytes.

    These bounds make the matching rows safe to broadcast. The threshold comes from a log-scale histogram.
    """
    is_short = F.length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES
    bins = frequencies.where(is_short).groupBy(F.floor(8 * F.log2("frequency")))
    condition = F.lit(False)
    for _, min_frequency, count in sorted(
        bins.agg(F.min("frequency"), F.count("*")).collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            break
        condition = is_short & (F.col("frequency") >= min_frequency)
    return condition


class Lexicon:
    """A lookup table from pre-token to value, compact enough to broadcast for a map-side join."""

    def __init__(self, table: pa.Table) -> None:
        words, values = (column.combine_chunks() for column in table.columns)
        hashes = TextBuffer(words).hashes()
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._words = words.take(order)
        self._values = values.take(order)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, or null if the word is not found."""
        if not len(self._hashes):
            return pa.nulls(len(words), self._values.type)
        hashes = TextBuffer(words).hashes()
        indices = np.empty(len(words), np.int64)
        order = np.argsort(hashes)
        indices[order] = np.searchsorted(self._hashes[:-1], hashes[order])
        return self._values.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )


def _count_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        pre_tokens = PreTokens(batch["text"])
        yield pa.record_batch(
            {
                "pre_token": pre_tokens.distinct,
                "frequency": np.bincount(pre_tokens.codes),
            }
        )
