"""Passage-level deduplication using difference-cover anchors.

Hashing every window of every text would shuffle several times the corpus size. Instead, shorter anchors are
hashed only at word positions that fall in a difference cover modulo a period. Any two positions reach the
cover after a common small shift, so identical windows always contain a matching anchor at the same offset.
Full windows are hashed and compared only around duplicated anchors, with no pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restframe.llm.columns import (
    restore_column_order,
    unique_column_name,
    with_struct_fields,
)
from restframe.llm.texts import (
    SECONDARY_HASH_BASE,
    Words,
    binary_array,
    sizes_to_bounds,
    ranges_to_mask,
    is_duplicated,
    map_texts,
    concat_ranges,
    slice_batches,
    struct_array,
    sum_by_group,
)
from restframe.session import prepare
from restframe.storage import stage

# Perfect difference covers, keyed by period: every residue is the difference of two members.
_DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_MAX_TRACKED_OCCURRENCES = 4096
_TEXT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_SCHEMA = "doc long, variant int, position int"


@dataclass(frozen=True)
class AnchorScheme:
    """Selects anchor positions so that identical passages of ``window`` words share an anchor."""

    window: int

    @cached_property
    def period(self) -> int:
        """The largest period that keeps anchors at least a third of the window, so chance matches are rare."""
        return max(
            period
            for period in _DIFFERENCE_COVERS
            if period <= math.ceil(2 * self.window / 3)
        )

    @property
    def anchor(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.period + 1

    def is_anchor(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions where an anchor starts."""
        return np.isin(np.arange(self.period), _DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]


class HotKeySalter:
    """Salts the occurrences of hot keys within one task to reduce shuffle skew.

    Only the earliest ``unsettled`` occurrences of a key need to be compared across tasks, and they get salt 0.
    The rest are known duplicates and are salted by text key. The earliest occurrences of the most frequent keys
    are tracked across batches, so a hot key's row count under salt 0 scales with the number of tasks.
    """

    def __init__(self, unsettled: int) -> None:
        self._unsettled = unsettled
        self._remembered: pa.RecordBatch | None = None

    def salt(
        self, keys: dict[str, np.ndarray], locations: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Return the distinct occurrences in a batch with a ``salt`` column added."""
        batch = pa.record_batch(keys | locations)
        combined = (
            batch
            if self._remembered is None
            else pa.concat_batches([self._remembered, batch])
        )
        columns = {name: combined[name].to_numpy() for name in combined.column_names}
        is_new = np.ones(len(combined), bool)
        salts = np.zeros(len(combined), np.int32)
        if len(rows := np.flatnonzero(is_duplicated(columns["key"]))):
            rows = rows[
                np.lexsort([column[rows] for column in reversed(columns.values())])
            ]
            change_masks = [
                np.append(True, np.diff(column[rows]) != 0)
                for column in columns.values()
            ]
            is_new[rows] = np.logical_or.reduce(change_masks)
            dense_rank = np.cumsum(is_new[rows])
            key_start_rank = np.maximum.accumulate(
                dense_rank * np.logical_or.reduce(change_masks[: len(keys)])
            )
            should_salt = dense_rank - key_start_rank >= self._unsettled
            salted_rows = rows[should_salt]
            salts[salted_rows] = (
                columns["doc"][salted_rows] << 1 ^ columns["variant"][salted_rows]
            ).astype(np.int32) | 1

            earliest = np.flatnonzero(is_new[rows] & ~should_salt)
            frequency_order = np.argsort(
                -np.bincount(key_start_rank)[key_start_rank[earliest]], kind="stable"
            )
            self._remembered = combined.take(
                rows[earliest[frequency_order[:_MAX_TRACKED_OCCURRENCES]]]
            )
        is_new[: len(combined) - len(batch)] = False
        return pa.record_batch(columns | {"salt": salts}).filter(is_new)


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every passage of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by position, always based on the original input.
    Words are split on ASCII whitespace and matched exactly using 96-bit hashes. Each removed word also loses
    its trailing whitespace, and the remaining text is unchanged. All rows and other columns are preserved.
    ``with_counts`` adds ``n_words`` and ``n_removed``, overwriting any existing columns with those names.

    Null texts stay null. Duplicate rows are treated as one document and get the same result. Null ids sort
    last, and different texts with the same id are ordered by hash.
    """
    prepare(documents.sparkSession)
    scheme = AnchorScheme(window)
    key_exprs = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        F.hash("text"),
    ]
    texts_df = documents.select(
        *(expr.alias(name) for expr, name in zip(key_exprs, _TEXT_KEY_COLUMNS)), "text"
    )
    duplicates_df = _find_repeated_windows(
        texts_df.join(_find_shared_anchors(texts_df, scheme), _TEXT_KEY_COLUMNS), scheme
    )

    temp_cols = [
        unique_column_name(documents, f"_{name}") for name in duplicates_df.columns
    ]
    joined_df = documents.withColumns(dict(zip(temp_cols, key_exprs))).join(
        duplicates_df.toDF(*temp_cols), temp_cols[:2], "left"
    )

    def remove_passages(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return _remove_windows(texts, positions, window)

    result = map_texts(
        remove_passages,
        "text binary, n_words long, n_removed long",
        "text",
        temp_cols[2],
    )
    cleaned_df = (
        with_struct_fields(joined_df, result)
        if with_counts
        else joined_df.withColumn("text", result["text"])
    )
    output_df = cleaned_df.withColumn("text", F.col("text").cast("string"))
    return restore_column_order(documents, output_df.drop(*temp_cols))


def _find_shared_anchors(texts_df: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return, for each text, the positions of anchors that occur more than once in the corpus."""

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salter = HotKeySalter(unsettled=2)
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            anchor_starts = words.windows(scheme.anchor)
            anchor_starts = anchor_starts[
                scheme.is_anchor(
                    anchor_starts - words.bounds[words.owners[anchor_starts]]
                )
            ]
            # A hash collision only causes an extra window comparison, so 48 bits are enough.
            keys = (
                words.window_hashes(anchor_starts, scheme.anchor) >> np.uint64(16)
            ).astype(np.int64)
            yield salter.salt({"key": keys}, _places(batch, words, anchor_starts))

    anchors_df = texts_df.mapInArrow(
        hash_anchors, f"key long, {_POSITION_SCHEMA}, salt int"
    )
    window_spec = Window.partitionBy("key", "salt").orderBy("salt")
    has_duplicate = (
        F.lag("position").over(window_spec).isNotNull()
        | F.lead("position").over(window_spec).isNotNull()
    )
    return _collect_positions_by_text(
        anchors_df.withColumn("found", (F.col("salt") != 0) | has_duplicate)
    )


def _find_repeated_windows(candidates_df: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Expand shared anchors to their enclosing windows and return the positions of those with an earlier occurrence."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salter = HotKeySalter(unsettled=1)
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            anchor_starts = _to_batch_word_indices(words, batch["positions"])
            window_starts = words.windows(scheme.window)
            is_candidate = ranges_to_mask(
                np.maximum(anchor_starts - scheme.period + 1, 0),
                anchor_starts + 1,
                len(words.starts),
            )
            window_starts = window_starts[is_candidate[window_starts]]
            keys = {
                "key": words.window_hashes(window_starts, scheme.window).astype(
                    np.int64
                ),
                "check": words.window_hashes(
                    window_starts, scheme.window, SECONDARY_HASH_BASE
                ).astype(np.int32),
            }
            yield salter.salt(keys, _places(batch, words, window_starts))

    windows_df = candidates_df.mapInArrow(
        hash_windows, f"key long, check int, {_POSITION_SCHEMA}, salt int"
    )
    window_spec = Window.partitionBy("key", "check", "salt").orderBy(
        *_TEXT_KEY_COLUMNS, "position"
    )
    return _collect_positions_by_text(
        windows_df.withColumn(
            "found", (F.col("salt") != 0) | (F.rank().over(window_spec) > 1)
        )
    )


def _places(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    row_indices = words.owners[word_indices]
    text_keys = {
        name: batch[name].to_numpy()[row_indices] for name in _TEXT_KEY_COLUMNS
    }
    return text_keys | {
        "position": (word_indices - words.bounds[row_indices]).astype(np.int32)
    }


def _collect_positions_by_text(occurrences_df: DataFrame) -> DataFrame:
    return stage(
        occurrences_df.where("found")
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(F.collect_set("position").alias("positions"))
    )


def _to_batch_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to word indices within the batch."""
    sizes = pc.list_value_length(positions).fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], sizes) + positions.flatten().to_numpy()


def _remove_windows(texts: pa.Array, positions: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    data = words.texts.data
    bounds = words.texts.bounds
    window_starts = _to_batch_word_indices(words, positions)
    is_removed = ranges_to_mask(
        window_starts, window_starts + window, len(words.starts)
    )
    removed_indices = np.flatnonzero(is_removed)
    byte_starts = words.starts[removed_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[removed_indices + 1],
        bounds[words.owners[removed_indices] + 1],
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    cleaned = binary_array(
        data[keep_mask], sizes_to_bounds(sum_by_group(keep_mask, bounds))
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), cleaned, None),
        n_words=words.counts,
        n_removed=sum_by_group(is_removed, words.bounds),
    )
