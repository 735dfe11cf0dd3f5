"""Batches of texts as flat NumPy arrays for vectorized word-level processing.

Null texts are treated as empty strings throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from restframe.functions.text import ColumnOrName
from restframe.session import prepare

# Odd 64-bit multipliers for polynomial hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SECONDARY_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Target amount of text a task processes at a time. A longer text is never split.
_SLICE_BYTES = 2 * 1024 * 1024

# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
]
_IS_UNICODE_SPACE_SUFFIX = np.zeros(1 << 16, bool)
_IS_UNICODE_SPACE_SUFFIX[
    [int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES]
] = True


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of ``values``; empty groups sum to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that every output bit depends on every input bit."""
    for multiplier in (SECONDARY_HASH_BASE, HASH_BASE):
        hashes = hashes ^ (hashes >> np.uint64(32))
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(29))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix_hashes(blocks + bytes_left.astype(np.uint64) * HASH_BASE)

    hashes = hash_blocks(starts, ends - starts)
    long_ranges = np.flatnonzero(ends - starts > 8)
    n_tail_blocks = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    offsets = np.repeat(starts[long_ranges], n_tail_blocks) + 8 * concat_ranges(
        np.ones_like(n_tail_blocks), n_tail_blocks
    )
    tail_hashes = hash_blocks(
        offsets, np.repeat(ends[long_ranges], n_tail_blocks) - offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, sizes_to_bounds(n_tail_blocks)[:-1]
    )
    return hashes


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions + 1]] = True
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View ``data`` as an Arrow binary array, using ``bounds`` as byte offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values, bounds: np.ndarray) -> pa.Array:
    """Group ``values`` into Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class TextBuffer:
    """Texts in a contiguous UTF-8 buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[self.array.offset :][
            : len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return hash_byte_ranges(self.data, self.bounds[:-1], self.bounds[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy byte ranges of ``data`` into an Arrow array."""
        return binary_array(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        )


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``w`` is ``texts.data[starts[w]:ends[w]]``. Text ``i`` has ``counts[i]`` words, starting at
    word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = TextBuffer(texts)
        in_word = ~is_space(self.texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return bounds_to_group_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return hash_byte_ranges(self.texts.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(
        self, window_starts: np.ndarray, size: int, base: np.uint64 = HASH_BASE
    ) -> np.ndarray:
        """Hash the window of ``size`` words at each of ``window_starts``."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(size):
            hashes *= base
            hashes += self.hashes[offset:][window_starts]
        return mix_hashes(hashes)

    def within_texts(
        self, hashes: np.ndarray, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Salt the hashes of items starting at ``word_indices`` by text index, so they differ across texts."""
        return hashes + self.owners[word_indices].astype(np.uint64) * HASH_BASE


class PreTokens:
    """Texts split losslessly into pre-tokens that keep their leading whitespace.

    Splits occur between a visible character and a space or line feed, between an ASCII letter and a period
    or comma, and between a lone line feed and an ASCII letter. Tokenizers that never merge across
    these boundaries can encode each distinct pre-token independently.

    Text ``i`` consists of the ``distinct`` pre-tokens at ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        buffer = TextBuffer(texts)
        data = buffer.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & ~is_space(
            data[:-1]
        )
        suffix_starts = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
        suffixes = data[suffix_starts].astype(np.int32) << 8 | data[suffix_starts + 1]
        is_boundary[suffix_starts[_IS_UNICODE_SPACE_SUFFIX[suffixes]] + 2] = False
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
        is_boundary[1:-1] |= is_letter[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[buffer.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        self.bounds = np.searchsorted(boundaries, buffer.bounds)
        pre_tokens = binary_array(data, boundaries).dictionary_encode()
        self.codes = pre_tokens.indices.to_numpy()
        self.distinct = pre_tokens.dictionary


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to limit task memory usage."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = TextBuffer(batch["text"]).bounds[:-1]
            start_rows = np.unique(byte_offsets // _SLICE_BYTES, return_index=True)[
                1
            ].tolist()
            for start, end in zip(start_rows, [*start_rows[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def map_texts(
    function: Callable, data_type: str, text: ColumnOrName, *extra_cols: ColumnOrName
) -> Column:
    """Apply ``function``, which takes and returns Arrow arrays, to bounded slices of a text column.

    The UDF is marked non-deterministic so that the optimizer doesn't duplicate the call in a filter.
    """
    prepare(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)
    names = ["text", *map(str, range(len(extra_cols)))]

    def apply(*arrays):
        batches = slice_batches(pa.table(list(arrays), names=names).to_batches())
        results = [function(*batch.columns).cast(arrow_type) for batch in batches]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    apply.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(apply, spark_type).asNondeterministic()(text, *extra_cols)
