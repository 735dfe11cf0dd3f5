"""PII detection and masking using fixed patterns, plus a semi-Markov CRF for the entities they miss."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.arrow import values_of
from restframe.functions.text import ColumnOrName
from restframe.llm.pii_examples import generate_annotated_lines
from restframe.llm.pii_segments import (
    ANCHOR,
    KINDS,
    TokenizedLine,
    Span,
    find_base_spans,
)
from restframe.llm.semi_markov import SemiMarkovCRF, train_crf
from restframe.llm.texts import sizes_to_bounds, map_texts

_DEFAULT_NUM_EXAMPLES = 3000
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
)


def train_detector(examples: Iterable[tuple[str, list[Span]]]) -> SemiMarkovCRF:
    """Train a detector on short annotated lines. Token runs with a gold span that is not a candidate are skipped."""
    lattices = []
    for text, spans in examples:
        line = TokenizedLine(text)
        gold_segments = [
            (*line.tokens_of(span), KINDS[span.kind]) for span in sorted(spans)
        ]
        for offset, lattice in line.lattices():
            shifted = (
                (start - offset, end - offset, kind)
                for start, end, kind in gold_segments
            )
            lattices.append(
                (
                    lattice,
                    [
                        segment
                        for segment in shifted
                        if segment[0] < lattice.size and segment[1] > 0
                    ],
                )
            )
    return train_crf(KINDS, lattices)


@lru_cache(maxsize=1)
def default_detector() -> SemiMarkovCRF:
    """Return the default detector, trained deterministically on synthetic examples."""
    return train_detector(generate_annotated_lines(_DEFAULT_NUM_EXAMPLES))


def detect_pii(text: ColumnOrName, detector: SemiMarkovCRF | None = None) -> Column:
    """Return all PII spans (``kind``, ``start``, ``end``, ``is_base``) in a text, sorted by start and then kind.

    Offsets are in code points and ``end`` is exclusive. Base spans come from the fixed patterns and may
    overlap across kinds; the detector adds spans around them. A null or empty text yields an empty array.
    """
    detector = detector or default_detector()

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find(texts, detector), _SPANS_ARROW_TYPE)

    return map_texts(detect_batch, _SPANS_SCHEMA, F.make_valid_utf8(text))


def mask_pii(documents: DataFrame, detector: SemiMarkovCRF | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Rows are masked independently. Text outside the spans, null texts and other columns are unchanged.
    """
    detector = detector or default_detector()

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans = _find(texts, detector)
        has_spans = pa.array(map(bool, spans), pa.bool_())
        masked = map(
            _mask_spans, values_of(texts.filter(has_spans)), filter(None, spans)
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))

    return documents.withColumn(
        "text", map_texts(mask_batch, "string", F.make_valid_utf8("text"))
    )


def _find(
    texts: pa.Array, detector: SemiMarkovCRF
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's PII spans. Entities are single-line and need an ``ANCHOR`` match, so Arrow prefilters lines."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    bounds = sizes_to_bounds(pc.list_value_length(lines_by_text).to_numpy())
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lines, ANCHOR).to_numpy(zero_copy_only=False)
    )
    row_indices = np.searchsorted(bounds, candidate_indices, "right") - 1
    line_starts = sizes_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
    offsets = line_starts[candidate_indices] - line_starts[bounds[row_indices]]

    spans_by_text = [[] for _ in range(len(texts))]
    line_cache = {}
    for line, row_index, offset in zip(
        values_of(lines.take(candidate_indices)), row_indices.tolist(), offsets.tolist()
    ):
        if line not in line_cache:
            line_cache[line] = _detect_spans_in_line(line, detector)
        spans_by_text[row_index] += [
            (KINDS[kind], offset + start, offset + end, is_base)
            for (start, kind, end), is_base in line_cache[line]
        ]
    return spans_by_text


def _detect_spans_in_line(
    text: str, detector: SemiMarkovCRF
) -> list[tuple[Span, bool]]:
    base_spans = find_base_spans(text)
    line = TokenizedLine(text)
    predicted_spans = [
        Span(
            line.starts[offset + start], KINDS.index(kind), line.ends[offset + end - 1]
        )
        for offset, lattice in line.lattices(base_spans)
        for start, end, kind in detector.decode(lattice)
    ]
    return sorted(
        [(span, True) for span in base_spans]
        + [(span, False) for span in predicted_spans]
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
