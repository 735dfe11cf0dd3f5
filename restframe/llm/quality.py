"""Quality filtering that weights rule votes with a label model instead of requiring every rule to pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName
from restframe.llm.columns import unique_column_name
from restframe.llm.label_model import LabelModel, fit_label_model
from restframe.llm.texts import (
    TextBuffer,
    Words,
    ranges_to_mask,
    hash_byte_ranges,
    is_duplicated,
    is_space,
    map_texts,
    struct_array,
    sum_by_group,
)
from restframe.storage import stage

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    the be to of and a in that have it for is was with
    der die das und den von zu mit ist nicht ein eine
    le la les de des du et un une est que qui en
    el los las y del por con para se no
""".split()

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_SHORT_REPEAT_WINDOW = 3
_MIN_WORDS = 20
_MIN_WORDS_FOR_ABSENCE_RULES = 60
_MAX_REPEAT_PERCENT = 30
_METRICS = """
    n_words word_chars n_symbols n_dup_lines n_repeat_words
    n_lines n_distinct_words n_echo_words n_stop_words n_letter_words n_stutters n_upper n_lower n_exclamations
""".split()


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of per-text counts, all 0 for a null or empty text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` and ``n_echo_words`` count the words in repeated 8-grams and 3-grams respectively, and
    ``n_stutters`` the words equal to the previous word. Case counts cover ASCII letters only.
    """
    return map_texts(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in _METRICS), text
    )


def apply_quality_rules(metrics: Column) -> dict[str, Column]:
    """Return each rule's vote: pass (true), fail (false), or abstain (null) if its metric is inconclusive."""

    def ratio(numerator: str, *denominator_fields: str) -> Column:
        total = sum(metrics[field] for field in denominator_fields)
        return F.when(
            metrics["n_words"] >= _MIN_WORDS, F.try_divide(metrics[numerator], total)
        )

    def pass_if_low(
        value: Column, pass_threshold: float, fail_threshold: float
    ) -> Column:
        return F.when(value <= pass_threshold, True).when(value > fail_threshold, False)

    def pass_if_high(
        value: Column, pass_threshold: float, fail_threshold: float
    ) -> Column:
        return F.when(value >= pass_threshold, True).when(value < fail_threshold, False)

    avg_word_length = ratio("word_chars", "n_words")
    stop_word_vote = pass_if_high(ratio("n_stop_words", "n_words"), 0.08, 0.03)
    # Vocabulary size grows roughly as the square root of text length (Heaps' law).
    lexical_diversity = ratio("n_distinct_words", "n_words") * F.sqrt(
        metrics["n_words"]
    )
    special_char_ratio = ratio("n_symbols", "word_chars") + ratio(
        "n_exclamations", "word_chars"
    )
    return {
        "few_symbols": pass_if_low(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "few_marks": pass_if_low(special_char_ratio, 0.01, 0.04),
        "stop_words": F.when(
            stop_word_vote | (metrics["n_words"] >= _MIN_WORDS_FOR_ABSENCE_RULES),
            stop_word_vote,
        ),
        "varied_words": pass_if_high(lexical_diversity, 3.5, 2.5),
        "words_have_letters": pass_if_high(
            ratio("n_letter_words", "n_words"), 0.95, 0.75
        ),
        "word_length": F.when(avg_word_length.between(3, 7.5), True).when(
            ~avg_word_length.between(2.5, 12), False
        ),
        "little_upper_case": pass_if_low(
            ratio("n_upper", "n_upper", "n_lower"), 0.15, 0.5
        ),
        "few_repeated_lines": pass_if_low(ratio("n_dup_lines", "n_lines"), 0.1, 0.5),
        "few_repeated_words": pass_if_low(ratio("n_repeat_words", "n_words"), 0.1, 0.3),
        "few_echoes": pass_if_low(ratio("n_echo_words", "n_words"), 0.25, 0.55),
        "no_stutter": pass_if_low(ratio("n_stutters", "n_words"), 0.05, 0.2),
    }


def fit_quality_model(documents: DataFrame) -> LabelModel:
    """Estimate each rule's accuracy from its votes on all ``documents``."""
    return fit_label_model(
        documents.select(compute_text_metrics("text").alias("measures")),
        apply_quality_rules(F.col("measures")),
    )


def assess_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``quality`` and ``kept`` for every row.

    ``base_failed`` is true for texts with fewer than 20 words (including null and empty texts) or with over
    30% of their words in repeated 8-grams. Other texts are kept if ``quality``, the posterior probability
    of being high quality, is at least ``threshold``. Every row contributes to the fit and is scored
    separately, regardless of its id. Other columns are ignored.
    """
    metrics_df = stage(
        documents.select("doc_id", compute_text_metrics("text").alias("measures"))
    )
    metrics = F.col("measures")
    quality = fit_label_model(metrics_df, apply_quality_rules(metrics)).probability(
        apply_quality_rules(metrics)
    )
    scored_df = metrics_df.select(
        "doc_id",
        "measures.*",
        _fails_base_rules(metrics).alias("base_failed"),
        quality.alias("quality"),
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def filter_by_quality(
    documents: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, unchanged. Texts are read twice and never shuffled."""
    model = model or fit_quality_model(documents)
    metrics_col = unique_column_name(documents, "_measures")
    is_kept = ~_fails_base_rules(F.col(metrics_col)) & (
        model.probability(apply_quality_rules(F.col(metrics_col))) >= threshold
    )
    return (
        documents.withColumn(metrics_col, compute_text_metrics("text"))
        .where(is_kept)
        .drop(metrics_col)
    )


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < _MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > _MAX_REPEAT_PERCENT * n_words
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    data = words.texts.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return sum_by_group(mask, words.texts.bounds)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return sum_by_group(mask, words.bounds)

    def count_repeated_ngram_words(size: int) -> np.ndarray:
        windows = words.windows(size)
        repeat_starts = windows[
            is_duplicated(
                words.within_texts(words.window_hashes(windows, size), windows)
            )
        ]
        return count_words(
            ranges_to_mask(repeat_starts, repeat_starts + size, len(words.starts))
        )

    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    # Exclude UTF-8 lead bytes C2 and E2, which start non-ASCII punctuation and symbols.
    is_letter = is_upper | is_lower | ((data > 0xC2) & (data != 0xE2))
    n_lines, n_distinct_lines = _count_lines(words)
    return struct_array(
        n_words=words.counts,
        word_chars=count_bytes(~is_space(data) & (data & 0xC0 != 0x80)),
        n_symbols=count_bytes(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=count_repeated_ngram_words(_REPEAT_WINDOW),
        n_lines=n_lines,
        n_distinct_words=_count_distinct(
            words, words.hashes, np.arange(len(words.starts))
        ),
        n_echo_words=count_repeated_ngram_words(_SHORT_REPEAT_WINDOW),
        n_stop_words=count_words(
            np.isin(words.hashes, TextBuffer(pa.array(STOP_WORDS)).hashes())
        ),
        n_letter_words=count_words(np.logical_or.reduceat(is_letter, words.starts)),
        n_stutters=count_words(
            ~_differs_from_previous(words.within_texts(words.hashes))
        ),
        n_upper=count_bytes(is_upper),
        n_lower=count_bytes(is_lower),
        n_exclamations=count_bytes(data == ord("!")),
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    data = words.texts.data
    bounds = words.texts.bounds
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(bounds[:-1], newlines + 1))
    ends = np.sort(np.append(bounds[1:], newlines))
    first_words = np.searchsorted(words.starts, starts)
    has_word = first_words < np.searchsorted(words.starts, ends)
    first_words = first_words[has_word]
    hashes = hash_byte_ranges(data, starts[has_word], ends[has_word])
    n_lines = np.bincount(words.owners[first_words], minlength=len(words.counts))
    return n_lines, _count_distinct(words, hashes, first_words)


def _count_distinct(
    words: Words, hashes: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Count distinct hashes per text. ``word_indices`` gives the first word of each hashed item."""
    keys = words.within_texts(hashes, word_indices)
    order = np.argsort(keys)
    distinct_indices = word_indices[order[_differs_from_previous(keys[order])]]
    return np.bincount(words.owners[distinct_indices], minlength=len(words.counts))


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=~keys[:1]) != 0
