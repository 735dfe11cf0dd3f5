"""A text classifier that feeds averaged character n-gram embeddings into a linear softmax layer.

Each word is represented as a bag of hashed n-grams, so a misspelling not seen in training still shares
most of its embeddings with the intended word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName
from restframe.llm.texts import (
    TextBuffer,
    Words,
    hash_byte_ranges,
    list_array,
    map_texts,
    concat_ranges,
    slice_batches,
    struct_array,
    sum_by_group,
)
from restframe.session import prepare
from restframe.storage import checkpoint

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZES = (4, 5, 6)
# Number of zero vectors added to every bag, so that a single word can't dominate a short text's score.
_PADDING = 500
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~«»¿¡“”„‘’…"

_TRAINING_STEPS = 250
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5


class SubwordBags:
    """Hashed n-gram features for a batch of texts, computed once per distinct word.

    Words are lowercased, stripped of leading and trailing punctuation, and wrapped in ``<`` and ``>``.
    A word's features are its n-grams of 4 to 6 bytes plus the whole word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = Words(texts)
        unique_hashes, self._codes = np.unique(words.hashes, return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self._codes] = np.arange(len(self._codes))
        unique_words = words.texts.stretches(
            words.starts[word_indices], words.ends[word_indices]
        ).cast(pa.string())
        normalized = pc.utf8_trim(pc.utf8_lower(unique_words), _EDGE_PUNCTUATION)
        delimited = TextBuffer(pc.binary_join_element_wise("<", normalized, ">", ""))
        starts = delimited.bounds[:-1]
        ends = delimited.bounds[1:]
        self._grams = [
            (np.arange(len(delimited.bounds)), _hashes_to_buckets(delimited.hashes()))
        ]
        for size in _NGRAM_SIZES:
            counts = np.maximum(ends - starts - size + 1, 0)
            ngram_starts = concat_ranges(starts, counts)
            bounds = np.searchsorted(ngram_starts, delimited.bounds)
            self._grams.append(
                (
                    bounds,
                    _hashes_to_buckets(
                        hash_byte_ranges(
                            delimited.data, ngram_starts, ngram_starts + size
                        )
                    ),
                )
            )
        self.sizes = _PADDING + sum_by_group(
            sum(np.diff(bounds) for bounds, _ in self._grams)[self._codes], words.bounds
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's n-grams. Texts with no words get 0."""
        word_sums = sum(
            sum_by_group(values[buckets], bounds) for bounds, buckets in self._grams
        )
        return sum_by_group(word_sums[self._codes], self._words.bounds) / self.sizes

    def counts(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, count) arrays for the buckets selected by ``bucket_mask``."""
        keys = []
        for bounds, buckets in self._grams:
            selected = np.flatnonzero(bucket_mask[buckets])
            bounds = np.searchsorted(selected, bounds)
            sizes = np.diff(bounds)[self._codes]
            matched_buckets = buckets[selected][
                concat_ranges(bounds[self._codes], sizes)
            ]
            keys.append(
                np.repeat(self._words.owners, sizes) << _BUCKET_BITS | matched_buckets
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> _BUCKET_BITS, keys % _BUCKETS, counts


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary softmax classifier over n-gram embeddings. Buckets not in ``buckets`` have zero embeddings."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of class 1 for a whole text. Null or empty text is scored by the bias alone."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            # The layer is linear, so it can be applied to the embeddings before they are averaged.
            margins = np.zeros(_BUCKETS, np.float32)
            margins[self.buckets] = self.embeddings @ np.diff(self.output).ravel()
            log_odds = SubwordBags(texts).average(margins) + np.diff(self.bias)
            return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

        return map_texts(predict_proba, "double", F.make_valid_utf8(text))


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, most: int
) -> DataFrame:
    """Sample up to ``most`` labelled texts, returning ``label``, ``text`` and ``example`` (a hash of both).

    Each class contributes up to half of the limit, selected by a hash of the id. Null ids and labels other
    than 0 and 1 are ignored. Labels and examples are deduplicated, and only one text is kept per id and
    label, so that no id can dominate the sample or push it over the limit.
    """
    spark = prepare(documents.sparkSession)

    def sample_ids(label: int) -> DataFrame:
        ids = labels.where(F.col("label") == label).select("doc_id").dropna().distinct()
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(most // 2)
            .withColumn("label", F.lit(label))
        )

    sampled_df = documents.select("doc_id", "text").join(
        F.broadcast(sample_ids(0).union(sample_ids(1))), "doc_id"
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    distinct_df = sampled_df.groupBy("label", text).agg(F.min("doc_id").alias("doc_id"))
    repartitioned_df = distinct_df.repartition(spark.sparkContext.defaultParallelism)
    examples = checkpoint(
        repartitioned_df.withColumn("example", F.xxhash64("text", "label"))
    )
    one_per_id = examples.groupBy("doc_id", "label").agg(
        F.min("example").alias("example")
    )
    return examples.drop("doc_id").join(
        F.broadcast(one_per_id.select("example")), "example", "semi"
    )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_buckets: int = 4096,
    dimensions: int = 8,
) -> SubwordClassifier:
    """Train a classifier to predict ``label`` (0 or 1) from ``text``, joining ``labels`` on ``doc_id``.

    At most ``max_examples`` texts are used; see ``sample_training_examples``.
    Spark is used to select the ``max_buckets`` most informative n-gram buckets. Only those features are
    collected into NumPy, where the embeddings and softmax are trained jointly with balanced class weights.

    If there are no examples of class 1, every text scores below 0.5.
    """
    examples = sample_training_examples(documents, labels, max_examples)
    buckets, weights = _select_informative_buckets(examples, max_buckets)

    def vectorize(texts: pa.Array) -> pa.Array:
        bags = SubwordBags(texts)
        text_indices, matched_buckets, counts = bags.counts(
            np.bincount(buckets, minlength=_BUCKETS) > 0
        )
        entries = struct_array(
            column=np.searchsorted(buckets, matched_buckets),
            share=counts / bags.sizes[text_indices],
        )
        return list_array(
            entries, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    vector = map_texts(vectorize, "array<struct<column: int, share: float>>", "text")
    matrix = (
        examples.select("example", "label", vector.alias("vector"))
        .toArrow()
        .sort_by("example")
    )
    vectors = matrix["vector"].combine_chunks()
    columns, frequencies = (field.to_numpy() for field in vectors.flatten().flatten())
    # Scale up informative n-grams so they train faster. The scale is folded into the final embeddings.
    values = frequencies * weights[columns]
    norm = np.sqrt(values @ values / max(len(matrix), 1)) or 1.0
    rows = vectors.value_parent_indices().to_numpy()
    shape = (len(buckets), dimensions)
    embeddings, output, bias = _run_gradient_descent(
        rows, columns.astype(int), values / norm, matrix["label"].to_numpy(), shape
    )
    return SubwordClassifier(
        buckets, embeddings * weights[:, None] / norm, output, bias
    )


def score_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Only ``text`` is scored, with null treated as empty. All other columns are preserved.
    """
    scored_df = documents.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _select_informative_buckets(
    examples: DataFrame, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G-test against the label, in bucket order, with the square roots of their statistics."""

    def count_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed = np.zeros(2 * _BUCKETS, np.int64)
        for batch in slice_batches(batches):
            text_indices, buckets, _ = SubwordBags(batch["text"]).counts(
                np.ones(_BUCKETS, bool)
            )
            observed += np.bincount(
                2 * buckets + batch["label"].to_numpy()[text_indices],
                minlength=len(observed),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(observed), "seen": observed[observed > 0]}
        )

    cell_counts = (
        examples.mapInArrow(count_examples, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    observed = np.bincount(
        cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), 2 * _BUCKETS
    ).reshape(-1, 2)
    buckets = np.flatnonzero(observed.any(axis=1))
    observed = observed[buckets]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = 2 * (observed * np.log(ratios)).sum(axis=1)
    top_indices = np.sort(np.argsort(-g_statistics, kind="stable")[:most])
    return buckets[top_indices], np.sqrt(np.maximum(g_statistics[top_indices], 0))


def _run_gradient_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
):
    """Minimise cross-entropy loss on a sparse feature matrix using gradient descent with momentum."""
    embeddings = np.zeros(shape)
    bias = np.array([0.5, -0.5])
    output = np.random.default_rng(0).normal(size=(shape[1], 2)) / np.sqrt(2 * shape[1])
    parameters = (embeddings, output, bias)
    class_signs = np.array([-1.0, 1.0])
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    example_weights = 0.5 / np.bincount(labels)[labels]
    for _ in range(_TRAINING_STEPS):
        margins = embeddings @ output @ class_signs
        log_odds = (
            np.bincount(rows, values * margins[columns], len(labels))
            + bias @ class_signs
        )
        errors = example_weights * (0.5 + 0.5 * np.tanh(log_odds / 2) - labels)
        bucket_logit_grad = np.outer(
            np.bincount(columns, values * errors[rows], shape[0]), class_signs
        )
        gradients = (
            bucket_logit_grad @ output.T,
            embeddings.T @ bucket_logit_grad,
            errors.sum() * class_signs,
        )
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= _MOMENTUM
            velocity += (
                gradient / max(1.0, np.linalg.norm(gradient))
                + _WEIGHT_DECAY * parameter
            )
            parameter -= 0.5 * velocity
    return parameters
