"""Train an object detector from annotated bounding boxes in a single pass over the pixels.

Colours are quantized into 4,096 bins (the ``cell`` column). Spark counts each bin's pixels overall and
inside each label's boxes. A bin that falls mostly within one label's boxes becomes a training example
for that label, and any other bin for the background; this majority vote tolerates incorrect and
missing annotations. A Gaussian naive Bayes model fitted to the examples then classifies every colour,
including unseen ones, and connected pixels with the same label form an object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restframe.functions import png
from restframe.functions.arrow import map_values
from restframe.functions.detectors import BoundingBox, find_connected_regions
from restframe.operators.images import BOX_COORDINATE_COLUMNS, filter_valid_boxes
from restframe.operators.skew import skew_join
from restframe.storage import checkpoint
from restframe.table import Table

_LEVELS = 16
_BOXES_PER_CALL = 1000
_PATCHES_SCHEMA = (
    "array<struct<label:string, colours:array<struct<cell:int, pixels:bigint>>>>"
)
_MIN_SHARE = 0.5
# Added to each variance, so that a label seen in a single colour still covers similar ones.
_SMOOTHING = 0.5
# Detections smaller than half this quantile of their label's annotated box areas are discarded as noise.
_SMALL_BOX_QUANTILE = 0.05


@dataclass(frozen=True, eq=False)
class ColourModel:
    """A trained detector that maps each colour bin to a class (0 for background) and a confidence score."""

    classes: np.ndarray
    certainties: np.ndarray
    labels: list[str | None]
    min_areas: list[float | None]

    def __call__(self, pixels: np.ndarray) -> Iterator[BoundingBox]:
        bins = _quantize_colours(pixels)
        for class_id, _, x0, y0, x1, y1 in find_connected_regions(self.classes[bins]):
            if (x1 - x0) * (y1 - y0) >= self.min_areas[class_id]:
                box_bins = bins[y0:y1, x0:x1]
                score = self.certainties[
                    box_bins[self.classes[box_bins] == class_id]
                ].mean()
                yield BoundingBox(self.labels[class_id], float(score), x0, y0, x1, y1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColourModel:
        """Load a model saved by ``train_detector``. Collects one row per class, so at most one per colour bin."""
        rows_by_label = {row.label: row for row in Table(spark, path).read().collect()}
        labels = [None, *sorted(label for label in rows_by_label if label is not None)]
        colours = np.indices([_LEVELS] * 3).reshape(3, -1).T
        densities = np.full((len(labels), len(colours)), np.finfo(float).tiny)
        for density, row in zip(densities, map(rows_by_label.get, labels)):
            if row:
                squared_distance = ((colours - row.means) ** 2 / row.variances).sum(
                    axis=1
                )
                density += (
                    row.pixels
                    * np.exp(-squared_distance / 2)
                    / np.sqrt(np.prod(row.variances))
                )
        min_areas = [None, *(rows_by_label[label].min_area for label in labels[1:])]
        confidences = densities.max(axis=0) / densities.sum(axis=0)
        return cls(
            densities.argmax(axis=0).astype(np.int16), confidences, labels, min_areas
        )


def train_detector(images: DataFrame, boxes: DataFrame, key: str, path: str) -> None:
    """Train a ``ColourModel`` on the decodable ``images`` and their boxes, overwriting any model at ``path``."""
    images = images.select(key, "content")
    valid_boxes = (
        filter_valid_boxes(boxes)
        .select(key, "label", *BOX_COORDINATE_COLUMNS)
        .distinct()
    )
    batch_index = F.floor(
        F.row_number().over(
            Window.partitionBy(key).orderBy("label", *BOX_COORDINATE_COLUMNS)
        )
        / _BOXES_PER_CALL
    )
    grouped_boxes = valid_boxes.withColumn("call", batch_index).groupBy(key, "call")
    box_batches = grouped_boxes.agg(
        F.collect_list(F.struct("label", *BOX_COORDINATE_COLUMNS)).alias("boxes")
    )
    patches = map_values(
        _count_colours,
        _PATCHES_SCHEMA,
        "content",
        "boxes",
        F.coalesce("call", F.lit(0)) == 0,
    )
    image_patches = skew_join(images, box_batches, key, "left").select(
        patches.alias("patches")
    )
    histograms = checkpoint(image_patches.select(F.inline("patches")))

    examples = (
        histograms.select("label", F.inline("colours"))
        .groupBy("cell", "label")
        .agg(F.sum("pixels").alias("pixels"))
        .groupBy("cell")
        .agg(
            F.expr("max(if(label IS NULL, pixels, NULL)) AS pixels"),
            F.expr("max(if(label IS NULL, NULL, struct(pixels, label))) AS best"),
        )
        .withColumn(
            "label",
            F.expr(f"if(best.pixels >= {_MIN_SHARE} * pixels, best.label, NULL)"),
        )
    )
    channels = [
        F.expr(f"cell DIV {_LEVELS**exponent} % {_LEVELS}") for exponent in (2, 1, 0)
    ]
    weight = F.col("pixels")
    means = [F.sum(weight * channel) / F.sum(weight) for channel in channels]
    mean_squares = [
        F.sum(weight * channel * channel) / F.sum(weight) for channel in channels
    ]
    variances = [
        mean_square - mean * mean + _SMOOTHING
        for mean_square, mean in zip(mean_squares, means)
    ]
    class_stats = examples.groupBy("label").agg(
        F.sum(weight).alias("pixels"),
        F.array(*means).alias("means"),
        F.array(*variances).alias("variances"),
    )

    area = F.expr("aggregate(colours.pixels, 0L, (total, pixels) -> total + pixels)")
    min_area = (F.percentile_approx(area, _SMALL_BOX_QUANTILE) / 2).alias("min_area")
    Table(images.sparkSession, path).replace(
        class_stats.join(histograms.groupBy("label").agg(min_area), "label", "left")
    )


def _quantize_colours(pixels: np.ndarray) -> np.ndarray:
    red, green, blue = (pixels // (256 // _LEVELS)).astype(np.int16).transpose(2, 0, 1)
    return (red * _LEVELS + green) * _LEVELS + blue


def _count_colours(
    content: bytes, boxes: list[dict] | None, with_whole: bool
) -> list[tuple] | None:
    """Decode an image once and compute a colour histogram per box. An unlabelled patch is the whole image."""
    samples = png.decode(content)
    if samples is None:
        return None
    image = _quantize_colours(png.to_rgb(samples))
    patches = [(None, _histogram(image))] if with_whole else []
    for box in boxes or ():
        x0, y0, x1, y1 = (
            max(box[coordinate], 0) for coordinate in BOX_COORDINATE_COLUMNS
        )
        patches.append((box["label"], _histogram(image[y0:y1, x0:x1])))
    return patches


def _histogram(patch: np.ndarray) -> list[tuple[int, int]]:
    counts = np.bincount(patch.ravel())
    bins = np.flatnonzero(counts)
    return list(zip(bins.tolist(), counts[bins].tolist()))
