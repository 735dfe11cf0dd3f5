"""Image profiling, object detection and detector evaluation.

Each image is a row with PNG bytes in ``content``; detection also accepts the output of
``read_photos``. Images are decoded map-side, so only statistics and bounding boxes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions import png
from restframe.functions.arrow import map_values
from restframe.functions.detectors import BoundingBox, Detector
from restframe.functions.text import ColumnOrName
from restframe.operators.skew import skew_join
from restframe.storage import checkpoint
from restframe.table import Table

BOX_COORDINATE_COLUMNS = ["x0", "y0", "x1", "y1"]

_BOXES_SCHEMA = (
    "array<struct<label:string, score:double, x0:int, y0:int, x1:int, y1:int>>"
)
_GRID_PIXELS = 32


def find_boxes(
    content: ColumnOrName, load_detector: Callable[[], Detector], min_score: float = 0.0
) -> Column:
    """Return the bounding boxes detected in an image, or null if the image can't be decoded.

    ``load_detector`` runs once per task, so the model doesn't need to be picklable or cheap to load.
    """
    detector_cache: list[Detector] = []

    def detect(image: bytes | dict) -> list[BoundingBox] | None:
        pixels = (
            png.decode(image)
            if isinstance(image, bytes)
            else _image_struct_to_array(image)
        )
        if pixels is None:
            return None
        if not detector_cache:
            detector_cache.append(load_detector())
        boxes = map(BoundingBox._make, detector_cache[0](png.to_rgb(pixels)))
        return [box for box in boxes if box.score >= min_score]

    return map_values(detect, _BOXES_SCHEMA, content)


def _image_struct_to_array(image: dict) -> np.ndarray | None:
    """Convert a struct from Spark's image data source to an array, reordering BGR to RGB."""
    if image["height"] < 1:
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels[..., 2::-1]


def detect_objects(
    images: DataFrame,
    load_detector: Callable[[], Detector],
    min_score: float = 0.0,
    quarantine: Table | None = None,
) -> DataFrame:
    """Return one row per detected box, without ``content``; write undecodable images to ``quarantine``."""
    boxes = find_boxes("content", load_detector, min_score)
    detections = images.withColumn("_boxes", boxes).drop("content")
    if quarantine:
        detections = checkpoint(detections)
        quarantine.replace(detections.where("_boxes IS NULL").drop("_boxes"))
    return detections.select("*", F.inline("_boxes")).drop("_boxes")


def profile_images(images: DataFrame, key: str) -> DataFrame:
    """Return each file's ``outcome``, size, pixel statistics and the lowest ``key`` with identical bytes."""
    stats_schema = "struct<width:int, height:int, channels:int, brightness:double>"
    outcome = (
        F.when(F.col("n_bytes") == 0, "empty")
        .when(
            F.substring("content", 1, len(png.SIGNATURE)) != F.lit(png.SIGNATURE),
            "not_png",
        )
        .when(F.isnull("pixels"), "corrupt")
        .otherwise("ok")
    )
    image_stats = images.select(
        key,
        "content",
        F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("n_bytes"),
        map_values(_compute_image_stats, stats_schema, "content").alias("pixels"),
    )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    profiles = checkpoint(
        image_stats.select(key, outcome.alias("outcome"), "n_bytes", "pixels.*", digest)
    )
    first_copies = (
        profiles.where("n_bytes > 0")
        .groupBy("digest")
        .agg(F.min(key).alias("first_copy_id"))
    )
    return skew_join(profiles, first_copies, "digest", "left").drop("digest")


def _compute_image_stats(content: bytes) -> tuple | None:
    pixels = png.decode(content)
    if pixels is None:
        return None
    height, width, channels = pixels.shape
    return width, height, channels, float(png.to_rgb(pixels).mean())


def filter_valid_boxes(boxes: DataFrame) -> DataFrame:
    """Keep the ground-truth boxes that have a label and a positive width and height."""
    return boxes.where("label IS NOT NULL AND x0 < x1 AND y0 < y1")


def evaluate_detections(
    detections: DataFrame,
    ground_truth: DataFrame,
    key: str,
    labels: Sequence[str],
    score_percents: Sequence[int],
) -> DataFrame:
    """Compute precision and recall against ``ground_truth`` for each label and score threshold.

    A detection matches a ground-truth box if they share an image and label and their intersection
    over union (IoU) is at least 0.5. Matches can be many-to-many.
    """
    join_keys = [key, "label"]
    coordinates = F.struct(*BOX_COORDINATE_COLUMNS)
    row_count = F.count("*")
    predicted = detections.groupBy(*join_keys, coordinates.alias("found"), "score").agg(
        row_count.alias("n_detections")
    )
    actual = ground_truth.groupBy(*join_keys, coordinates.alias("drawn")).agg(
        row_count.alias("n_boxes")
    )
    matches = checkpoint(_match_boxes(predicted, actual, join_keys))
    true_positives = matches.groupBy(*join_keys, "found", "score").agg(
        F.max("n_detections").alias("n_correct")
    )
    recalled = matches.groupBy(*join_keys, "drawn").agg(
        F.max("n_boxes").alias("n_found"), F.max("score").alias("score")
    )

    # Include every label, even those with no detections or ground-truth boxes.
    counts = detections.sparkSession.range(1).select(
        F.explode(F.lit(list(labels))).alias("label")
    )
    for df in (predicted, actual, true_positives, recalled):
        counts = counts.unionByName(
            df.drop(key, "found", "drawn"), allowMissingColumns=True
        )
    count_cols = ("n_detections", "n_boxes", "n_correct", "n_found")
    return (
        counts.where(F.col("label").isin(*labels))
        .withColumn("min_score_pct", F.explode(F.lit(list(score_percents))))
        .where("score IS NULL OR score >= min_score_pct / 100")
        .groupBy("label", "min_score_pct")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumn("precision", F.try_divide("n_correct", "n_detections"))
        .withColumn("recall", F.try_divide("n_found", "n_boxes"))
    )


def _match_boxes(
    detections: DataFrame, ground_truth: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Match boxes with a spatial grid join: a detection that covers half of a box must cover its centre."""
    for axis in "xy":
        cells = f"sequence(found.{axis}0 DIV {_GRID_PIXELS}, found.{axis}1 DIV {_GRID_PIXELS})"
        centre_cell = f"(bigint(drawn.{axis}0) + drawn.{axis}1) DIV {2 * _GRID_PIXELS}"
        detections = detections.withColumn(f"cell_{axis}", F.explode(F.expr(cells)))
        ground_truth = ground_truth.withColumn(f"cell_{axis}", F.expr(centre_cell))
    candidates = detections.join(ground_truth, [*join_keys, "cell_x", "cell_y"])
    return candidates.where(
        _intersection_over_union(F.col("found"), F.col("drawn")) >= 0.5
    )


def _intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two boxes."""

    def area(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
        width = x1.cast("double") - x0
        height = y1.cast("double") - y0
        return F.greatest(width, F.lit(0)) * F.greatest(height, F.lit(0))

    top_left = (
        F.greatest(box_a[coord], box_b[coord]) for coord in BOX_COORDINATE_COLUMNS[:2]
    )
    bottom_right = (
        F.least(box_a[coord], box_b[coord]) for coord in BOX_COORDINATE_COLUMNS[2:]
    )
    intersection = area(*top_left, *bottom_right)
    area_a, area_b = (
        area(*(box[coord] for coord in BOX_COORDINATE_COLUMNS))
        for box in (box_a, box_b)
    )
    return intersection / (area_a + area_b - intersection)
