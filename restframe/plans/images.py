"""Object detection jobs for images of crates, balls and cones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.detectors import PrimaryColourDetector
from restframe.operators import images
from restframe.operators.lookups import Lookup
from restframe.operators.requests import split_url
from restframe.operators.skew import skew_join
from restframe.operators.training import ColourModel, train_detector
from restframe.operators.web import extract_image_urls
from restframe.plans.tables import api_or_recording, load, load_repartitioned
from restframe.sources.api import UNLIMITED_RETRY_POLICY, Api, Keep
from restframe.storage import checkpoint, output_path
from restframe.table import Table

LABELS = ("crate", "ball", "cone")
MIN_SCORE = 0.5

_colour_detector = partial(PrimaryColourDetector, LABELS)


def image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the images before detection, reporting sizes, corrupt files and duplicates."""
    return images.profile_images(
        load_repartitioned(spark, data_dir, "image_files"), "image_id"
    )


def detected_objects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect objects by colour in every image, and quarantine files that cannot be decoded."""
    images_df = load_repartitioned(spark, data_dir, "image_files").drop("subset")
    quarantine_table = Table(spark, out or output_path(spark, "undecodable-images"))
    return images.detect_objects(
        images_df, _colour_detector, MIN_SCORE, quarantine_table
    )


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the colour detector against the ground-truth boxes at three score thresholds."""
    annotated_df = load_repartitioned(spark, data_dir, "image_files").where(
        "subset IN ('train', 'test')"
    )
    boxes_col = images.find_boxes("content", _colour_detector, MIN_SCORE).alias("boxes")
    predictions_df = checkpoint(
        annotated_df.select("image_id", boxes_col).where("boxes IS NOT NULL")
    )
    ground_truth_df = images.filter_valid_boxes(load(spark, data_dir, "image_boxes"))
    return images.evaluate_detections(
        predictions_df.select("image_id", F.inline("boxes")),
        skew_join(ground_truth_df, predictions_df, "image_id", "semi"),
        "image_id",
        LABELS,
        score_percents=(50, 70, 90),
    )


def learned_detections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a detector on the training set, then load it and run inference on the remaining images."""
    out = out or output_path(spark, "detector")
    images_df = load_repartitioned(spark, data_dir, "image_files")
    is_train = F.col("subset").eqNullSafe("train")
    train_detector(
        images_df.where(is_train), load(spark, data_dir, "image_boxes"), "image_id", out
    )
    model = ColourModel.load(spark, out)
    return images.detect_objects(
        images_df.where(~is_train).select("image_id", "content"), lambda: model
    )


def objects_on_pages(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Extract image URLs from the web pages, download each image once and count its objects by label."""
    image_urls_df = checkpoint(
        extract_image_urls(load_repartitioned(spark, data_dir, "site_pages"))
    )
    lookup = Lookup(
        api_or_recording(spark, data_dir, api),
        ["image_url"],
        split_url("image_url"),
        UNLIMITED_RETRY_POLICY,
    )
    projection = Keep(
        {"boxes": images.find_boxes("body", _colour_detector, MIN_SCORE)},
        reading=["body"],
    )
    return lookup.fetch(image_urls_df, projection).selectExpr(
        "image_url",
        "n_captures",
        """CASE WHEN outcome != 'page' THEN 'unanswered'
                WHEN boxes IS NULL THEN 'undecodable'
                ELSE 'ok' END AS outcome""",
        *(
            f"array_size(filter(boxes, box -> box.label = '{label}')) AS n_{label}s"
            for label in LABELS
        ),
    )
