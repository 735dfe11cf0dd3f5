"""Read folders of HTML pages and images into DataFrames for the HTML and image operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_images(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``folder`` into ``origin`` and ``content`` columns, without decoding them."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(F.col("path").alias("origin"), "content")


def read_photos(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Like ``read_images``, but decode with Spark's image data source, which also supports JPEG, GIF and BMP."""
    files = spark.read.load(
        folder, "image", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select("image.origin", F.col("image").alias("content"))


def read_html(
    spark: SparkSession, folder: str, pattern: str = "*.{html,htm}"
) -> DataFrame:
    """Read the HTML files under ``folder`` into ``url`` and ``html`` columns. Files must be UTF-8."""
    html = F.make_valid_utf8(F.col("content").cast("string")).alias("html")
    return read_images(spark, folder, pattern).select(
        F.col("origin").alias("url"), html
    )
