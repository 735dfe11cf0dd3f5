"""Turn raw documents into packed training sequences: filter, deduplicate, mask PII and pack.

Each stage takes a session, the previous stage's output and the table directory. All but the last
preserve their input columns. See the operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.llm import jobs, near_duplicates, passages, pii, quality
from restframe.storage import releasing_intermediates, save, scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear earlier in the corpus."""
    return _refresh_char_counts(
        passages.remove_repeated_passages(docs, with_counts=False)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return _refresh_char_counts(pii.mask_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks, with their IDs, into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = jobs.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_intermediates(spark):
            docs = save(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
