"""Predefined jobs that each apply one operator to a full table at ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding).
Tokenizer files are loaded from TOKENIZER_DIR. When an operator's full output is as large as the corpus,
the job returns counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.llm import (
    bpe,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    token_counts,
    top_k,
    toxicity,
)
from restframe.llm.pii_segments import BASE_KINDS
from restframe.llm.vocabulary import get_tokenizer_path
from restframe.session import prepare
from restframe.storage import size_in_bytes

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_MIN_TASK_BYTES = 256 * 1024
_SPLIT_BYTES = 8 * 1024 * 1024


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across cores if it is too small for Spark to split the scan."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = prepare(spark).read.parquet(path)
    size = size_in_bytes(spark, path)
    n_partitions = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if size < cores * _SPLIT_BYTES and len(df.inputFiles()) < n_partitions
        else df
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        load(spark, data_dir, "documents"), get_tokenizer_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on 80% of the labels and holding out the rest."""
    documents = load(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = (
        load(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.train_classifier(documents, labels)
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, using integer-quantized vectors."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag whether it passes the weighted vote of the quality rules."""
    quality_df = quality.assess_quality(load(spark, data_dir, "documents"))
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return quality_df.select(
        *leading_columns,
        *(name for name in quality_df.columns if name not in leading_columns),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document chunk."""
    return pack_documents(load(spark, data_dir, "documents"), with_ids=False)


def pack_documents(documents: DataFrame, with_ids: bool = True) -> DataFrame:
    """Pack ``documents`` and return each chunk's position and token ID checksum, plus the IDs if ``with_ids``."""
    chunks = packing.tokenize_and_chunk(
        documents,
        get_tokenizer_path("byte_bpe_50k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_sequences(
        chunks if with_ids else chunks.drop("ids"), SEQUENCE_TOKENS
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token IDs and decoded text."""
    encoding = bpe.BytePairEncoding.read(
        spark, get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    return bpe.encode_documents(load(spark, data_dir, "documents"), encoding).select(
        "doc_id",
        bpe.count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(encoding.decode("ids"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document and count the base pattern matches by kind."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = load(spark, data_dir, "documents").select(
        "doc_id", pii.detect_pii("text").alias("found")
    )
    base_spans = F.filter("found", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep from each cluster."""
    clusters = near_duplicates.cluster_near_duplicates(
        load(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages and return a digest of each document's remaining words."""
    deduplicated = passages.remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
