"""Tests that evaluate the toxicity classifier on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from restframe.llm import jobs
from restframe.llm.toxicity import (
    sample_training_examples,
    score_toxicity,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_rows,
    with_edge_case_ids,
)

# Insults and their misspellings, made up for the test.
INSULTS = ["grumblewort", "snivelgrub", "dolpenlump"]
MISSPELT_INSULTS = ["grumbleworrt", "Snivelgrubs!!", "dolpenlmp"]
LABEL_SCHEMA = "doc_id long, label int"


def text(seed, insults=()):
    words = generate_words(seed, 40) + (
        random.Random(seed).choices(insults, k=3) if insults else []
    )
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_classifies_unseen_misspellings_and_edge_cases(spark):
    training_df = documents(
        spark, [text(seed, INSULTS * (seed % 4 == 0)) for seed in range(200)] + [None]
    )
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 0),
    ]
    model = train_classifier(
        training_df.withColumn("label", F.lit(1)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert np.linalg.matrix_rank(model.output) == 2 and model.embeddings.any()

    toxic_texts = [
        text(seed, MISSPELT_INSULTS) + " " + MISSPELT_INSULTS[seed % 3]
        for seed in range(300, 330)
    ]
    toxic_texts.append(" ".join(generate_words(1, 1000) * 400 + INSULTS * 12_000))
    rows = with_edge_case_ids(
        [*toxic_texts, *EDGE_CASE_TEXTS, *map(text, range(400, 450))]
    )
    scored = score_toxicity(
        documents(spark, rows).withColumn("score", F.lit("x")), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [
        (row.doc_id, row.score)
        for row in scored
        if row.predicted != (row.text in toxic_texts)
    ] == []


def test_training_sample_deduplicates_ids_and_respects_size_limit(spark):
    rows = [
        (doc_id, text(1000 * doc_id + version))
        for doc_id in range(10)
        for version in range(30)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABEL_SCHEMA
    )
    examples = sample_training_examples(
        documents(spark, rows), labels_df, most=6
    ).collect()
    doc_id_by_text = {text: doc_id for doc_id, text in rows}
    assert len(examples) == len({doc_id_by_text[row.text] for row in examples}) == 6
    assert all(row.label == doc_id_by_text[row.text] % 2 for row in examples)


def test_single_class_or_empty_training_data(spark):
    documents_df = documents(spark, ["a b", None])
    for training_df, labels in ((documents_df, [(0, 0)]), (documents_df.limit(0), [])):
        model = train_classifier(
            training_df, spark.createDataFrame(labels, LABEL_SCHEMA)
        )
        assert [
            row.predicted for row in score_toxicity(documents_df, model).collect()
        ] == [0, 0]
    assert score_toxicity(documents_df.limit(0), model).count() == 0


def test_held_out_accuracy_on_sample_data(spark, samples):
    scores_df = jobs.toxicity_scores(spark, str(samples / "sf0.1"))
    predicted = dict(
        scores_df.where("held_out").select("doc_id", "predicted").collect()
    )
    labels = sample_rows(samples / "sf0.1", "labels", "doc_id", "toxic")
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        assert (
            np.mean(
                [
                    predicted[i] == label
                    for i, toxic in labels
                    if i in predicted and toxic == label
                ]
            )
            >= min_recall
        )
