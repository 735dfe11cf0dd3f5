"""Test that each stage of the corpus pipeline transforms the output of the previous stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from restframe.storage import stage
from tests.llm.corpus import documents, generate_words


def make_sentence(seed, size=30):
    return " ".join(f"the {word} of" for word in generate_words(seed, size))


def test_stages_apply_cumulatively(spark):
    clean_docs = {doc_id: make_sentence(doc_id) for doc_id in range(30)}
    # The email address is synthetic.
    dirty_docs = {
        30: " | ".join(generate_words(30, 50)),
        31: None,
        32: clean_docs[0],
        33: clean_docs[1] + " and more",
        34: f"{make_sentence(34, 60)}\n{clean_docs[2]}",
        35: f"{make_sentence(35)} ann@mail.example.com",
    }
    df = documents(
        spark, [*clean_docs.items(), *dirty_docs.items(), (3, clean_docs[3])]
    ).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "n_words": F.lit("mine"),
            "class_id": F.lit(None).cast("int"),
        }
    )
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, df, ""))
        assert result_df.dtypes == df.dtypes
        df, rows = result_df, result_df.collect()
        assert all(
            (row.n_chars, row.n_words) == (len(row.text), "mine") for row in rows
        )
        stage_outputs.append(sorted((row.doc_id, row.text) for row in rows))

    assert [doc_id for doc_id, _ in stage_outputs[0]] == sorted(
        [*clean_docs, 3, 32, 33, 34, 35]
    )
    assert stage_outputs[1] == [
        *clean_docs.items(),
        (34, dirty_docs[34]),
        (35, dirty_docs[35]),
    ]
    assert stage_outputs[2] == [
        *clean_docs.items(),
        (34, make_sentence(34, 60) + "\n"),
        (35, dirty_docs[35]),
    ]
    assert stage_outputs[3] == [
        *stage_outputs[2][:-1],
        (35, f"{make_sentence(35)} [EMAIL]"),
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, df, "")
    assert {row.doc_id for row in packed_df.collect()} == {*clean_docs, 34, 35}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
