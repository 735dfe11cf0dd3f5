"""Tests that each job returns the same rows as its reference SQL query."""

from collections import Counter

import duckdb
import pytest

from restframe.llm import jobs, statements
from tests.llm.corpus import row_counts


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_vectors", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, samples, job, statement):
    data_dir = samples / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert row_counts(job(spark, str(data_dir))) == Counter(
        connection.sql(statement).fetchall()
    )
