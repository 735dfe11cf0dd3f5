"""Incremental schema inference and evolution for loading a stream of pages into a typed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from restframe.operators.inference import (
    MAX_PATHS,
    TableLayout,
    merge_type_counts,
    count_json_types,
    infer_and_load,
    flatten_values,
)
from restframe.operators.records import checked_objects
from restframe.streaming.sinks import (
    Sink,
    batch_append_sink,
    batch_label,
    create_empty_batch,
)
from restframe.table import Table


def schema_inference_sink(
    pages: DataFrame, folder: str, path: str = "$.data", max_paths: int = MAX_PATHS
) -> Sink:
    """Maintain the ``schema``, ``records`` and ``rescued`` tables under ``folder``; the sink reads ``schema``.

    After each micro-batch, the tables match the output of ``infer_and_load`` on all pages so far. A batch merges
    its type counts into the totals and appends its rows; new fields are null in older files. Existing rows are
    reprocessed only when a column's type or name changes. They are rebuilt from the untyped rows in ``table``,
    which also stores all rejected input with its ``reason``.
    """
    schema = Table(pages.sparkSession, f"{folder}/schema")
    derived_tables = {
        name: Table(pages.sparkSession, f"{folder}/{name}")
        for name in ("counts", "records", "rescued")
    }
    on_commit = partial(
        _infer_and_load_batch, schema=schema, max_paths=max_paths, **derived_tables
    )
    return Sink(
        batch_append_sink(
            pages, folder, partial(checked_objects, path=path), on_commit
        ).writer,
        lambda: (
            schema.read()
            if schema.exists()
            else infer_and_load(create_empty_batch(pages), path).schema
        ),
    )


def _infer_and_load_batch(
    checked: Table,
    batch_id: int,
    *,
    counts: Table,
    records: Table,
    rescued: Table,
    schema: Table,
    max_paths: int,
) -> None:
    label = batch_label(batch_id)
    previous_label = batch_label(batch_id - 1)
    if schema.has(label):
        return
    batch_df = checked.read(label)
    values = flatten_values(batch_df)
    batch_counts = count_json_types(values)
    previous_counts = (
        counts.read(previous_label) if counts.has(previous_label) else None
    )
    counts.replace(
        (
            batch_counts
            if previous_counts is None
            else merge_type_counts(batch_counts, previous_counts)
        ),
        label,
    )

    layout = TableLayout(counts.read(label), batch_df.columns, max_paths)
    if previous_counts is None or layout.widens(
        TableLayout(previous_counts, batch_df.columns, max_paths)
    ):
        records.append(layout.records(batch_df), label)
        rescued.append(layout.rescued(values), label)
    else:
        records.replace(layout.records(checked.read()), label)
        rescued.replace(layout.rescued(flatten_values(checked.read())), label)
    schema.replace(layout.schema(), label)
