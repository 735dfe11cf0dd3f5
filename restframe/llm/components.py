"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.operators.skew import skew_join
from restframe.session import prepare
from restframe.storage import stage


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Given a two-column edge list, return each vertex ``id`` with the smallest ID in its component as ``root``.

    Root vertices get no row. In each iteration, tasks first contract their own partition's edges, then the
    large-star and small-star steps merge components across partitions. The number of iterations is
    logarithmic in the component size, and memory per task is bounded regardless of vertex degree.
    """
    prepare(edges.sparkSession)
    contract = partial(_contract_partition, edges_per_task)
    while True:
        edges = stage(edges)
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        contracted = edges.coalesce(n_partitions).mapInArrow(
            contract, "id long, root long"
        )
        if n_partitions == 1:
            return stage(contracted)
        edges = stage(contracted.distinct())
        if _is_star_forest(edges):
            return edges
        parents = _get_min_neighbours(edges).withColumnRenamed("id", "root")
        large_star = skew_join(edges, parents, "root", "left").select(
            "id", F.coalesce("lowest", "root").alias("root")
        )
        src = F.when(F.col("root") == F.col("lowest"), F.col("id")).otherwise(
            F.col("root")
        )
        edges = (
            skew_join(large_star, _get_min_neighbours(large_star), "id")
            .select(src, "lowest")
            .toDF("id", "root")
        )


def _contract_partition(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= size:
            yield _contract_edges(np.hstack(buffer))
            buffer, buffered_rows = [], 0
        buffer.append([column.to_numpy() for column in batch.columns])
        buffered_rows += batch.num_rows
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Attach each tree to its smallest neighbouring root and compress paths until no edge connects two trees."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (
        endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"id": ids, "root": ids[roots]}).filter(ids != ids[roots])


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("root", "id")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points = 1 and degree > 1").count() == 0
