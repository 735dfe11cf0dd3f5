"""Graph traversal using iterative joins, with support for cycles and arbitrary depth."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.operators.skew import skew_join
from restframe.sources.keys import row_digest
from restframe.storage import BucketedTable, checkpoint


def breadth_first_search(
    seeds: DataFrame,
    visit: Callable[[DataFrame], DataFrame],
    onward: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run a breadth-first search from the keys in ``seeds`` until no new keys are found.

    ``visit`` receives each distinct key once and returns rows that include the key columns. ``onward``
    maps the rows at one depth to the keys to visit next. Returns all visited rows with their
    ``depth``. Visited rows are bucketed by key, so each level shuffles only its own frontier.
    """
    spark = seeds.sparkSession
    keys = seeds.columns
    candidates = seeds
    visited = None
    with BucketedTable(spark, "_visited") as visited_table:
        for depth in count():
            frontier = candidates.withColumn(
                "_visited", row_digest(*keys)
            ).dropDuplicates(["_visited"])
            if visited is not None:
                frontier = frontier.join(visited, "_visited", "anti")
            level = visit(frontier.select(*keys)).withColumns(
                {"_visited": row_digest(*keys), "depth": F.lit(depth)}
            )
            visited = visited_table.add(level, partition_by="depth")
            candidates = onward(visited.where(F.col("depth") == depth), depth).select(
                *keys
            )
            if candidates.isEmpty():
                return (
                    spark.read.schema(visited.schema)
                    .parquet(visited_table.path)
                    .drop("_visited")
                )


def follow_links(
    start_nodes: DataFrame, edges: DataFrame, each_node_once: bool = False
) -> DataFrame:
    """Traverse the path from each ``node`` in ``start_nodes`` until it ends or revisits a node.

    ``edges`` maps each ``node`` to at most one ``next``. Returns ``start``, ``node`` and a zero-based
    ``hop``. Pointer jumping doubles the distance an edge spans on every pass, so a path of n nodes takes
    about log2(n) passes and is never collected into a single task. With ``each_node_once``, merging paths
    continue only under the smallest start node.
    """
    paths = start_nodes.select(
        F.col("node").alias("start"), "node", F.lit(0).cast("long").alias("hop")
    )
    stride = 1
    while True:
        next_hops = skew_join(paths, edges, "node").select(
            "start", F.col("next").alias("node"), (F.col("hop") + stride).alias("hop")
        )
        visits = paths.unionByName(next_hops).groupBy(
            "node" if each_node_once else ["start", "node"]
        )
        first_visits = visits.agg(F.min(F.struct("start", "hop")).alias("first"))
        paths = checkpoint(first_visits.select("first.start", "node", "first.hop"))
        stride *= 2
        if paths.where(F.col("hop") == stride - 1).isEmpty():
            return paths
        incoming_edges = edges.select("node", F.col("next").alias("middle"))
        outgoing_edges = edges.withColumnRenamed("node", "middle")
        edges = checkpoint(
            skew_join(incoming_edges, outgoing_edges, "middle").select("node", "next")
        )
