"""Streaming ingestion of pagination chains in segments (legs) that resume from saved cursors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.operators.requests import build_requests, with_cursor
from restframe.operators.skew import skew_join
from restframe.protocol.settings import Paging, Policy
from restframe.sources.api import Api, ExpressionPaging
from restframe.storage import checkpoint, releasing_intermediates
from restframe.streaming.sinks import (
    Sink,
    Transform,
    batch_label,
    with_checkpoint,
    create_empty_batch,
)
from restframe.table import Table

_SEGMENT_COLUMNS = (
    "page_index",
    "request_url",
    "cursor",
    "outcome",
    "next_cursor",
    "end",
    "value",
)


@dataclass(frozen=True, eq=False)
class ChainIngestion:
    """Paginates each incoming request, applies ``transform`` to its pages and appends the result.

    ``transform`` receives ``key``, ``page_index`` and ``value``. Under ``folder``, each micro-batch
    commits its request attempts to ``legs``, then derives the output rows in ``table`` and the pending
    requests in ``cursors``. A batch replayed after a failure reuses its existing commits, so committed
    segments are not refetched and no rows are duplicated.

    ``reread`` returns all requests received so far, with one row per ``key``. When it is set, only keys
    and cursors are persisted, so credentials are never stored and a restart picks up refreshed ones.
    A chain missing from its result raises an error. Without ``reread``, full requests are persisted, so
    ``folder`` needs the same access controls as the input.

    Every chain runs to completion: the request and page limits in ``policy`` are ignored.
    """

    api: Api
    paging: Paging | ExpressionPaging
    key: str
    transform: Transform
    folder: str
    policy: Policy = Policy()
    reread: Callable[[], DataFrame] | None = None

    def sink(self, requests: DataFrame, pages_per_leg: int | None = None) -> Sink:
        """Fetch up to ``pages_per_leg`` pages per chain in each micro-batch, or all pages if unset."""
        spark = requests.sparkSession
        requests = (
            requests.select(self.key) if self.reread else build_requests(requests)
        )
        # The stream also reads its own cursor table, so unfinished chains trigger another micro-batch.
        segments, table, cursors = (
            self._table(spark, name) for name in ("legs", "table", "cursors")
        )
        if not cursors.exists():
            cursors.replace(
                create_empty_batch(requests).withColumns(
                    _initial_progress_columns(segments)
                )
            )
        cursor_updates = spark.readStream.schema(requests.schema).parquet(
            f"{cursors.path}/*"
        )
        combined_df = requests.withColumn("_new", F.lit(True)).unionByName(
            cursor_updates, allowMissingColumns=True
        )
        writer = combined_df.writeStream.foreachBatch(
            partial(self._take_leg, segments, table, cursors, pages_per_leg)
        )
        return Sink(with_checkpoint(writer, self.folder), lambda: self._read(requests))

    def _take_leg(
        self,
        segments: Table,
        table: Table,
        cursors: Table,
        pages_per_leg: int | None,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        label = batch_label(batch_id)
        saved_chains = cursors.read()
        if not segments.has(label):
            with releasing_intermediates(segments.spark):
                new_chains = (
                    batch_df.where("_new")
                    .withColumns(_initial_progress_columns(segments))
                    .select(*saved_chains.columns)
                )
                chains = checkpoint(saved_chains.unionByName(new_chains))
                (start_version,) = chains.agg(F.min("_legs_before")).first()
                if start_version is None:
                    return
                segments.append(
                    self._follow(chains, segments, start_version, pages_per_leg), label
                )

        segment_df = segments.read(label)
        pages = segment_df.where("outcome = 'page'").select(
            self.key, "page_index", "value"
        )
        table.append(self.transform(pages), label)
        unfinished_df = segment_df.where("end = 'budget'").select(
            "_request.*", "next_cursor", "page_index"
        )
        next_cursors = unfinished_df.withColumns(
            {"_cursor": F.col("next_cursor"), "_pages": F.col("page_index") + 1}
        )
        cursors.replace(next_cursors.select(*saved_chains.columns), label)

    def _follow(
        self,
        chains: DataFrame,
        segments: Table,
        start_version: int,
        pages_per_leg: int | None,
    ) -> DataFrame:
        api = self.api
        # Only segments committed since the oldest active chain started can contain relevant attempts.
        if segments.version() > start_version:
            prior_attempts = segments.read_after(start_version).select(
                self.key, "request_url", "cursor", F.lit(1).alias("tries")
            )
            api = api.after(prior_attempts, self.key)
        policy = replace(self.policy, max_pages=pages_per_leg, max_requests=None)
        request = F.when(F.col("end") == "budget", F.struct(*chains.columns)).alias(
            "_request"
        )
        return (
            api.follow(self._next_requests(chains), self.paging, policy)
            .withColumn("page_index", F.col("_pages") + F.col("page_index"))
            .select(self.key, *_SEGMENT_COLUMNS, request)
        )

    def _next_requests(self, chains: DataFrame) -> DataFrame:
        if self.reread:
            current_requests = build_requests(self.reread()).withColumn(
                "_found", F.lit(True)
            )
            is_found = F.coalesce(
                "_found", F.raise_error("the request of an open chain is gone")
            )
            chains = (
                skew_join(chains, current_requests, self.key, "left")
                .where(is_found)
                .drop("_found")
            )
        return with_cursor(
            chains, F.col("_cursor"), self.paging.cursor_in, self.paging.cursor_name
        )

    def _read(self, requests: DataFrame) -> DataFrame:
        table = self._table(requests.sparkSession, "table")
        if table.exists():
            return table.read()
        return self.transform(
            create_empty_batch(requests).selectExpr(
                self.key, "0L AS page_index", "'' AS value"
            )
        )

    def _table(self, spark: SparkSession, name: str) -> Table:
        return Table(spark, f"{self.folder}/{name}")


def _initial_progress_columns(segments: Table) -> dict[str, Column]:
    return {
        "_cursor": F.lit(None).cast("string"),
        "_pages": F.lit(0).cast("long"),
        "_legs_before": F.lit(segments.version()).cast("long"),
    }
