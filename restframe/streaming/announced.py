"""Incremental ingestion of page-numbered endpoints whose reported page count grows over time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.operators.chains import fetch_page_ranges
from restframe.operators.requests import with_cursor
from restframe.protocol.settings import Policy
from restframe.sources.api import Api
from restframe.storage import releasing_intermediates
from restframe.streaming.sinks import Sink, with_checkpoint
from restframe.table import Table


@dataclass(frozen=True, eq=False)
class PageRangeIngestion:
    """Appends each page of the endpoints in ``requests`` exactly once to a table under ``folder``.

    The input is a stream of run numbers, for example from a rate source. Each run reads the page count from
    page 1 of every endpoint, then fetches the pages missing from the table in parallel. The table itself
    tracks progress: failed pages stay pending, and a lower page count or changed content leaves it unchanged.
    ``api_in`` returns the API for a given run number; a live API is the same for every run.
    """

    api_in: Callable[[int], Api]
    requests: DataFrame
    key: str
    total_pages_path: str
    folder: str
    policy: Policy = Policy()
    page_param: str = "page"

    def sink(self, runs: DataFrame) -> Sink:
        """Process each run once. Output rows include ``run_no``, ``page_no``, ``announced`` and ``value``."""
        spark = self.requests.sparkSession
        table = Table(spark, f"{self.folder}/table")
        template_df = self.requests.selectExpr(
            self.key, "0L AS page_no", "0 AS run_no", "0L AS announced", "'' AS value"
        )
        table.append(template_df.limit(0), label="empty")

        def process_runs(batch_df: DataFrame, _: int) -> None:
            for (run_no,) in sorted(batch_df.select("run_no").collect()):
                if not table.has(label := f"run-{run_no}"):
                    with releasing_intermediates(spark):
                        table.append(self._new_pages(run_no, table.read()), label)

        return Sink(
            with_checkpoint(runs.writeStream.foreachBatch(process_runs), self.folder),
            table.read,
        )

    def _new_pages(self, run_no: int, existing_pages: DataFrame) -> DataFrame:
        def filter_pending(pages: DataFrame) -> DataFrame:
            return pages.where("page_no <= announced").join(
                existing_pages, [self.key, "page_no"], "anti"
            )

        first_requests = with_cursor(self.requests, F.lit(1), "params", self.page_param)
        api = self.api_in(run_no)
        pages = fetch_page_ranges(
            api,
            first_requests,
            self.total_pages_path,
            self.page_param,
            self.policy,
            due=filter_pending,
        )
        return pages.withColumn("run_no", F.lit(run_no)).select(existing_pages.columns)
