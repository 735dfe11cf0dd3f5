"""Incremental table sync that reads newest-first listings back to their high-water marks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from restframe.functions.json import json_token, read_json
from restframe.operators.changes import Entity
from restframe.operators.skew import skew_join
from restframe.protocol.settings import Policy
from restframe.sources.api import Api, ExpressionPaging
from restframe.storage import stage
from restframe.table import Table


@dataclass(frozen=True, eq=False)
class IncrementalSync:
    """Incrementally upserts changes from page-numbered listings into a table under ``folder``.

    ``entity`` defines the table's columns plus a boolean ``deleted``. Deleted records stay in ``state`` as
    tombstones, so that an older version cannot restore them; ``current`` holds only the active records.
    A listing's high-water mark in ``marks`` advances only after the merge, and only if the listing was
    read back to that mark, so an interrupted run loses no changes.
    """

    api: Api
    entity: Entity
    key: str
    folder: str
    policy: Policy = Policy()
    has_next_path: str = "$.pagination.has_next_page"
    page_param: str = "page"

    def start_from(self, initial_records: DataFrame, marks: DataFrame) -> None:
        """Initialize the state table and each listing's high-water ``mark``, unless already initialized."""
        spark = initial_records.sparkSession
        self._table(spark, "state").replace(
            initial_records.withColumn("deleted", F.lit(False)), label="initial"
        )
        self._table(spark, "marks").replace(
            marks.select(self.key, "mark"), label="initial"
        )

    def run(self, requests: DataFrame) -> DataFrame:
        """Read each request's listing and upsert the records at or after its high-water mark.

        Returns one row per listing with ``old_mark``, the number of ``pages`` received, whether the read
        ``finished``, the number of changed keys (``n_changed``), how many of those are new or newer than
        the stored version (``n_newer``), and ``new_mark``.
        """
        key = self.key
        entity = self.entity
        spark = requests.sparkSession
        state_table = self._table(spark, "state")
        marks_table = self._table(spark, "marks")
        stored_records = state_table.read()
        stored_marks = marks_table.read()
        listings = requests.join(stored_marks.toDF(key, "old_mark"), key, "left")

        should_continue = ~self._is_last(F.col("given"))
        paging = ExpressionPaging.counting(
            should_continue, "params", self.page_param, given=F.col("old_mark")
        )
        pages = stage(
            self.api.paginate(listings, paging, self.policy).select(
                key, "old_mark", "page_index", "value"
            )
        )
        is_before_mark = (F.col(entity.version) < F.col("old_mark")).eqNullSafe(True)
        changes = stage(
            entity.valid_records(pages)
            .where(~is_before_mark)
            .fillna({"deleted": False})
        )
        report = stage(
            self._report(
                listings.select(key, "old_mark"), pages, changes, stored_records
            )
        )

        # Break version ties in favour of the stored record.
        all_versions = stored_records.withColumn("_stored", F.lit(True)).unionByName(
            changes, allowMissingColumns=True
        )
        state_table.replace(
            entity.newest(
                all_versions, ["_stored", key, "page_index", "position"]
            ).select(stored_records.columns)
        )
        self._table(spark, "current").replace(
            state_table.read().where("NOT deleted").drop("deleted")
        )
        marks_table.replace(
            stored_marks.join(report, key, "anti").union(report.select(key, "new_mark"))
        )
        return report

    def _is_last(self, mark: Column) -> Column:
        """Return whether a page has a record older than ``mark`` or no next page; null if it is unreadable."""
        entity = self.entity.only()
        records = read_json("value", entity.path, ArrayType(entity.schema))
        older_records = F.filter(
            records,
            lambda record: entity.is_valid(record) & (record[entity.version] < mark),
        )
        return (
            F.array_size(older_records)
            + (json_token("value", self.has_next_path) != "true").cast("int")
            > 0
        )

    def _report(
        self,
        listings: DataFrame,
        pages: DataFrame,
        changes: DataFrame,
        stored_records: DataFrame,
    ) -> DataFrame:
        key = self.key
        record_key = self.entity.key
        version = self.entity.version
        grouped_pages = pages.withColumn(
            "is_last", self._is_last(F.col("old_mark"))
        ).groupBy(key)
        latest_changes = changes.groupBy(key, record_key).agg(
            F.max(version).alias("changed_at")
        )
        grouped_changes = skew_join(
            latest_changes,
            stored_records.select(record_key, version),
            record_key,
            "left",
        ).groupBy(key)
        change_stats = grouped_changes.agg(
            F.count("*").alias("n_changed"),
            F.count_if(
                F.isnull(version) | (F.col(version) < F.col("changed_at"))
            ).alias("n_newer"),
            F.max("changed_at").alias("changed_at"),
        )
        return (
            listings.join(
                grouped_pages.agg(
                    F.count("*").alias("pages"), F.bool_or("is_last").alias("finished")
                ),
                key,
                "left",
            )
            .join(change_stats, key, "left")
            .fillna({"pages": 0, "finished": False, "n_changed": 0, "n_newer": 0})
            .withColumn(
                "new_mark", F.expr("coalesce(if(finished, changed_at, NULL), old_mark)")
            )
            .drop("changed_at")
        )

    def _table(self, spark: SparkSession, name: str) -> Table:
        return Table(spark, f"{self.folder}/{name}")
