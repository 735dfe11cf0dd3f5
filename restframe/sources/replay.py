"""Replay support that lets the ``rest`` data source read a recording instead of the network.

A data source runs inside tasks and cannot perform joins, so Spark first replays the scan against the
recording and writes its pages to Parquet, partitioned into blocks by page index. Each data source
task then reads one block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from restframe.sources.options import ReadOptions
from restframe.sources.readers import page_parts
from restframe.storage import open_file_system, read_file, scratch_path, write_file

_BLOCK_PAGES = 256
_MANIFEST = "_replay.json"


def write_replay(pages: DataFrame, options: ReadOptions, url: str) -> str:
    """Write a scan's pages in blocks by ``page_index`` and return the path to use as the ``replay`` option."""
    spark = pages.sparkSession
    path = scratch_path(spark, "replay")
    blocks = pages.withColumn("block", F.expr(f"page_index DIV {_BLOCK_PAGES}"))
    blocks.repartition("block").write.parquet(path, partitionBy="block")
    (num_pages,) = (
        spark.read.schema(blocks.schema)
        .parquet(path)
        .selectExpr("coalesce(max(page_index) + 1, 0)")
        .first()
    )
    manifest = {
        "scan": options.digest(url),
        "pages": num_pages,
        "block_pages": _BLOCK_PAGES,
    }
    write_file(spark, f"{path}/{_MANIFEST}", json.dumps(manifest).encode())
    return path


@dataclass
class BlockPartition(InputPartition):
    """A range of pages within a single block, read by one task."""

    pages: range


class BlockReader:
    """Reads blocks of a replay, which must have been written for the same URL and settings."""

    def __init__(self, options: ReadOptions, schema: StructType, url: str) -> None:
        manifest = json.loads(read_file(f"{options.replay}/{_MANIFEST}"))
        if manifest["scan"] != options.digest(url):
            raise ValueError("the replay was made for another URL or other settings")
        self.options = options
        self.size = manifest["pages"]
        self._block = manifest["block_pages"]
        self._parts = page_parts(options, schema)
        self._schema = to_arrow_schema(schema)

    def blocks(self, start: int, end: int) -> list[BlockPartition]:
        """Split the page range ``[start, end)`` into partitions at block boundaries."""
        offsets = range(start - start % self._block, end, self._block)
        partitions = [
            BlockPartition(range(max(offset, start), min(offset + self._block, end)))
            for offset in offsets
        ]
        return partitions or [BlockPartition(range(0))]

    def read(self, partition: BlockPartition) -> Iterator[pa.RecordBatch]:
        if pages := partition.pages:
            file_system, root = open_file_system(self.options.replay)
            selector = pyarrow.fs.FileSelector(
                f"{root}/block={pages.start // self._block}", allow_not_found=True
            )
            in_range = (ds.field("page_index") >= pages.start) & (
                ds.field("page_index") < pages.stop
            )
            for file in file_system.get_file_info(selector):
                if file.extension == "parquet":
                    dataset = ds.dataset(file.path, filesystem=file_system)
                    for batch in dataset.to_batches(
                        columns=self._parts, filter=in_range, use_threads=False
                    ):
                        yield pa.record_batch(batch.columns, schema=self._schema)


class ReplayReader(BlockReader, DataSourceReader):
    """Reads an entire replay with one partition per block."""

    def partitions(self) -> list[BlockPartition]:
        return self.blocks(0, self.size)
