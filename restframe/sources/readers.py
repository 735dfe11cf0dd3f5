"""Schemas, partition planning and batch readers for the ``rest`` data source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql.types import BinaryType, StringType, StructType
from pyspark.sql.datasource import DataSourceReader, InputPartition

from restframe.functions.arrow import rows_to_batches, text_size
from restframe.protocol.chain import Position
from restframe.protocol.client import Exchange, Scan, Transport
from restframe.protocol.tokens import add_step
from restframe.sources.options import ReadOptions

METADATA_SCHEMA = (
    StructType()
    .add("page_index", "long")
    .add("cursor", "string")
    .add("request_url", "string")
    .add("status", "integer")
    .add("attempts", "integer")
    .add("value", "string")
    .add("error", "string")
)


def default_schema(options: ReadOptions) -> StructType:
    """Return the metadata schema if requested, else one ``value`` column (binary if decompression is off)."""
    if options.include_metadata:
        return METADATA_SCHEMA
    return StructType().add(
        "value", "string" if options.scan.policy.decompress else "binary"
    )


def page_parts(options: ReadOptions, schema: StructType) -> list[str]:
    """Return the page field that populates each column of ``schema``. Validates types but ignores names."""
    data_types = [field.dataType for field in schema]
    if options.include_metadata:
        if data_types != [field.dataType for field in METADATA_SCHEMA]:
            raise ValueError(
                f"with metadata the schema is {METADATA_SCHEMA.simpleString()}"
            )
        return METADATA_SCHEMA.names
    if data_types not in ([StringType()], [BinaryType()]):
        raise ValueError(
            "the schema must be one string or binary column; records() gives more"
        )
    return ["value" if data_types == [StringType()] else "body"]


def metadata_row(exchange: Exchange) -> tuple:
    """Convert an exchange to a row matching ``METADATA_SCHEMA``."""
    attempt = exchange.attempt
    request_fields = attempt.page_index, attempt.cursor, attempt.request_url
    return (
        *request_fields,
        attempt.status,
        attempt.tries,
        exchange.value,
        attempt.problem,
    )


@dataclass
class ScanPartition(InputPartition):
    """The base URLs that one task reads, optionally limited to a range of page indexes."""

    urls: Sequence[str]
    pages: range | None = None


def split_evenly(items: Sequence, max_chunks: int) -> list[Sequence]:
    """Split a sequence into at most ``max_chunks`` non-empty chunks of near-equal size, largest first."""
    chunk_size, remainder = divmod(len(items), max_chunks)
    bounds = [
        i * chunk_size + min(i, remainder)
        for i in range(min(max_chunks, len(items)) + 1)
    ]
    return [items[start:stop] for start, stop in zip(bounds, bounds[1:])]


class PageReader:
    """Reads a partition into Arrow batches using the default or a user-specified schema."""

    def __init__(self, options: ReadOptions, schema: StructType) -> None:
        self._parts = page_parts(options, schema)
        self.options = options
        self._schema = schema

    def read(self, partition: ScanPartition) -> Iterator[pa.RecordBatch]:
        with closing(self.options.open_transport()) as transport:
            yield from self.to_batches(self._exchanges(partition, transport))

    def to_batches(self, exchanges: Iterable[Exchange]) -> Iterator[pa.RecordBatch]:
        """Apply ``onError`` and convert the remaining exchanges to Arrow batches."""
        return rows_to_batches(
            map(self._row, self.options.reported(exchanges)), self._schema, text_size
        )

    def _row(self, exchange: Exchange) -> tuple:
        if self.options.include_metadata:
            return metadata_row(exchange)
        return tuple(getattr(exchange, field) for field in self._parts)

    def _exchanges(
        self, partition: ScanPartition, transport: Transport
    ) -> Iterator[Exchange]:
        for scan in map(self.options.scan_of, partition.urls):
            if partition.pages is None:
                yield from scan.run(transport)
            else:
                for page_index in partition.pages:
                    yield from fetch_numbered_page(scan, transport, page_index)


def fetch_numbered_page(
    scan: Scan, transport: Transport, page_index: int
) -> Iterator[Exchange]:
    """Fetch one page of an ``advance=increment`` scan by index, skipping the preceding pages."""
    cursor = add_step(scan.start().cursor, page_index * scan.paging.step)
    if cursor is None:
        raise OverflowError(f"the cursor of page {page_index} doesn't fit 64 bits")
    single_page_scan = replace(
        scan, policy=replace(scan.policy, max_pages=page_index + 1)
    )
    return single_page_scan.run(transport, Position(cursor, pages=page_index))


class BatchReader(PageReader, DataSourceReader):
    """Partitions a read by base URL, and also by page range when ``numPages`` is set."""

    def __init__(
        self, options: ReadOptions, schema: StructType, urls: Sequence[str]
    ) -> None:
        super().__init__(options, schema)
        self._urls = urls

    def partitions(self) -> list[ScanPartition]:
        options = self.options
        url_groups = split_evenly(self._urls, options.num_partitions)
        if not options.num_pages:
            return [ScanPartition(urls) for urls in url_groups]
        page_ranges = split_evenly(
            range(options.num_pages), options.num_partitions // len(url_groups)
        )
        return [
            ScanPartition(urls, pages) for urls in url_groups for pages in page_ranges
        ]
