"""Streaming readers for the ``rest`` source. All readers fetch their pages on executors."""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict, replace

import pyarrow as pa
import pyarrow.fs
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from restframe.protocol.chain import Position
from restframe.protocol.client import Exchange, Transport
from restframe.protocol.tokens import parse_integer, parse_path, read_token
from restframe.sources.options import ReadOptions, RequestFailed
from restframe.sources.readers import (
    PageReader,
    ScanPartition,
    fetch_numbered_page,
    split_evenly,
)
from restframe.sources.replay import BlockPartition, BlockReader
from restframe.storage import open_file_system, read_file


class PageRangeStreamReader(PageReader, DataSourceStreamReader):
    """Streams a page-numbered API that reports its total page count, reading new pages in parallel."""

    def __init__(self, options: ReadOptions, schema: StructType, url: str) -> None:
        super().__init__(options, schema)
        parse_path(options.total_pages_path)
        self._url = url
        self._announced: int | None = None

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        with closing(self.options.open_transport()) as transport:
            *_, first_page = fetch_numbered_page(
                self.options.scan_of(self._url), transport, 0
            )
        total_pages = parse_integer(
            read_token(first_page.value or "", self.options.total_pages_path)
        )
        if total_pages is None and (
            self._announced is None or self.options.on_error == "fail"
        ):
            raise RequestFailed("the first page gave no page count")
        self._announced = max(self._announced or 0, total_pages or 0)
        return {"pages": self._announced}

    def partitions(self, start: dict, end: dict) -> list[ScanPartition]:
        page_ranges = split_evenly(
            range(start["pages"], end["pages"]), self.options.num_partitions
        )
        return [ScanPartition([self._url], pages) for pages in page_ranges]


class ReplayStreamReader(BlockReader, DataSourceStreamReader):
    """Streams a replay at ``maxPagesPerTrigger`` pages per micro-batch. Offsets are page counts.

    Spark doesn't give a restarted source its last offset, so each reported offset is saved under ``progressPath``.
    """

    def __init__(self, options: ReadOptions, schema: StructType, url: str) -> None:
        super().__init__(options, schema, url)
        if not options.progress_path:
            raise ValueError("a replayed stream needs a shared folder as progressPath")
        self._offered: int | None = None

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        if self._offered is None:
            self._offered = _get_latest_metadata_number(self.options)
        if self._offered < self.size:
            self._offered = (
                min(self._offered + self.options.pages_per_trigger, self.size)
                if self._offered
                else 1
            )
            _write_offset_metadata(self.options, self._offered, {})
        return {"pages": self._offered}

    def partitions(self, start: dict, end: dict) -> list[BlockPartition]:
        return self.blocks(start["pages"], end["pages"])


class ChainStreamReader(PageReader, DataSourceStreamReader):
    """Streams any pagination chain, one segment (leg) of ``maxPagesPerTrigger`` pages per micro-batch.

    An offset stores its segment's start position. Only the task that reads a segment knows its end
    position, so it writes a metadata file under ``progressPath`` from which the next offset is built.
    With ``pollIntervalMs``, the last page is polled until it points to a next page, and is re-emitted
    only if its content has changed.
    """

    def __init__(self, options: ReadOptions, schema: StructType, url: str) -> None:
        super().__init__(options, schema)
        if not options.progress_path:
            raise ValueError(
                "a stream needs totalPagesPath, or a shared folder as progressPath"
            )
        self._scan = options.scan_of(url)
        self._legs_done: int | None = None

    def initialOffset(self) -> dict:
        return {"leg": 0}

    def latestOffset(self) -> dict:
        if self._legs_done is None:
            # The latest metadata file may be partially written, so count it only after it parses.
            self._legs_done = max(_get_latest_metadata_number(self.options) - 1, 0)
        while self._read_note(self._legs_done + 1):
            self._legs_done += 1
        if not self._legs_done:
            return _build_offset(1, self._scan.start())

        metadata = self._read_note(self._legs_done)
        position = Position(**metadata["position"])
        last_fingerprint = metadata["last_page"]
        if position.end:
            poll_ms = self.options.poll_interval_ms
            if (
                poll_ms is None
                or position.end == "budget"
                or time.time() < metadata["time"] + poll_ms / 1000
            ):
                return metadata["offset"]
            refetch_last_page = position.end in ("finished", "bad_cursor")
            position = replace(
                position,
                end=None,
                failed_statuses=[],
                pages=position.pages - refetch_last_page,
            )
        return _build_offset(self._legs_done + 1, position, last_fingerprint)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        segment_ids = range(start["leg"] + 1, end["leg"] + 1)
        return [
            InputPartition(
                end
                if segment_id == end["leg"]
                else self._read_note(segment_id)["offset"]
            )
            for segment_id in segment_ids
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with closing(self.options.open_transport()) as transport:
            yield from self.to_batches(self._read_leg(partition.value, transport))

    def _read_leg(self, offset: dict, transport: Transport) -> Iterator[Exchange]:
        position = Position(**offset["position"])
        last_fingerprint = offset["last_page"]
        # Limit the first segment to one page so that a new stream produces output or fails quickly.
        page_limit = position.pages + (
            1 if offset["leg"] == 1 else self.options.pages_per_trigger
        )
        for exchange in self._scan.run(transport, position):
            fingerprint = None if exchange.body is None else _fingerprint_page(exchange)
            if fingerprint is None or fingerprint != last_fingerprint:
                yield exchange
            last_fingerprint = fingerprint or last_fingerprint
            if position.pages >= page_limit:
                break
        metadata = {
            "offset": offset,
            "position": asdict(position),
            "last_page": last_fingerprint,
            "time": time.time(),
        }
        _write_offset_metadata(self.options, offset["leg"], metadata)

    def _read_note(self, segment_id: int) -> dict | None:
        try:
            return json.loads(
                read_file(f"{self.options.progress_path}/{segment_id}.json")
            )
        except (FileNotFoundError, json.JSONDecodeError):
            return None


def _write_offset_metadata(options: ReadOptions, number: int, metadata: dict) -> None:
    file_system, folder = open_file_system(options.progress_path)
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{number}.json") as file:
        file.write(json.dumps(metadata).encode())


def _get_latest_metadata_number(options: ReadOptions) -> int:
    file_system, folder = open_file_system(options.progress_path)
    files = file_system.get_file_info(
        pyarrow.fs.FileSelector(folder, allow_not_found=True)
    )
    return max(
        (
            int(file.base_name.removesuffix(".json"))
            for file in files
            if file.extension == "json"
        ),
        default=0,
    )


def _build_offset(
    segment_id: int, position: Position, last_fingerprint: str | None = None
) -> dict:
    return {
        "leg": segment_id,
        "position": asdict(position),
        "last_page": last_fingerprint,
    }


def _fingerprint_page(exchange: Exchange) -> str:
    return f"{exchange.attempt.page_index}:{hashlib.sha256(exchange.body).hexdigest()}"
