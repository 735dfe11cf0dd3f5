"""Send a DataFrame of requests to live APIs from the executors.

Requests have at-least-once semantics, because Spark may rerun a task and re-evaluates the plan for
every action. Write or stage a result before reusing it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from restframe.functions.arrow import rows_to_batches, batches_to_rows, text_size
from restframe.functions.http import REQUEST_PARTS
from restframe.operators.requests import get_request_cursor, with_cursor
from restframe.protocol.chain import Position
from restframe.protocol.client import HttpTransport, Scan, Transport, TransportFactory
from restframe.protocol.messages import Request
from restframe.protocol.settings import Connection, Paging, Policy
from restframe.session import prepare
from restframe.sources.api import (
    ATTEMPT_SCHEMA,
    CONTENT_SCHEMA,
    AnyPaging,
    Api,
    ExpressionPaging,
    Keep,
    paging_input_column,
    parse_settings,
    check_column_collisions,
    pack_input_rows,
    settings_column,
)
from restframe.storage import StagedResults

_CHAIN_COLUMNS = (*REQUEST_PARTS, "paging", "policy", "connection", "position")


@dataclass(frozen=True)
class LiveApi(Api):
    """An API called over HTTP from ``partitions`` tasks, by default one per cluster core.

    Each task runs ``concurrency`` chains at a time, so a core isn't idle while a request is in flight.
    With a single policy for all rows, those two settings and the policy's ``pause_ms`` bound the
    request rate. With a policy column and plain paging, each chain is throttled independently: pauses
    apply between that chain's requests and don't delay other chains, even on the same host.

    ``max_tries`` and ``timeout_ms`` apply wherever a policy sets no limit, preventing unbounded retries
    and waits. ``connection`` provides defaults for any connection settings a row leaves unset.
    """

    connection: Connection = Connection()
    partitions: int | None = None
    concurrency: int = 1
    transport: TransportFactory = HttpTransport
    max_tries: int | None = 4
    timeout_ms: int = 60_000

    def follow(
        self,
        requests: DataFrame,
        paging: AnyPaging = None,
        policy: Policy | Column = Policy(),
        *,
        connection: Connection | Column | None = None,
        keep: Keep | Sequence[str] = ("value",),
    ) -> DataFrame:
        """Distribute the chains evenly across tasks, which stream pages as they arrive."""
        keep = Keep.of(keep)
        check_column_collisions(requests, [*ATTEMPT_SCHEMA.names, *keep.columns])
        is_expression_paging = isinstance(paging, ExpressionPaging)
        chains = pack_input_rows(
            requests,
            paging=settings_column(None if is_expression_paging else paging),
            policy=settings_column(policy),
            connection=settings_column(
                self.connection if connection is None else connection
            ),
            given=paging_input_column(paging),
            position=F.lit(None).cast("string"),
        )
        if is_expression_paging:
            attempt_log = self._follow_page_by_page(
                chains, paging, {*keep.reading, "value"}
            )
        else:
            attempt_log = self._send(
                chains, set(keep.reading), paced_alone=isinstance(policy, Column)
            )
        return attempt_log.select("_row.*", *ATTEMPT_SCHEMA.names, *keep.aliased())

    def _send(
        self, chains: DataFrame, content_fields: set[str], paced_alone: bool = False
    ) -> DataFrame:
        spark = prepare(chains.sparkSession)
        added_schema = StructType(
            [*ATTEMPT_SCHEMA, *(f for f in CONTENT_SCHEMA if f.name in content_fields)]
        )
        repartitioned = chains.repartition(
            self.partitions or spark.sparkContext.defaultParallelism
        )
        send = partial(_send_partition, self, added_schema, paced_alone)
        return repartitioned.mapInArrow(
            send, StructType([*chains.schema, *added_schema])
        )

    def _follow_page_by_page(
        self, chains: DataFrame, paging: ExpressionPaging, content_fields: set[str]
    ) -> DataFrame:
        """Fetch one page per active chain and evaluate the paging rule in Spark, until all chains end."""
        cursor_location = paging.cursor_in, paging.cursor_name
        limits = F.from_json("policy", "max_requests long, max_pages long")
        page_count = F.col("page_index") + 1
        limit_reached = (F.col("attempt_no") == limits.max_requests) | (
            page_count == limits.max_pages
        )
        has_next = F.col("token").isNotNull()
        paging_updates = {
            "next_cursor": F.coalesce("token", "next_cursor"),
            "end": F.when(has_next, F.when(limit_reached, "budget")).otherwise(
                F.col("end")
            ),
        }
        position = F.struct(
            F.col("token").alias("cursor"),
            page_count.alias("pages"),
            F.col("attempt_no").alias("attempts"),
            (F.col("start_ms") + F.col("pause_ms")).alias("clock_ms"),
        )

        attempt_log = StagedResults(chains.sparkSession)
        active = chains.withColumn(
            "position",
            F.to_json(F.struct(get_request_cursor(*cursor_location).alias("cursor"))),
        )
        while True:
            token = F.when(F.col("outcome") == "page", paging.token())
            attempts = attempt_log.add(
                self._send(active, content_fields)
                .withColumn("token", token)
                .withColumns(paging_updates)
            )
            active = attempts.where(has_next & F.col("end").isNull())
            if active.isEmpty():
                return attempt_log.read()
            next_requests = with_cursor(active, F.col("token"), *cursor_location)
            active = next_requests.withColumn("position", F.to_json(position)).select(
                *chains.columns
            )


def _send_partition(
    api: LiveApi,
    added: StructType,
    paced_alone: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = StructType([StructField("source", LongType()), *added])
    content_fields = added.names[len(ATTEMPT_SCHEMA) :]
    with ExitStack() as stack:
        transports = [
            stack.enter_context(closing(api.transport()))
            for _ in range(api.concurrency)
        ]
        for batch in batches:
            chains = iter(
                list(enumerate(batches_to_rows([batch.select(_CHAIN_COLUMNS)])))
            )
            streams = [
                _attempts(api, chains, transport, content_fields, paced_alone)
                for transport in transports
            ]
            for attempt_batch in rows_to_batches(
                _interleave(streams), schema, text_size
            ):
                columns = [
                    *batch.take(attempt_batch["source"]).columns,
                    *attempt_batch.columns[1:],
                ]
                yield pa.record_batch(
                    columns, names=[*batch.schema.names, *added.names]
                )


def _interleave(streams: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Consume the streams concurrently in a thread pool, prefetching at most one row from each."""
    with ThreadPoolExecutor(len(streams)) as pool:
        pending = {pool.submit(next, stream, None): stream for stream in streams}
        while pending:
            for future in wait(pending, return_when=FIRST_COMPLETED).done:
                stream = pending.pop(future)
                if (row := future.result()) is not None:
                    pending[pool.submit(next, stream, None)] = stream
                    yield row


def _attempts(
    api: LiveApi,
    chains: Iterator[tuple],
    transport: Transport,
    content_fields: list[str],
    paced_alone: bool,
) -> Iterator[tuple]:
    """Run chains from an iterator shared across threads, yielding one row per attempt."""
    for row_index, row in chains:
        url, endpoint, method, *maps, paging, policy, connection, position = row
        scan = Scan(
            Request(url, endpoint, method, *map(dict, maps)),
            parse_settings(Paging, paging),
            _apply_default_limits(parse_settings(Policy, policy), api),
            parse_settings(Connection, connection).filled_from(api.connection),
        )
        for exchange in scan.run(
            transport,
            position and Position(**json.loads(position)),
            paced_alone=paced_alone,
        ):
            yield row_index, *exchange.attempt, *(
                getattr(exchange, name) for name in content_fields
            )


def _apply_default_limits(policy: Policy, api: LiveApi) -> Policy:
    return replace(
        policy,
        max_tries=policy.max_tries or api.max_tries,
        connect_timeout_ms=policy.connect_timeout_ms or api.timeout_ms,
        read_timeout_ms=policy.read_timeout_ms or api.timeout_ms,
    )
