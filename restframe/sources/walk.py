"""Replay pagination chains over bounded groups of recorded responses.

The next response depends on the previous one and on how many times the request has been sent, so this
step is sequential. It reads only statuses and tokens, never bodies, and processes all groups in
parallel with a single shuffle. ``restframe.sources.blocks`` limits the size of each group.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from restframe.functions.arrow import rows_to_batches, values_of
from restframe.protocol.chain import Attempt, Chain, Position
from restframe.protocol.messages import Response
from restframe.protocol.settings import Paging, Policy
from restframe.session import prepare
from restframe.sources.api import ATTEMPT_SCHEMA, parse_settings

REQUEST_KEY_COLUMNS = ["sent_url", "entry"]
RESPONSE_COLUMNS = [
    *REQUEST_KEY_COLUMNS,
    *"attempt response_id broken token status connect_ms read_ms location".split(),
]
WALKER_COLUMNS = ["walker", "url", "endpoint", "cursor", "paging", "policy"]

_POSITION_SCHEMA = (
    StructType()
    .add("cursor", "string")
    .add("pages", "long")
    .add("attempts", "long")
    .add("clock_ms", "long")
    .add("failed_statuses", ArrayType(IntegerType()))
    .add("redirected_to", "string")
    .add("redirects", "long")
    .add("elapsed_ms", "long")
)
_PROGRESS_COLUMNS = ["block", "in_block", "position", "page_before", "sent"]
_TRACE_SCHEMA = StructType(
    [
        StructField("walker", BinaryType()),
        StructField("block", IntegerType()),
        StructField("response_id", LongType()),
        StructField("entry", StringType()),
        StructField("times", LongType()),
        StructField("position", _POSITION_SCHEMA),
        *ATTEMPT_SCHEMA,
    ]
)
_PAUSED = Attempt(*[None] * len(Attempt._fields))._replace(outcome="paused")
_NOT_RECORDED = (None, False, None)


def walk(
    responses: DataFrame, start_states: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Replay each chain against the responses in its group and return one row per request sent.

    Each row has the attempt log columns, the ``response_id``, and the number of ``times`` the request
    has been sent so far. Followed redirects also produce rows.

    ``start_states`` must have ``WALKER_COLUMNS``. It may also have a ``position`` to resume from, or
    the preceding page (``page_before``), and the requests already ``sent``. If ``in_block`` is set, a
    missing response may be in another block, so the chain stops with a ``paused`` row holding its position.
    """
    prepare(responses.sparkSession)
    response_rows = responses.select(
        *group_cols, "response_id", F.struct(*RESPONSE_COLUMNS).alias("answer")
    )
    # Serialize the state as JSON so it adds only one null per response row. Null arrays are slow to convert to Arrow.
    state_json = F.to_json(
        F.struct(
            *(
                name
                for name in start_states.columns
                if name in WALKER_COLUMNS + _PROGRESS_COLUMNS
            )
        )
    )
    start_rows = start_states.select(
        *group_cols, F.struct("walker", state_json).alias("start")
    )
    return (
        response_rows.unionByName(start_rows, allowMissingColumns=True)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, F.asc_nulls_last("response_id"))
        .select(F.struct(*group_cols).alias("group"), "answer", "start")
        .mapInArrow(
            lambda batches: rows_to_batches(_walk_partition(batches), _TRACE_SCHEMA),
            _TRACE_SCHEMA,
        )
    )


def _walk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Replay each group in a sorted partition. Responses must come first, in ascending ``response_id`` order."""
    current_group, response_lookup = None, {}
    for batch in batches:
        groups, responses, start_states = map(_structs_to_tuples, batch.columns)
        for group, is_start in zip(groups, values_of(batch["start"].is_valid())):
            if group != current_group:
                current_group, response_lookup = group, {}
            if is_start:
                yield from _walk_chain(response_lookup, *next(start_states))
            else:
                response = next(responses)
                response_lookup.setdefault(response[:3], response[3:])


def _structs_to_tuples(structs: pa.StructArray) -> Iterator[tuple]:
    return zip(*map(values_of, structs.drop_null().flatten()))


def _walk_chain(
    response_lookup: dict[tuple, tuple], walker_id: bytes, state_json: str
) -> Iterator[tuple]:
    state = json.loads(state_json)
    chain = _open_chain(state)
    position = chain.at
    block = state.get("block")
    in_block = state.get("in_block")
    send_counts = {
        (request["sent_url"], request.get("entry")): request["times"]
        for request in state.get("sent", ())
    }
    while not position.end:
        target, entry = chain.target, chain.entry
        send_count = send_counts[target, entry] = (
            send_counts.get((target, entry), 0) + 1
        )
        response = response_lookup.get((target, entry, send_count))
        if response is None and in_block:
            yield walker_id, block, None, entry, None, vars(
                position
            ), *_PAUSED._replace(final_url=target)
            return
        response_id, decode_failed, token, *response_fields = response or _NOT_RECORDED
        attempt = chain.receive(Response(*response_fields), decode_failed, token)
        yield (walker_id, block, response_id, entry, send_count, None) + attempt


def _open_chain(state: dict) -> Chain:
    paging = parse_settings(Paging, state.get("paging"))
    position = (
        Position(**state["position"])
        if "position" in state
        else Position(state.get("cursor"))
    )
    if "page_before" in state:
        next_cursor = paging.next_cursor(
            *map(state["page_before"].get, ("cursor", "token"))
        )
        position.cursor = position.cursor if next_cursor is None else next_cursor
    policy = parse_settings(Policy, state["policy"])
    return Chain(state.get("url"), state["endpoint"], paging, policy, position)
