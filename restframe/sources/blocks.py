"""Replay the responses of arbitrarily large listings in order, with at most one block per task.

Nearly all listings fit in a single task and are replayed without splitting. In a larger listing, each
request is linked to the next request according to its first successful response. Requests are ranked
along those links by pointer doubling, and responses are range-partitioned into blocks by rank. A chain
replays the block that contains its next response and pauses at the block boundary.

Processing one block at a time would be sequential, so a chain that turns out to be long also replays
later blocks speculatively, in parallel. Each is replayed as a *segment* assumed to start after the last
page of the previous block. A segment is accepted only if the previous one paused in exactly the assumed
state; otherwise it is replayed from the actual state. The result therefore never depends on the ranks,
and a chain spanning n blocks usually takes about log(n) passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restframe.functions.arrow import map_values
from restframe.functions.http import request_url
from restframe.operators.links import follow_links
from restframe.operators.skew import greatest_per_key, skew_join
from restframe.protocol.settings import Paging
from restframe.sources.api import ATTEMPT_SCHEMA, parse_settings
from restframe.sources.walk import (
    RESPONSE_COLUMNS,
    REQUEST_KEY_COLUMNS,
    WALKER_COLUMNS,
    walk,
)
from restframe.storage import StagedResults, checkpoint, stage

# Bounds both the work per task, as a multiple of the block size, and a chain's speculative
# lookahead, as a multiple of its attempts so far.
_SPECULATION_FACTOR = 16
_BLOCK_KEY = ["listing", "block"]
_SEGMENT_KEY = ["walker", "block"]
_CHAIN_COLUMNS = ["listing", "cursor_in", *WALKER_COLUMNS]
_CURSOR_SENT = "if(cursor_in = 'endpoint', substr(sent_url, length(url) + 2), entry)"
# Maps each position counter to the corresponding attempt log column.
_COUNTERS = {"attempts": "attempt_no", "pages": "page_index", "clock_ms": "start_ms"}


def build_attempt_log(
    responses: DataFrame, chains: DataFrame, sent: DataFrame | None, block_size: int
) -> DataFrame:
    """Return the attempt log of each ``walker`` in ``chains``, with the ``response_id`` of each attempt.

    ``sent`` records how many ``times`` a walker sent each request in previous runs.
    """
    workload = F.expr(
        f"count(*) * greatest(max(n_chains) / {_SPECULATION_FACTOR}, 1) AS work"
    )
    large_listings = (
        responses.groupBy("listing").agg(workload).where(f"work > {block_size}")
    )
    if large_listings.isEmpty():
        return _extract_attempts(_walk_unsplit(responses, chains, sent))

    large_listings = checkpoint(large_listings)
    small_responses, small_chains, large_responses, large_chains = (
        skew_join(df, large_listings, "listing", how)
        for how in ("anti", "semi")
        for df in (responses, chains)
    )
    small_trace = _walk_unsplit(small_responses, small_chains, sent)
    large_trace = _walk_in_blocks(large_responses, large_chains, sent, block_size)
    # Repartition across all cores before a long trace fans out to many identical chains.
    large_trace = large_trace.repartition(
        responses.sparkSession.sparkContext.defaultParallelism
    )
    return _extract_attempts(small_trace).unionByName(_extract_attempts(large_trace))


def _extract_attempts(trace: DataFrame) -> DataFrame:
    return trace.where("outcome NOT IN ('redirect', 'paused')").selectExpr(
        "walker",
        "if(outcome = 'unanswered', NULL, response_id) AS response_id",
        *ATTEMPT_SCHEMA.names,
    )


def _walk_unsplit(
    responses: DataFrame, chains: DataFrame, sent: DataFrame | None
) -> DataFrame:
    walkers = chains.select(*_CHAIN_COLUMNS).distinct()
    starts = (
        walkers
        if sent is None
        else _with_send_counts(walkers, responses, sent, ["listing"])
    )
    return walk(responses, starts, ["listing"])


def _walk_in_blocks(
    responses: DataFrame, chains: DataFrame, sent: DataFrame | None, block_size: int
) -> DataFrame:
    spark = responses.sparkSession
    walkers = checkpoint(chains.select(*_CHAIN_COLUMNS).distinct())
    next_requests = walkers.withColumns(_request_with("cursor"))
    responses, last_pages, n_blocks = _split_into_blocks(
        responses, next_requests, block_size
    )
    # With fewer blocks than cores, salt each block's chains across several replicas of the block.
    n_replicas = max(1, spark.sparkContext.defaultParallelism // n_blocks)
    salt = F.expr(
        f"if(in_block, pmod(xxhash64(walker), {n_replicas}), xxhash64(walker))"
    )

    if sent is None:
        sent = next_requests.selectExpr(
            "walker", *REQUEST_KEY_COLUMNS, "0L AS times"
        ).limit(0)

    trace = StagedResults(spark)
    while True:
        pending = checkpoint(_find_blocks(next_requests, responses, sent))
        known_starts = _with_send_counts(pending, responses, sent, _BLOCK_KEY)
        speculative = _speculate_block_starts(pending, last_pages, block_size)
        starts = checkpoint(
            known_starts.unionByName(speculative, True).withColumn("copy", salt)
        )
        block_responses = skew_join(
            responses, starts.select(*_BLOCK_KEY, "copy").distinct(), _BLOCK_KEY
        )
        segments = walk(block_responses, starts, [*_BLOCK_KEY, "copy"])
        pass_trace = trace.add(
            segments
            if speculative.isEmpty()
            else _merge_segments(stage(segments), pending, sent)
        )

        pass_trace = pass_trace.withColumnRenamed("final_url", "sent_url")
        paused = pass_trace.where("outcome = 'paused'").select(
            "walker", "position", *REQUEST_KEY_COLUMNS
        )
        if paused.isEmpty():
            return trace.read()
        send_counts = (
            pass_trace.where("outcome != 'paused'")
            .select(sent.columns)
            .unionByName(sent)
        )
        paused_counts = skew_join(send_counts, paused, "walker", "semi").groupBy(
            "walker", *REQUEST_KEY_COLUMNS
        )
        sent = checkpoint(paused_counts.agg(F.max("times").alias("times")))
        next_requests = paused.join(walkers, "walker")


def _request_with(cursor: str) -> dict[str, Column]:
    """Return the ``REQUEST_KEY_COLUMNS`` expressions for a request whose cursor is in the named column."""
    endpoint = F.expr(f"if(cursor_in <=> 'endpoint', {cursor}, endpoint)")
    return {
        "sent_url": request_url("url", endpoint),
        "entry": F.expr(f"if(cursor_in != 'endpoint', {cursor}, NULL)"),
    }


def _node(sent_url: Column | str = "sent_url", entry: Column | str = "entry") -> Column:
    return F.xxhash64("listing", sent_url, entry, F.isnull(entry))


def _next_cursor(paging: str, sent: str | None, token: str | None) -> str | None:
    return parse_settings(Paging, paging).next_cursor(sent, token)


def _rank_requests(responses: DataFrame, start_requests: DataFrame) -> DataFrame:
    """Return each request's ``node``, the ``start`` of a pagination path containing it, and its ``hop``."""
    rules = greatest_per_key(
        start_requests.select(*_CHAIN_COLUMNS), ["listing"], ["paging"]
    )
    pages_and_redirects = responses.where(
        "status BETWEEN 200 AND 299 OR location IS NOT NULL"
    )
    first_responses = greatest_per_key(
        pages_and_redirects,
        ["listing", *REQUEST_KEY_COLUMNS],
        [F.isnull("location"), -F.col("attempt")],
    )
    with_next_cursor = skew_join(first_responses, rules, "listing").withColumn(
        "following",
        map_values(_next_cursor, "string", "paging", F.expr(_CURSOR_SENT), "token"),
    )
    next_node = F.when(
        F.isnull("location"), _node(**_request_with("following"))
    ).otherwise(_node("location"))
    edges = checkpoint(
        with_next_cursor.select(_node().alias("node"), next_node.alias("next"))
    )
    root_nodes = edges.join(edges.selectExpr("next AS node"), "node", "anti").select(
        "node"
    )
    return follow_links(
        root_nodes.union(start_requests.select(_node())), edges, each_node_once=True
    )


def _split_into_blocks(
    responses: DataFrame, start_requests: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Partition responses at page boundaries; return the blocks, their last pages and the block count."""
    attempt_key = ["listing", *REQUEST_KEY_COLUMNS, "attempt"]
    deduped = checkpoint(
        greatest_per_key(
            responses.select("listing", *RESPONSE_COLUMNS),
            attempt_key,
            [F.bitwise_not("response_id")],
        )
    )
    # Merged paths take the smaller start, so a chain visits the starts in descending order.
    rank = F.struct(F.bitwise_not("start"), "hop", "node", "attempt").alias("rank")
    ranked = skew_join(
        deduped.withColumn("node", _node()),
        _rank_requests(deduped, start_requests),
        "node",
        "left",
    )
    # Start at half the block size, since moving a block's trailing rows can double the next block.
    n_blocks = math.ceil(2 * deduped.count() / block_size)
    partitioned = ranked.select(*deduped.columns, rank).repartitionByRange(
        n_blocks, "listing", "rank"
    )
    initial_blocks = checkpoint(partitioned.withColumn("block", F.spark_partition_id()))

    sort_key = F.struct("rank", *REQUEST_KEY_COLUMNS, "attempt", "token")
    pages = initial_blocks.where("status BETWEEN 200 AND 299")
    last_pages = checkpoint(
        pages.groupBy(*_BLOCK_KEY).agg(F.max(sort_key).alias("last_page"))
    )
    block_id = F.col("block") + (sort_key > F.col("last_page")).eqNullSafe(True).cast(
        "int"
    )
    blocks = skew_join(initial_blocks, last_pages, _BLOCK_KEY, "left").withColumn(
        "block", block_id
    )
    return stage(blocks.drop("last_page")), last_pages, n_blocks


def _find_blocks(
    next_requests: DataFrame, responses: DataFrame, sent: DataFrame
) -> DataFrame:
    """Look up the block containing each chain's next response. A null block means there is no response."""
    join_keys = ["listing", *REQUEST_KEY_COLUMNS, "attempt"]
    attempt = F.expr("int(coalesce(times, 0) + 1)")
    with_attempt = skew_join(
        next_requests, sent, ["walker", *REQUEST_KEY_COLUMNS], "left"
    ).withColumn("attempt", attempt)
    with_block = skew_join(
        with_attempt, responses.select(*join_keys, "block"), join_keys, "left"
    )
    return with_block.withColumn("in_block", F.isnotnull("block")).drop(
        *REQUEST_KEY_COLUMNS, "attempt", "times"
    )


def _with_send_counts(
    starts: DataFrame, responses: DataFrame, sent: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Add each chain's send counts, limited to the requests in its group to bound the array size."""
    keyed_counts = skew_join(sent, starts.select("walker", *group_keys), "walker")
    group_counts = skew_join(
        keyed_counts,
        responses.select(*group_keys, *REQUEST_KEY_COLUMNS),
        [*group_keys, *REQUEST_KEY_COLUMNS],
        "semi",
    )
    counts_array = F.collect_list(F.struct(*REQUEST_KEY_COLUMNS, "times")).alias("sent")
    return starts.join(
        group_counts.groupBy("walker").agg(counts_array), "walker", "left"
    )


def _speculate_block_starts(
    pending: DataFrame, last_pages: DataFrame, block_size: int
) -> DataFrame:
    """Return speculative starts in later blocks for long chains, each after the previous block's last page."""
    attempts_sql = "position.attempts" if "position" in pending.columns else "0"
    lookahead_sql = f"int({attempts_sql} * {_SPECULATION_FACTOR} DIV {block_size})"
    preceding_blocks = pending.where(
        f"in_block AND paging IS NOT NULL AND {lookahead_sql} > 0"
    ).select(
        *_CHAIN_COLUMNS,
        "in_block",
        F.expr(f"explode(sequence(block, block + {lookahead_sql} - 1)) AS block"),
    )
    return (
        skew_join(preceding_blocks, last_pages, _BLOCK_KEY)
        .select("*", "last_page.*")
        .selectExpr(
            *_CHAIN_COLUMNS,
            "in_block",
            "block + 1 AS block",
            f"struct({_CURSOR_SENT} AS cursor, token) AS page_before",
            "array(struct(sent_url, entry, bigint(attempt) AS times)) AS sent",
        )
    )


def _merge_segments(
    segments: DataFrame, pending: DataFrame, sent: DataFrame
) -> DataFrame:
    """Keep each chain's segments before its first misprediction and make their counters cumulative."""
    chain_window = Window.partitionBy("walker").orderBy("block")
    preceding_window = chain_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"{name}_before": F.coalesce(
            F.sum(f"position.{name}").over(preceding_window), F.lit(0)
        )
        for name in _COUNTERS
    }
    limits = F.from_json("policy", "max_requests long, max_pages long").alias("limits")
    is_valid_speculation = F.expr("""(previous.cursor <=> first_cursor
            AND size(previous.failed_statuses) = 0
            AND previous.redirects = 0
            AND counted_right
            AND (attempts_before + n_attempts >= limits.max_requests) IS NOT TRUE
            AND (pages_before + n_pages >= limits.max_pages) IS NOT TRUE) IS TRUE""")
    accepted = (
        _summarize_segments(segments, sent)
        .join(
            pending.select("walker", F.col("block").alias("known_block"), limits),
            "walker",
        )
        .withColumns({**offsets, "previous": F.lag("position").over(chain_window)})
        .withColumn(
            "sound",
            F.bool_and(F.expr("block <=> known_block") | is_valid_speculation).over(
                chain_window
            ),
        )
        .where("sound")
        .select(
            *_SEGMENT_KEY,
            *offsets,
            F.isnull(F.lead("walker").over(chain_window)).alias("is_last"),
        )
    )

    adjusted_columns = {"position": F.col("position")}
    for name, column in _COUNTERS.items():
        adjusted_columns[column] = F.expr(f"{column} + {name}_before")
        counter = F.expr(f"position.{name} + {name}_before")
        adjusted_columns["position"] = adjusted_columns["position"].withField(
            name, counter
        )
    merged = skew_join(segments, accepted, _SEGMENT_KEY).where(
        "outcome != 'paused' OR is_last"
    )
    return merged.withColumns(adjusted_columns).select(segments.columns)


def _summarize_segments(segments: DataFrame, sent: DataFrame) -> DataFrame:
    """Return each segment's first cursor, totals, pause position and whether its send counts are contiguous."""
    send_counts = (
        segments.where("outcome != 'paused'")
        .groupBy(*_SEGMENT_KEY, F.col("final_url").alias("sent_url"), "entry")
        .agg(F.min("times").alias("first_time"), F.max("times").alias("times"))
        .unionByName(sent.withColumn("block", F.lit(-1)), allowMissingColumns=True)
    )
    previous_count = F.lag("times", default=0).over(
        Window.partitionBy("walker", *REQUEST_KEY_COLUMNS).orderBy("block")
    )
    count_checks = (
        send_counts.withColumn("right", F.col("first_time") == previous_count + 1)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.bool_and("right").alias("counted_right"))
    )
    summaries = segments.groupBy(*_SEGMENT_KEY).agg(
        F.min_by("cursor", "attempt_no").alias("first_cursor"),
        F.max("attempt_no").alias("n_attempts"),
        F.expr("count_if(outcome = 'page') AS n_pages"),
        F.first("position", ignorenulls=True).alias("position"),
    )
    return skew_join(summaries, count_checks, _SEGMENT_KEY, "left")
