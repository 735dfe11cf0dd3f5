"""Replay requests by joining against a table of recorded HTTP traffic.

A recording has one row per exchange: ``response_id``, ``method``, ``url`` (without params), the
four request maps, ``attempt``, ``sent_at``, ``connect_ms``, ``read_ms``, ``status``,
``response_headers`` and ``body``. The nth time a pagination chain sends a request, it receives the
matching row with ``attempt`` n, with ties broken by the lowest ``response_id``. Recorded latencies
and delays advance a simulated clock instead of sleeping.

Single requests are resolved by aggregation (``find_final_attempts``). For chains, one join finds all
candidate responses (``listings``), which are then sequenced by status and token (``blocks`` and
``walk``). Bodies are joined last, and intermediate checkpoints contain neither bodies nor credentials.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.http import (
    body_bytes,
    body_text,
    extract_body_token,
    is_success,
    build_request_parts,
    request_url,
    response_header,
)
from restframe.operators.skew import prefilter_by_keys, skew_join
from restframe.protocol.messages import MAP_FIELDS, REDIRECT_STATUSES
from restframe.protocol.settings import Connection, Paging, Policy
from restframe.sources.api import (
    ATTEMPT_SCHEMA,
    FETCH_COLUMNS,
    AnyPaging,
    Api,
    ExpressionPaging,
    Keep,
    PagingChoice,
    paging_input_column,
    check_column_collisions,
    pack_input_rows,
)
from restframe.sources.blocks import build_attempt_log
from restframe.sources.credentials import CredentialVault
from restframe.sources.keys import entry_text, request_key
from restframe.sources.listings import Listings, describe_chains
from restframe.sources.settle import LOOKUP_KEY, find_final_attempts
from restframe.storage import BucketedTable, checkpoint

_EXCHANGE_COLUMNS = [
    "sent_url",
    "attempt",
    "response_id",
    "status",
    "connect_ms",
    "read_ms",
    "location",
]
_LOCATION = f"if(status IN {REDIRECT_STATUSES}, try_element_at(response_headers, 'location'), NULL)"


@dataclass(frozen=True, eq=False)
class RecordedApi(Api):
    """An API backed by the recorded exchanges in ``responses``.

    Each task holds at most roughly ``block_size`` responses of a listing at a time.
    """

    responses: DataFrame
    block_size: int = 500_000
    sent: DataFrame | None = None
    sent_key: str | None = None

    def after(self, sent: DataFrame, key: str) -> RecordedApi:
        """Return a copy that skips the recorded attempts each chain consumed in an earlier run."""
        return replace(self, sent=sent, sent_key=key)

    def fetch(
        self,
        requests: DataFrame,
        policy: Policy = Policy(),
        *,
        keep: Keep | Sequence[str] = ("value",),
    ) -> DataFrame:
        """Find the final attempt for each request, then join its response body."""
        if policy.max_redirects:
            return super().fetch(requests, policy, keep=keep)
        keep = Keep.of(keep)
        vault = CredentialVault(requests)
        keyed = checkpoint(self._keyed(requests, keep, vault.sealed_row()))
        candidates = prefilter_by_keys(
            self.responses, ["url"], keyed.select("request_url")
        )
        lookups = None if self.sent is None else keyed.select(*LOOKUP_KEY).distinct()
        resolved = skew_join(
            vault.unseal(keyed),
            find_final_attempts(candidates, policy, lookups),
            LOOKUP_KEY,
            "left",
        )
        return _fetched(
            _with_bodies(resolved, candidates), policy, keep, *vault.columns()
        )

    def fetcher(
        self, policy: Policy = Policy(), *, keep: Keep | Sequence[str] = ("value",)
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a fetch function backed by precomputed, bucketed results, so a call shuffles only its input."""
        if policy.max_redirects or self.sent is not None:
            return super().fetcher(policy, keep=keep)
        keep = Keep.of(keep)
        final_responses = _with_bodies(
            find_final_attempts(self.responses, policy), self.responses
        )
        with BucketedTable(self.responses.sparkSession, "request") as table:
            results = table.add(_fetched(final_responses, policy, keep, "request"))
        unmatched_defaults = {"attempts": 1, "outcome": "unanswered"}

        def fetch(requests: DataFrame) -> DataFrame:
            joined = self._keyed(requests, keep, F.struct("*")).join(
                results, "request", "left"
            )
            return joined.fillna(unmatched_defaults).select(
                "_row.*", *FETCH_COLUMNS, *keep.columns
            )

        return fetch

    def page_numbers(
        self,
        requests: DataFrame,
        cursor_name: str,
        last_page_col: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read page numbers from the recording, so work scales with its size and not the reported page count."""
        page_expr = "try_element_at(params, _name)"

        def with_pattern_key(df: DataFrame, url: Column) -> DataFrame:
            pattern_expr = request_key(
                "_url", without_entry=entry_text("'params'", "_name", page_expr)
            )
            key_inputs = df.withColumns({"_url": url, "_name": F.lit(cursor_name)})
            return key_inputs.withColumn("pattern", F.expr(pattern_expr))

        listings = with_pattern_key(
            pack_input_rows(requests), request_url("url", "endpoint")
        ).select("_row", "pattern")
        recorded = with_pattern_key(
            self.responses.where(F.map_contains_key("params", cursor_name)),
            F.col("url"),
        )
        numbers = recorded.selectExpr(
            "pattern", f"try_cast({page_expr} AS BIGINT) AS page_no"
        ).distinct()
        pages = skew_join(listings, numbers, "pattern").where(
            F.col("page_no").between(2, F.col("_row")[last_page_col])
        )
        num_partitions = (
            num_partitions or requests.sparkSession.sparkContext.defaultParallelism
        )
        return pages.select("_row.*", "page_no").repartition(num_partitions)

    def follow(
        self,
        requests: DataFrame,
        paging: AnyPaging = None,
        policy: Policy | Column = Policy(),
        *,
        connection: Connection | Column | None = None,
        keep: Keep | Sequence[str] = ("value",),
    ) -> DataFrame:
        """Replay all chains in parallel. Identical chains are replayed once, and ``connection`` is ignored."""
        keep = Keep.of(keep)
        check_column_collisions(requests, [*ATTEMPT_SCHEMA.names, *keep.columns])
        may_redirect = isinstance(policy, Column) or policy.max_redirects > 0
        rule = (
            paging.following_token() if isinstance(paging, ExpressionPaging) else paging
        )
        if rule is not paging and may_redirect and rule.cursor_in == "endpoint":
            raise ValueError(
                "expressions that page by endpoint can't be replayed with redirects"
            )

        vault = CredentialVault(requests)
        history_key = F.col(self.sent_key) if self.sent_key else F.lit(0)
        extra_cols = {
            "_row": vault.sealed_row(),
            "given": paging_input_column(paging),
            "history": history_key,
        }
        chains = checkpoint(describe_chains(requests, rule, policy, **extra_cols))
        listings = Listings(chains, rule)
        candidates = listings.nearby(self.responses)
        parsed_responses = checkpoint(
            _parse_responses(candidates, listings, paging, policy)
        )
        attempts = build_attempt_log(
            parsed_responses, chains, self._sent_by(chains), self.block_size
        )
        attempt_log = skew_join(
            attempts,
            vault.unseal(chains.select("walker", "_row", "decompress")),
            "walker",
        )
        if keep.columns:
            attempt_log = _with_content(
                _with_bodies(attempt_log, candidates), F.col("decompress"), keep.reading
            )
        return attempt_log.select(
            *vault.columns(), *ATTEMPT_SCHEMA.names, *keep.aliased()
        )

    def _keyed(self, requests: DataFrame, keep: Keep, row: Column) -> DataFrame:
        """Add the join key to each ``row``: its ``request`` hash and the number of attempts to ``skip``."""
        check_column_collisions(requests, [*FETCH_COLUMNS, *keep.columns])
        packed = pack_input_rows(requests, _row=row).withColumn(
            "request_url", request_url("url", "endpoint")
        )
        skip_expr = "0"
        if self.sent is not None:
            join_keys = [self.sent_key, "request_url"]
            attempt_counts = self.sent.groupBy(*join_keys).agg(
                F.expr("int(sum(tries)) AS tries")
            )
            packed = packed.withColumn(self.sent_key, F.col("_row")[self.sent_key])
            packed = skew_join(packed, attempt_counts, join_keys, "left")
            skip_expr = "coalesce(tries, 0)"
        key_expr = request_key("request_url")
        return packed.selectExpr(
            "_row", "request_url", f"{key_expr} AS request", f"{skip_expr} AS skip"
        )

    def _sent_by(self, chains: DataFrame) -> DataFrame | None:
        if self.sent is None:
            return None
        key = self.sent_key
        walkers = chains.select(
            F.col("_row")[key].alias(key), "walker", "cursor_in"
        ).distinct()
        request_exprs = (
            "request_url AS sent_url",
            "if(cursor_in != 'endpoint', cursor, NULL) AS entry",
        )
        by_request = skew_join(self.sent, walkers, key).groupBy(
            "walker", *map(F.expr, request_exprs)
        )
        return by_request.agg(F.sum("tries").alias("times"))


def _with_bodies(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    bodies = responses.select("response_id", "response_headers", "body")
    return attempts.join(bodies, "response_id", "left")


def _with_content(
    responses: DataFrame, decompress: Column, requested_fields: Sequence[str]
) -> DataFrame:
    """Decode each page's recorded ``body`` into the requested fields, flagging failures as ``broken``."""
    is_page = is_success()
    encoding = F.when(decompress, response_header("content-encoding"))
    raw_body = F.when(is_page, F.col("body"))
    decoders = {"value": body_text, "body": body_bytes}
    fields = [name for name in decoders if name in requested_fields] or ["body"]
    content_cols = {
        name: F.when(is_page, decoders[name](raw_body, encoding)) for name in fields
    }
    decode_failed = F.when(is_page, F.isnull(fields[0])).otherwise(False)
    return responses.withColumns(content_cols).withColumn("broken", decode_failed)


def _fetched(
    final_responses: DataFrame, policy: Policy, keep: Keep, *extra_cols: Column | str
) -> DataFrame:
    """Project each request's final response to the output columns of ``Api.fetch``."""
    outcome = (
        F.when(F.expr("status IS NULL OR broken"), "unanswered")
        .when(is_success(), "page")
        .otherwise("failed")
    )
    return _with_content(
        final_responses, F.lit(policy.decompress), keep.reading
    ).select(
        *extra_cols,
        F.expr("coalesce(attempts, 1) AS attempts"),
        outcome.alias("outcome"),
        F.expr("if(broken, NULL, status) AS status"),
        "failed_status",
        *keep.aliased(),
    )


def _parse_responses(
    responses: DataFrame, listings: Listings, paging: AnyPaging, policy: Policy | Column
) -> DataFrame:
    """Extract the fields needed to sequence each listing's exchanges: status, ``token`` and ``broken``."""
    exchanges = responses.withColumnRenamed("url", "sent_url").withColumn(
        "location", F.expr(_LOCATION)
    )
    if (
        isinstance(paging, Paging | PagingChoice | None)
        and isinstance(policy, Policy)
        and not listings.redirects
    ):
        # The paging rule is static, so parse tokens during the scan to keep bodies out of the join.
        with_tokens = exchanges.withColumn(
            "readings", _parse_all_tokens(paging, F.lit(policy.decompress))
        )
        parsed = listings.members(
            with_tokens, [*_EXCHANGE_COLUMNS, "readings"]
        ).withColumn("reading", _select_listing_token(paging))
    else:
        bodies = responses.select(
            "response_id", "method", *MAP_FIELDS, "response_headers", "body"
        )
        parsed = _with_parsed_token(
            listings.members(exchanges, _EXCHANGE_COLUMNS).join(bodies, "response_id"),
            paging,
        )
    return parsed.select(
        "listing",
        "n_chains",
        "entry",
        *_EXCHANGE_COLUMNS,
        "reading.broken",
        "reading.token",
    )


def _with_parsed_token(exchanges: DataFrame, paging: AnyPaging) -> DataFrame:
    """Parse each exchange's token using its listing's paging rule and policy."""
    decompress = F.col("decompress")
    if isinstance(paging, Column):
        return exchanges.withColumn(
            "reading", _parse_token(F.col("token_path"), decompress)
        )
    if not isinstance(paging, ExpressionPaging):
        return exchanges.withColumn(
            "readings", _parse_all_tokens(paging, decompress)
        ).withColumn("reading", _select_listing_token(paging))
    request_cols = {**build_request_parts(exchanges), "cursor": F.col("entry")}
    if paging.cursor_in == "endpoint":
        request_cols["cursor"] = request_cols["endpoint"] = F.expr(
            "substr(sent_url, length(url) + 2)"
        )
    pages = _with_content(exchanges, decompress, ["value"]).withColumns(request_cols)
    return pages.withColumn(
        "reading", F.struct("broken", paging.token().alias("token"))
    )


def _parse_token(path: Column | str, decompress: Column) -> Column:
    encoding = F.when(decompress, response_header("content-encoding"))
    return extract_body_token(F.when(is_success(), F.col("body")), encoding, path)


def _token_paths(paging: Paging | PagingChoice | None) -> list[str]:
    rules = (
        paging.rules.values()
        if isinstance(paging, PagingChoice)
        else filter(None, [paging])
    )
    return sorted({rule.token_path for rule in rules})


def _parse_all_tokens(
    paging: Paging | PagingChoice | None, decompress: Column
) -> Column:
    """Extract a token for every path the paging rules may use, parsing the body only once."""
    return F.array(
        *(
            _parse_token(path, decompress)
            for path in _token_paths(paging) or [F.lit(None).cast("string")]
        )
    )


def _select_listing_token(paging: Paging | PagingChoice | None) -> Column:
    """Select the parse result for the listing's token path. Unpaginated listings get a null token."""
    position = F.array_position(
        F.lit(_token_paths(paging)).cast("array<string>"), F.col("token_path")
    ).cast("int")
    return F.struct(
        F.expr("readings[0].broken AS broken"),
        F.get("readings", position - 1)["token"].alias("token"),
    )
