"""Match chains to all their candidate recorded responses with a single join.

Joining once per page would take as many passes as the longest chain has pages. However, the requests
in a chain differ only in their cursor. The request key without the cursor is their ``pattern``, and the
chains and exchanges that share a pattern form a *listing*. A request's ``anchor`` is the fixed part of
its URL: the full URL, or only the base URL if the endpoint is the cursor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.http import request_url
from restframe.operators.skew import prefilter_by_keys, repartition_to_cores, skew_join
from restframe.protocol.messages import MAP_FIELDS
from restframe.protocol.settings import Policy
from restframe.sources.api import (
    PagingChoice,
    PlainPaging,
    pack_input_rows,
    get_setting,
    settings_column,
)
from restframe.sources.keys import entry_text, request_key, row_digest
from restframe.storage import checkpoint

_CURSOR_LOCATION_COLUMNS = ["cursor_in", "cursor_name"]
_SHARED_COLUMNS = ["url", "endpoint", "token_path", "decompress", "given"]
_LISTING_COLUMNS = ["listing", *_SHARED_COLUMNS, "n_chains", "max_redirects"]
_IN_ENDPOINT = "cursor_in <=> 'endpoint'"
_ENTRY = "CASE cursor_in {} END".format(
    " ".join(
        f"WHEN '{name}' THEN try_element_at({name}, cursor_name)" for name in MAP_FIELDS
    )
)
_PATTERN = request_key(
    "anchor", without_entry=entry_text(*_CURSOR_LOCATION_COLUMNS, "entry")
)
_REDIRECTS_PER_PASS = 4


def describe_chains(
    requests: DataFrame,
    rule: PlainPaging,
    policy: Policy | Column,
    **extra_columns: Column,
) -> DataFrame:
    """Assign each row a ``listing`` key and a ``walker`` key shared by all identical chains.

    ``extra_columns`` supplies the ``_row`` to retain, the rule's ``given`` input, and the ``history``.
    Chains with different histories never share a walker. The four request maps are kept only as a digest.
    """
    chains = pack_input_rows(
        requests,
        paging=settings_column(rule),
        policy=settings_column(policy),
        **{
            name: get_setting(rule, name).cast("string")
            for name in (*_CURSOR_LOCATION_COLUMNS, "token_path")
        },
        **{name: get_setting(policy, name) for name in ("decompress", "max_redirects")},
        **extra_columns,
    )
    derived_columns = {
        "anchor": F.when(F.expr(_IN_ENDPOINT), F.col("url")).otherwise(
            request_url("url", "endpoint")
        ),
        "entry": F.expr(_ENTRY),
        "cursor": F.expr(f"if({_IN_ENDPOINT}, endpoint, {_ENTRY})"),
        "endpoint": F.expr(f"if({_IN_ENDPOINT}, '', endpoint)"),
    }
    return (
        chains.withColumns(derived_columns)
        .withColumn("pattern", F.expr(_PATTERN))
        .withColumn(
            "listing",
            row_digest("pattern", *_CURSOR_LOCATION_COLUMNS, *_SHARED_COLUMNS),
        )
        .withColumn(
            "walker", row_digest("listing", "cursor", "paging", "policy", "history")
        )
        .drop("method", *MAP_FIELDS, "entry", "history")
    )


class Listings:
    """Matches recorded exchanges to the listings in the checkpointed output of ``describe_chains``."""

    def __init__(self, chains: DataFrame, rule: PlainPaging) -> None:
        self._chains, self._rule = chains, rule
        # A URL's first three segments are its origin, unless some base URL has fewer.
        self._size, self._in_endpoints, self.redirects, self._origin_segments = (
            chains.selectExpr(
                "count(*)",
                f"bool_or({_IN_ENDPOINT})",
                "coalesce(max(max_redirects), 0)",
                "least(min(array_size(split(nullif(anchor, ''), '/'))), 3)",
            ).first()
        )

    def nearby(self, responses: DataFrame) -> DataFrame:
        """Prefilter a recording by the chains' URLs, or by origin when using endpoint cursors or redirects."""
        to_key = self._origin if self._in_endpoints or self.redirects else str
        return prefilter_by_keys(
            responses,
            [F.expr(to_key("url"))],
            self._chains.selectExpr(to_key("anchor")),
            self._size,
        )

    def members(self, exchanges: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join each listing to its exchanges, selecting their ``entry`` and ``columns``.

        An exchange has a ``sent_url``, the other parts of its request, and a ``location`` if it redirects.
        """
        listings = self._chains.groupBy(
            "pattern", *_CURSOR_LOCATION_COLUMNS, "listing", *_SHARED_COLUMNS
        ).agg(
            F.expr("count(*) AS n_chains"),
            F.expr("max(max_redirects) AS max_redirects"),
        )
        candidates = self._as_chain_requests(exchanges).withColumn(
            "entry", F.expr(_ENTRY)
        )
        matched = skew_join(
            candidates.withColumn("pattern", F.expr(_PATTERN)),
            listings,
            ["pattern", *_CURSOR_LOCATION_COLUMNS],
        )
        if not self.redirects:
            return matched.select(*_LISTING_COLUMNS, "entry", *columns)

        redirect_key = (
            f"if(location IS NULL, NULL, {request_key('location')}) AS moved_to"
        )
        direct_matches = checkpoint(
            matched.selectExpr(*_LISTING_COLUMNS, "entry", *columns, redirect_key)
        )
        redirect_urls = exchanges.where("location IS NOT NULL").selectExpr(
            "location AS sent_url"
        )
        targets = exchanges.join(redirect_urls.distinct(), "sent_url", "semi")
        targets = checkpoint(
            targets.selectExpr(
                f"{request_key('sent_url')} AS request", *columns, redirect_key
            )
        )
        redirected = skew_join(
            self._redirected_requests(direct_matches, targets), targets, "request"
        )
        return (
            repartition_to_cores(direct_matches)
            .unionByName(redirected.select(direct_matches.columns))
            .drop("moved_to")
        )

    def _origin(self, url: str) -> str:
        return f"substring_index({url}, '/', {self._origin_segments})"

    def _as_chain_requests(self, exchanges: DataFrame) -> DataFrame:
        """Expand each exchange into one row per candidate ``anchor`` and cursor location."""
        if not self._in_endpoints and not isinstance(self._rule, Column | PagingChoice):
            cursor_location = {
                name: get_setting(self._rule, name).cast("string")
                for name in _CURSOR_LOCATION_COLUMNS
            }
            return exchanges.withColumns(
                {"anchor": F.col("sent_url"), **cursor_location}
            )

        # Join on the chain's exact URL, or on its origin if only a URL prefix is fixed.
        cursor_locations = self._chains.selectExpr(
            f"if({_IN_ENDPOINT}, '*' || {self._origin('anchor')}, '=' || anchor) AS address",
            f"if({_IN_ENDPOINT}, array_size(split(anchor, '/')), NULL) AS segments",
            *_CURSOR_LOCATION_COLUMNS,
        )
        join_keys = ["'=' || sent_url", f"'*' || {self._origin('sent_url')}"][
            : 1 + bool(self._in_endpoints)
        ]
        keyed_exchanges = exchanges.withColumn(
            "address", F.expr(f"explode(array({', '.join(join_keys)}))")
        )
        anchor = F.expr("coalesce(substring_index(sent_url, '/', segments), sent_url)")
        candidates = skew_join(
            keyed_exchanges, cursor_locations.distinct(), "address"
        ).withColumn("anchor", anchor)
        return candidates.where(f"({_IN_ENDPOINT}) = (anchor != sent_url)")

    def _redirected_requests(
        self, direct_matches: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Find each ``request`` reachable through a listing's redirects, up to its highest redirect limit."""
        group_keys = [*_LISTING_COLUMNS, "entry"]
        edges = (
            targets.where("moved_to IS NOT NULL")
            .select("request", "moved_to")
            .distinct()
        )

        def follow_redirect(exchanges: DataFrame) -> DataFrame:
            redirects = exchanges.where("moved_to IS NOT NULL AND hops < max_redirects")
            return redirects.selectExpr(
                *group_keys, "moved_to AS request", "hops + 1 AS hops"
            )

        reachable = follow_redirect(direct_matches.withColumn("hops", F.lit(0)))
        for hops in count(1, _REDIRECTS_PER_PASS):
            frontiers = [reachable.where(f"hops = {hops}")]
            if hops > 1 and frontiers[0].isEmpty():
                return reachable
            for _ in range(min(_REDIRECTS_PER_PASS, self.redirects - hops)):
                frontiers.append(
                    follow_redirect(skew_join(frontiers[-1], edges, "request"))
                )
            by_request = reduce(DataFrame.union, [reachable, *frontiers[1:]]).groupBy(
                *group_keys, "request"
            )
            reachable = by_request.agg(F.min("hops").alias("hops"))
            if hops + _REDIRECTS_PER_PASS >= self.redirects:
                return reachable
            reachable = checkpoint(reachable)
