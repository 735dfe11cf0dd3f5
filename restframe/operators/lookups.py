"""Look up a DataFrame's keys in a detail API, with one request per distinct key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.operators.changes import Entity
from restframe.operators.links import breadth_first_search
from restframe.operators.requests import build_requests
from restframe.operators.skew import skew_join
from restframe.protocol.settings import Policy
from restframe.sources.api import FETCH_COLUMNS, Api, Keep
from restframe.storage import checkpoint


@dataclass(frozen=True, eq=False)
class Lookup:
    """An API lookup on the ``keys`` columns; ``request`` holds the arguments for ``build_requests``.

    No request is sent for a row in which any key is null or empty.
    """

    api: Api
    keys: Sequence[str]
    request: Mapping[str, object]
    policy: Policy = Policy()

    def has_key(self) -> Column:
        """Return whether all of a row's key columns are non-null and non-empty."""
        return F.expr(
            " AND ".join(f"(string(`{key}`) != '') IS TRUE" for key in self.keys)
        )

    def distinct_keys(self, df: DataFrame) -> DataFrame:
        """Return the distinct valid lookup keys in ``df``."""
        return df.where(self.has_key()).select(*self.keys).distinct()

    def fetch(
        self, df: DataFrame, keep: Keep | Sequence[str] = ("value",)
    ) -> DataFrame:
        """Look up every row and append the columns returned by ``Api.fetch``."""
        keep = Keep.of(keep)
        responses = self.api.fetch(self._requests(df), self.policy, keep=keep)
        return responses.select("_asked.*", *FETCH_COLUMNS, *keep.columns)

    def enrich(
        self, df: DataFrame, keep: Keep | Sequence[str] = ("value",)
    ) -> DataFrame:
        """Left join each row to the response for its key. Rows without a key get a null ``outcome``."""
        return skew_join(
            df, self.fetch(self.distinct_keys(df), keep), self.keys, "left"
        )

    def cached(
        self, df: DataFrame, cache: DataFrame, entity: Entity, freshness_cutoff: Column
    ) -> DataFrame:
        """Look up each distinct key in ``cache``, falling back to the API for stale or missing entries.

        The result's ``source`` is ``store`` for a fresh cache hit, ``api`` if the detail page has a
        newer version of the same record, and otherwise ``stale`` or ``missing``.
        """
        join_key, version_col = entity.key, entity.version
        cache_entries = cache.select(
            join_key, F.struct(*cache.columns).alias("_stored")
        )
        joined = checkpoint(
            skew_join(self.distinct_keys(df), cache_entries, join_key, "left")
        )
        stored = F.col("_stored")
        fetched = F.col("_fetched")
        is_fresh = (stored[version_col] >= freshness_cutoff).eqNullSafe(True)
        responses = self.fetch(
            joined.where(~is_fresh), Keep({"_fetched": entity.detail()})
        )

        is_newer = fetched[version_col].isNotNull() & (
            stored.isNull() | (stored[version_col] < fetched[version_col])
        )
        source = (
            F.when(is_fresh, "store")
            .when((fetched[join_key] == F.col(join_key)) & is_newer, "api")
            .when(stored.isNotNull(), "stale")
            .otherwise("missing")
        )
        value_cols = (
            F.when(F.col("source") == "api", fetched[name])
            .otherwise(stored[name])
            .alias(name)
            for name in cache.columns
            if name != join_key
        )
        results = responses.unionByName(
            joined.where(is_fresh), allowMissingColumns=True
        )
        return results.withColumn("source", source).select(
            *self.keys, "source", *value_cols
        )

    def crawl(self, df: DataFrame, keep: Keep, links_col: str, into: str) -> DataFrame:
        """Look up the keys in ``df`` and all keys reachable from them, each once at its minimum ``depth``.

        ``links_col`` names a column in ``keep`` holding an array of linked values for the key column ``into``.
        """
        fetch = self.api.fetcher(self.policy, keep=keep)
        return breadth_first_search(
            self.distinct_keys(df),
            visit=lambda keys: fetch(self._requests(keys)).select(
                "_asked.*", *keep.columns
            ),
            onward=lambda level, _: level.withColumn(into, F.explode(links_col)).where(
                self.has_key()
            ),
        )

    def _requests(self, df: DataFrame) -> DataFrame:
        request_inputs = df.select(F.struct("*").alias("_asked"), *self.keys)
        return build_requests(request_inputs, **self.request)
