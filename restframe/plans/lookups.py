"""Jobs that look up individual titles in the detail API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restframe.functions.text import to_time
from restframe.operators.lookups import Lookup
from restframe.operators.requests import split_url
from restframe.plans.catalogue import BY_PAGE_NUMBER, TITLE
from restframe.plans.tables import api_or_recording, load, start_requests
from restframe.sources.api import UNLIMITED_RETRY_POLICY, Api, Keep
from restframe.sources.recorded import RecordedApi
from restframe.storage import checkpoint

FRESH_FROM = "2025-02-15T00:00:00Z"

_DETAILS = "v2/titles/"


def title_lookup(spark: SparkSession, data_dir: str, api: Api | None = None) -> Lookup:
    """Build a title detail lookup keyed by base ``url`` and title ``code``."""
    api = api or RecordedApi(
        load(spark, data_dir, "responses").where(F.col("url").contains(_DETAILS))
    )
    return Lookup(
        api,
        ["url", "code"],
        {"endpoint": F.concat(F.lit(_DETAILS), "code")},
        UNLIMITED_RETRY_POLICY,
    )


def enriched_watchlist(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Enrich watchlist entries with title details, using one lookup per distinct title."""
    fields = ("name", "kind", "score", "episodes")
    watchlist_df = load(spark, data_dir, "watchlist").drop("added_at").distinct()
    enriched_df = title_lookup(spark, data_dir, api).enrich(
        watchlist_df, _detail_projection(*fields)
    )
    outcome_col = (
        F.when(F.isnull("outcome"), "no_key")
        .when(F.col("outcome") != "page", "unanswered")
        .when(F.isnull("detail"), "unreadable")
        .otherwise("found")
    )
    detail_cols = (f"detail.{name}" for name in fields)
    return enriched_df.select(
        "entry_id", "user_ref", "code", outcome_col.alias("outcome"), *detail_cols
    )


def cached_titles(
    spark: SparkSession,
    data_dir: str,
    fresh_from: str = FRESH_FROM,
    api: Api | None = None,
) -> DataFrame:
    """Look up watchlist titles using the title store as a cache, calling the API only if no fresh entry exists."""
    title_spec = TITLE.only("name", "score", "members")
    return title_lookup(spark, data_dir, api).cached(
        load(spark, data_dir, "watchlist"),
        load(spark, data_dir, "title_store").select(*title_spec.schema.names),
        title_spec,
        to_time(F.lit(fresh_from)),
    )


def listed_details(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Paginate the numbered listings, then fetch each linked detail page once."""
    api = api_or_recording(spark, data_dir, api)
    requests_df = start_requests(spark, data_dir, "numbered")
    pages_df = api.paginate(requests_df, BY_PAGE_NUMBER, UNLIMITED_RETRY_POLICY).select(
        "chain_id", "value"
    )
    titles_df = TITLE.only("href").valid_records(pages_df).where("href != ''")
    detail_urls_df = checkpoint(
        titles_df.groupBy("href").agg(F.count_distinct("chain_id").alias("n_listings"))
    )
    lookup = Lookup(api, ["href"], split_url("href"), UNLIMITED_RETRY_POLICY)
    return lookup.fetch(
        detail_urls_df, _detail_projection("episodes", "studio", "synopsis")
    ).selectExpr(
        "href",
        "n_listings",
        "detail IS NOT NULL AS found",
        "detail.code",
        "detail.episodes",
        "detail.studio.name AS studio_name",
        "detail.synopsis",
    )


def related_titles(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Crawl related titles, starting from the watchlist, until no new titles are found."""
    crawled_df = title_lookup(spark, data_dir, api).crawl(
        load(spark, data_dir, "watchlist"),
        _detail_projection("name", "related"),
        "detail.related",
        into="code",
    )
    return crawled_df.selectExpr(
        "url", "code", "depth", "detail IS NOT NULL AS found", "detail.name"
    )


def _detail_projection(*fields: str) -> Keep:
    return Keep({"detail": TITLE.only(*fields).detail()})
