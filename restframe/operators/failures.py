"""Separate failed requests from fetched data so they can be queried and retried."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.functions.http import request_url
from restframe.operators.requests import build_requests
from restframe.protocol.settings import ON_ERROR, Policy, require_choice
from restframe.sources.api import Api
from restframe.storage import stage
from restframe.table import Table


def handle_failures(responses: DataFrame, on_error: str = "fail") -> DataFrame:
    """Apply ``on_error`` to failed ``Api.fetch`` rows: ``keep`` them, ``drop`` them or ``fail`` the job."""
    require_choice("on_error", on_error, ON_ERROR)
    is_page = F.col("outcome") == "page"
    if on_error == "fail":
        message = F.format_string(
            "a request ended %s, with status %s", "outcome", "status"
        )
        return responses.where(F.assert_true(is_page, message).isNull())
    return responses if on_error == "keep" else responses.where(is_page)


@dataclass(frozen=True)
class DeadLetterFetcher:
    """Sends requests, writing successful responses to ``pages`` and failures to ``dead_letters``.

    A dead letter holds its request's ``key``, ``status`` and ``attempts``, but no credentials.
    """

    api: Api
    key: str
    pages: Table
    dead_letters: Table
    policy: Policy = Policy()

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each request, write its result to exactly one of the tables, and return all responses."""
        responses = stage(self._fetch(self.api, requests))
        self.pages.replace(self._pages_of(responses))
        failed_df = responses.where("outcome != 'page'")
        self.dead_letters.replace(failed_df.select(self.key, "status", "attempts"))
        return responses

    def resend(self, requests: DataFrame) -> DataFrame:
        """Retry only the dead-lettered requests and move those that succeed to ``pages``.

        Returns each retried request with its ``first_status``, ``second_status``, ``recovered`` and ``value``.
        """
        key = self.key
        failed_df = self.dead_letters.read().toDF(key, "first_status", "tries")
        retry_requests = build_requests(requests).join(failed_df, key)
        prior_attempts = retry_requests.select(
            key,
            request_url("url", "endpoint").alias("request_url"),
            F.lit(None).cast("string").alias("cursor"),
            "tries",
        )
        retry_requests = retry_requests.withColumnRenamed("tries", "earlier")
        responses = stage(
            self._fetch(
                self.api.after(prior_attempts, key),
                retry_requests,
                "first_status",
                "earlier",
            )
        )

        # If the job stops between the two commits, the committed pages determine which dead letters remain.
        commit_label = f"dead-letters-{self.dead_letters.version()}"
        self.pages.append(self._pages_of(responses), commit_label)
        remaining_df = responses.join(self.pages.read(commit_label), key, "anti")
        self.dead_letters.replace(
            remaining_df.selectExpr(key, "status", "earlier + attempts AS attempts")
        )
        return responses.selectExpr(
            key,
            "first_status",
            "status AS second_status",
            "outcome = 'page' AS recovered",
            "value",
        )

    def _fetch(self, api: Api, requests: DataFrame, *extra_cols: str) -> DataFrame:
        response_cols = ("attempts", "outcome", "status", "value")
        return api.fetch(requests, self.policy).select(
            self.key, *extra_cols, *response_cols
        )

    def _pages_of(self, responses: DataFrame) -> DataFrame:
        return handle_failures(responses, "drop").select(self.key, "status", "value")
