"""The pagination state machine: deriving the next request from a response, which Spark cannot parallelize.

Live scans, replayed scans and streams all pass their responses to the same ``Chain``, so they handle
retries, redirects, request limits and pagination consistently.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from restframe.protocol.messages import (
    REDIRECT_STATUSES,
    Response,
    join_url,
    same_origin,
)
from restframe.protocol.settings import Paging, Policy
from restframe.protocol.tokens import MAX_LONG


class Attempt(NamedTuple):
    """One row of the attempt log; ``restframe.sources.api`` describes the columns."""

    attempt_no: int
    page_index: int
    tries: int
    cursor: str | None
    request_url: str | None
    final_url: str | None
    redirects: int
    outcome: str
    problem: str | None
    status: int | None
    failed_statuses: list[int] | None
    start_ms: int
    pause_ms: int
    token: str | None
    next_cursor: str | None
    end: str | None


@dataclass
class Position:
    """The pagination state of a chain. It holds no credentials except the cursor, so it can be persisted."""

    cursor: str | None = None
    pages: int = 0
    attempts: int = 0
    clock_ms: int = 0
    failed_statuses: list[int] = field(default_factory=list)
    redirected_to: str | None = None
    redirects: int = 0
    elapsed_ms: int = 0
    end: str | None = None


class Chain:
    """A sequence of paginated requests. Send each request to ``target`` and pass the response to ``receive``."""

    def __init__(
        self,
        url: str | None,
        endpoint: str,
        paging: Paging | None,
        policy: Policy,
        at: Position,
    ) -> None:
        self.paging = paging
        self.policy = policy
        self.at = at
        self._base = url
        self._fixed_url = join_url(url, endpoint)
        self._in_endpoint = paging is not None and paging.cursor_in == "endpoint"

    @property
    def request_url(self) -> str | None:
        """The URL of the pending request, before any redirect."""
        return (
            join_url(self._base, self.at.cursor)
            if self._in_endpoint
            else self._fixed_url
        )

    @property
    def target(self) -> str | None:
        """The URL to request next, after any redirect."""
        return self.at.redirected_to or self.request_url

    @property
    def entry(self) -> str | None:
        """The cursor to send next, if it goes in the params, headers, form or cookies."""
        return self.at.cursor if self.paging and not self._in_endpoint else None

    def receive(
        self,
        response: Response,
        is_body_corrupt: bool = False,
        token: str | None = None,
    ) -> Attempt:
        """Update the state from a response and its pagination ``token``, and return the attempt record.

        A redirect that is followed has the outcome ``redirect`` and does not complete the attempt.
        """
        position = self.at
        request_url = self.request_url
        target_url = position.redirected_to or request_url
        tries = len(position.failed_statuses) + 1
        request_fields = (
            position.attempts + 1,
            position.pages,
            tries,
            position.cursor,
            request_url,
            target_url,
            position.redirects,
        )
        start_ms = position.clock_ms
        outcome, problem = self._judge(response, is_body_corrupt, target_url)
        status = None if outcome == "unanswered" else response.status
        position.elapsed_ms += (response.connect_ms or 0) + (response.read_ms or 0)

        failed_statuses = position.failed_statuses
        pause_ms = 0
        next_cursor = position.cursor
        if outcome == "redirect":
            position.redirected_to = response.location
            position.redirects += 1
        else:
            if outcome == "page":
                next_cursor = self._turn_page(token)
            elif outcome == "failed":
                self._note_failure(status)
            else:
                position.end = "unanswered"
            pause_ms = self._close_attempt(failed=outcome == "failed")
        return Attempt(
            *request_fields,
            outcome,
            problem,
            status,
            failed_statuses if outcome == "page" or position.end else None,
            start_ms,
            pause_ms,
            token if outcome == "page" else None,
            next_cursor,
            position.end,
        )

    def _judge(
        self, response: Response, is_body_corrupt: bool, target_url: str | None
    ) -> tuple[str, str | None]:
        policy = self.policy
        if response.status is None:
            return "unanswered", response.problem
        if 0 < policy.connect_timeout_ms < (response.connect_ms or 0):
            return "unanswered", "connect_timeout"
        if 0 < policy.read_timeout_ms < (response.read_ms or 0):
            return "unanswered", "read_timeout"
        if 200 <= response.status < 300:
            return ("unanswered", "broken_body") if is_body_corrupt else ("page", None)
        # Headers and cookies are forwarded on redirect, so only follow same-origin redirects.
        if response.status in REDIRECT_STATUSES and same_origin(
            response.location or "", target_url
        ):
            if self.at.redirects < policy.max_redirects:
                return "redirect", None
            return "failed", "too_many_redirects"
        return "failed", "http_status"

    def _turn_page(self, token: str | None) -> str | None:
        position = self.at
        position.pages += 1
        position.failed_statuses = []
        if not (self.paging and self.paging.passes(token)):
            position.end = "finished"
            return None
        cursor = self.paging.next_cursor(position.cursor, token)
        if cursor is None and self.paging.advance != "repeat":
            position.end = "bad_cursor"
        else:
            position.cursor = cursor
        return cursor

    def _note_failure(self, status: int) -> None:
        position, policy = self.at, self.policy
        position.failed_statuses.append(status)
        is_retryable = policy.retry_statuses is None or status in policy.retry_statuses
        if not is_retryable or len(position.failed_statuses) == policy.max_tries:
            position.end = "gave_up"

    def _close_attempt(self, failed: bool) -> int:
        position, policy = self.at, self.policy
        pause_ms = min(policy.pause_ms + failed * policy.retry_wait_ms, MAX_LONG)
        position.clock_ms = min(
            position.clock_ms + position.elapsed_ms + pause_ms, MAX_LONG
        )
        position.attempts += 1
        position.redirected_to, position.redirects, position.elapsed_ms = None, 0, 0
        if not position.end and (
            position.attempts == policy.max_requests
            or position.pages == policy.max_pages
        ):
            position.end = "budget"
        return pause_ms
