"""Common interface for sending a DataFrame of requests to a live or recorded API.

Each input row starts a *chain*: the sequence of requests, including retries, that fetches its pages.
``Api.follow`` returns the attempt log: the unchanged input columns plus the following.

================  ==========================================================================
attempt_no        attempt number within the chain, starting at 1
page_index        number of pages the chain fetched before this attempt
tries             attempt number for this request, starting at 1
cursor            the cursor sent, if any
request_url       the URL sent, without params
final_url         the last URL of this attempt, after ``redirects`` redirects
outcome           ``page`` (status 200 to 299), ``failed`` (any other) or ``unanswered``
problem           failure reason: ``http_status``, ``too_many_redirects``,
                  ``no_answer``, ``connect_timeout``, ``read_timeout``, ``broken_body``, ...
status            HTTP status of the last response; null if there was no response
failed_statuses   on a request's final attempt, all its failed statuses in order
start_ms          start time of the attempt, relative to the chain's first attempt
pause_ms          delay after the attempt
token             the token that the paging rule extracted from the page
next_cursor       the cursor that the next attempt sends, or would send
end               on a chain's last attempt, why it ended: ``finished``, ``bad_cursor``,
                  ``budget``, ``gave_up`` or ``unanswered``
================  ==========================================================================

``keep`` selects the response fields to return: any of ``value`` (the page text), ``body`` (its
bytes) and ``response_headers``, or named expressions over them. Projecting only what is needed
at this point keeps large bodies out of downstream shuffles.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructType

from restframe.functions.http import build_request_parts
from restframe.functions.text import to_integer
from restframe.operators.skew import explode_range
from restframe.protocol.settings import Connection, Paging, Policy

ATTEMPT_SCHEMA = (
    StructType()
    .add("attempt_no", "long")
    .add("page_index", "long")
    .add("tries", "integer")
    .add("cursor", "string")
    .add("request_url", "string")
    .add("final_url", "string")
    .add("redirects", "integer")
    .add("outcome", "string")
    .add("problem", "string")
    .add("status", "integer")
    .add("failed_statuses", ArrayType(IntegerType()))
    .add("start_ms", "long")
    .add("pause_ms", "long")
    .add("token", "string")
    .add("next_cursor", "string")
    .add("end", "string")
)
CONTENT_SCHEMA = (
    StructType()
    .add("response_headers", MapType(StringType(), StringType()))
    .add("body", "binary")
    .add("value", "string")
)
FETCH_COLUMNS = ("attempts", "outcome", "status", "failed_status")

UNLIMITED_RETRY_POLICY = Policy(max_tries=None, connect_timeout_ms=0, read_timeout_ms=0)
"""Retry a failed request, without timeouts, until it succeeds or gets no response.

A ``LiveApi`` still applies its own limits.
"""


@dataclass(frozen=True, eq=False)
class ExpressionPaging:
    """A paging rule defined by Spark expressions.

    ``has_next`` and ``next_cursor`` can reference the page text as ``value``, the ``cursor`` that was
    sent, and the request as sent: ``url``, ``endpoint``, ``method``, ``params``, ``headers``, ``form``
    and ``cookies``. A chain ends when ``has_next`` isn't true or ``next_cursor`` is null. The optional
    ``given`` expression is evaluated on the input row and exposed to both as the ``given`` column.
    """

    has_next: Column
    next_cursor: Column
    cursor_in: str = "params"
    cursor_name: str | None = None
    given: Column | None = None

    @classmethod
    def counting(
        cls,
        has_next: Column,
        cursor_in: str,
        cursor_name: str | None = None,
        step: int = 1,
        given: Column | None = None,
    ) -> ExpressionPaging:
        """Create a rule that increments an integer cursor by ``step`` while ``has_next`` is true."""
        return cls(
            has_next,
            F.try_add(to_integer("cursor"), F.lit(step)),
            cursor_in,
            cursor_name,
            given,
        )

    def token(self) -> Column:
        """Return the next cursor, or null at the end of the chain."""
        return F.when(self.has_next, self.next_cursor.cast("string"))

    def following_token(self) -> Paging:
        """Return a ``Paging`` rule that uses ``token`` as the next cursor while one is present."""
        return Paging(
            test="found", cursor_in=self.cursor_in, cursor_name=self.cursor_name
        )


@dataclass(frozen=True, eq=False)
class PagingChoice:
    """A per-row paging rule, looked up in ``rules`` by the value of the column ``by``."""

    by: str
    rules: Mapping[str, Paging]

    def pick(self, selector: Callable[[Paging], Column]) -> Column:
        """Apply ``selector`` to each row's rule. Rows without a rule yield null and aren't paginated."""
        cases = (
            F.when(F.col(self.by) == name, selector(rule))
            for name, rule in self.rules.items()
        )
        return F.coalesce(*cases)


PlainPaging = Paging | PagingChoice | Column | None
AnyPaging = PlainPaging | ExpressionPaging


@dataclass(frozen=True, eq=False)
class Keep:
    """A response projection: the output expressions and the response fields they read."""

    columns: Mapping[str, Column]
    reading: Sequence[str] = ("value",)

    @classmethod
    def of(cls, keep: Keep | Sequence[str]) -> Keep:
        """Return a validated ``Keep`` from an existing instance or a sequence of response field names."""
        keep = (
            keep
            if isinstance(keep, Keep)
            else cls({name: F.col(name) for name in keep}, keep)
        )
        if unknown_fields := set(keep.reading) - set(CONTENT_SCHEMA.names):
            raise ValueError(f"an answer has no {', '.join(sorted(unknown_fields))}")
        return keep

    def aliased(self) -> list[Column]:
        """Return the expressions aliased to their output column names."""
        return [column.alias(name) for name, column in self.columns.items()]


class Api(ABC):
    """Base class for sending DataFrames of requests, so jobs can run against live or recorded APIs.

    Settings are either one object for all rows, or a struct column with the same fields.
    """

    @abstractmethod
    def follow(
        self,
        requests: DataFrame,
        paging: AnyPaging = None,
        policy: Policy | Column = Policy(),
        *,
        connection: Connection | Column | None = None,
        keep: Keep | Sequence[str] = ("value",),
    ) -> DataFrame:
        """Run one chain per row of ``requests`` to completion and return one row per attempt."""

    def paginate(
        self,
        requests: DataFrame,
        paging: AnyPaging,
        policy: Policy | Column = Policy(),
        **options,
    ) -> DataFrame:
        """Like ``follow``, but return only successful attempts."""
        return self.follow(requests, paging, policy, **options).where(
            "outcome = 'page'"
        )

    def fetch(
        self,
        requests: DataFrame,
        policy: Policy = Policy(),
        *,
        keep: Keep | Sequence[str] = ("value",),
    ) -> DataFrame:
        """Send each request, retrying according to ``policy``, and return one row per input row.

        Adds the number of ``attempts``, the final attempt's ``outcome`` and ``status``, the
        ``failed_status`` of the last failed attempt, and the columns selected by ``keep``.
        """
        keep = Keep.of(keep)
        check_column_collisions(requests, [*FETCH_COLUMNS, *keep.columns])
        attempt_log = self.follow(pack_input_rows(requests), None, policy, keep=keep)
        return attempt_log.where("end IS NOT NULL").select(
            "_row.*",
            F.col("tries").alias("attempts"),
            "outcome",
            "status",
            F.try_element_at("failed_statuses", F.lit(-1)).alias("failed_status"),
            *keep.columns,
        )

    def fetcher(
        self, policy: Policy = Policy(), *, keep: Keep | Sequence[str] = ("value",)
    ) -> Callable[[DataFrame], DataFrame]:
        """Return ``fetch`` with its settings bound, for repeated calls in a loop."""
        return partial(self.fetch, policy=policy, keep=keep)

    def page_numbers(
        self,
        requests: DataFrame,
        cursor_name: str,
        last: str,
        partitions: int | None = None,
    ) -> DataFrame:
        """Explode each row into one row per ``page_no``, from 2 to ``last``, that the API may respond to.

        A page's request is the row's request with the params entry ``cursor_name`` set to the page number.
        Rows are distributed across ``partitions`` partitions, even within a single listing.
        """
        return explode_range(requests, "page_no", 2, last, partitions)

    def after(self, sent: DataFrame, key: str) -> Api:
        """Return a view of this API that accounts for each chain's previous attempts in ``sent``.

        ``sent`` has the chain's ``key``, a ``request_url``, a ``cursor`` and a count of ``tries``.
        This is a no-op for a live API, which has already received those attempts.
        """
        return self


def pack_input_rows(requests: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a ``_row`` struct, alongside its request parts and ``extra_columns``."""
    columns = {"_row": F.struct("*"), **build_request_parts(requests), **extra_columns}
    return requests.select(*(column.alias(name) for name, column in columns.items()))


def paging_input_column(paging: AnyPaging) -> Column:
    """Return the paging rule's ``given`` expression, or a constant if it has none."""
    has_input = isinstance(paging, ExpressionPaging) and paging.given is not None
    return paging.given if has_input else F.lit(0)


def settings_column(settings: PlainPaging | Policy | Connection) -> Column:
    """Serialize settings to a JSON string column for use on the executors."""
    if isinstance(settings, PagingChoice):
        return settings.pick(settings_column)
    if isinstance(settings, Column):
        return F.to_json(settings, {"ignoreNullFields": "false"})
    return F.lit(settings and json.dumps(asdict(settings))).cast("string")


def get_setting(settings: PlainPaging | Policy, name: str) -> Column:
    """Return one field of each row's settings."""
    if isinstance(settings, PagingChoice):
        return settings.pick(lambda rule: get_setting(rule, name))
    return (
        settings[name]
        if isinstance(settings, Column)
        else F.lit(getattr(settings, name, None))
    )


@lru_cache(maxsize=4096)
def parse_settings(kind: type, text: str | None):
    """Deserialize the JSON produced by ``settings_column`` on an executor."""
    if text is None:
        return None
    fields = json.loads(text).items()
    return kind(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields
        }
    )


def check_column_collisions(requests: DataFrame, added_columns: Sequence[str]) -> None:
    """Fail early if the result would have duplicate column names."""
    if collisions := set(requests.columns) & set(added_columns):
        raise ValueError(
            f"rename these columns of the requests: {', '.join(sorted(collisions))}"
        )
