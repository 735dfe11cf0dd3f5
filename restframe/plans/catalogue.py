"""Entity schemas and pagination settings for the catalogue APIs."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StringType, StructType

from restframe.operators.changes import Entity
from restframe.protocol.settings import Paging
from restframe.protocol.tokens import MISSING

_STRING_ARRAY = ArrayType(StringType())

TITLE = Entity(
    StructType()
    .add("code", "string")
    .add("href", "string")
    .add("name", "string")
    .add("kind", "string")
    .add("synopsis", "string")
    .add("episodes", "long")
    .add("members", "long")
    .add("seq", "long")
    .add("score", "double")
    .add("deleted", "boolean")
    .add("updated_at", "timestamp_ntz")
    .add("aired", StructType().add("from", "date").add("to", "date"))
    .add("studio", StructType().add("code", "string").add("name", "string"))
    .add("genres", _STRING_ARRAY)
    .add("related", _STRING_ARRAY),
    key="code",
    version="updated_at",
)
STORED_FIELDS = ("name", "kind", "score", "members")

EVENT = Entity(
    StructType()
    .add("event_id", "string")
    .add("ts", "timestamp_ntz")
    .add("user", "string")
    .add("code", "string")
    .add("type", "string")
    .add("rating", "long"),
    key="event_id",
    version="ts",
)

BY_PAGE_NUMBER = Paging(
    "$.pagination.has_next_page", "eq", "true", "increment", cursor_name="page"
)
BY_CURSOR = Paging("$.next", "ne", MISSING, "token", cursor_name="cursor")
BY_KEYSET = Paging("$.data[-1].seq", "ne", MISSING, "token_plus", cursor_name="from")
BY_NEXT_LINK = Paging("$.links.next", "ne", MISSING, "token", cursor_in="endpoint")
BY_OFFSET = Paging(
    "$.data.length()", "gt", "0", "increment", step=5, cursor_name="offset"
)
BY_DESCENDING_PAGE = Paging(
    "$.page", "gt", "1", "increment", step=-1, cursor_name="page"
)
BY_COMPUTED_CURSOR = Paging(
    "$.more", "eq", "true", "computed", template="{cursor}x", cursor_name="mark"
)
BY_SCROLL = Paging("$.more", "eq", "true", "computed", cursor_name="mark")
