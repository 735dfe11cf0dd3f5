"""One request and one answer, as a task sees them."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import quote_plus

MAP_FIELDS = ("params", "headers", "form", "cookies")
CURSOR_LOCATIONS = (*MAP_FIELDS, "endpoint")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
ENCODINGS = ("gzip", "deflate")
ORIGIN_PATTERN = r"\A[^:/?#]+://[^/?#]+"

_ORIGIN = re.compile(ORIGIN_PATTERN)


@dataclass(frozen=True)
class Request:
    """An HTTP request. The maps may hold credentials, so they stay out of its ``repr``."""

    url: str | None
    endpoint: str = ""
    method: str = "GET"
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    form: Mapping[str, str] = field(default_factory=dict, repr=False)
    cookies: Mapping[str, str] = field(default_factory=dict, repr=False)

    def cursor(self, place: str, name: str | None) -> str | None:
        """Return the cursor that this request carries at that place, if any."""
        return self.endpoint if place == "endpoint" else getattr(self, place).get(name)

    def with_entry(self, place: str, name: str, value: str) -> Request:
        """Insert or replace one entry of one map and keep all else."""
        return replace(self, **{place: {**getattr(self, place), name: value}})


class Response(NamedTuple):
    """What came back for one request. Without a ``status`` nothing did, and ``problem`` says why."""

    status: int | None = None
    connect_ms: int | None = None
    read_ms: int | None = None
    location: str | None = None
    headers: Mapping[str, str] | None = None
    body: bytes = b""
    problem: str = "no_answer"


def join_url(base: str | None, endpoint: str) -> str | None:
    """Return the base URL, a slash and the endpoint less one leading slash."""
    return f"{base}/{endpoint.removeprefix('/')}" if base else None


def origin_of(url: str) -> str | None:
    """Return the scheme and host of an absolute URL."""
    return (found := _ORIGIN.match(url)) and found[0]


def same_origin(first: str, second: str) -> bool:
    """Tell whether two absolute URLs have the same scheme and host."""
    return origin_of(first) is not None and origin_of(first) == origin_of(second)


def encode_form(entries: Mapping[str, str]) -> str:
    """Write a map as ``application/x-www-form-urlencoded`` text, sorted by name."""
    return "&".join(
        f"{_quote(name)}={_quote(value)}" for name, value in sorted(entries.items())
    )


def _quote(text: str) -> str:
    return quote_plus(text, safe="*").replace("~", "%7E")


def compress_body(body: bytes, encoding: str) -> bytes:
    """Compress a request body with ``gzip`` or ``deflate``."""
    return gzip.compress(body, mtime=0) if encoding == "gzip" else zlib.compress(body)


def unpack(body: bytes, encoding: str | None) -> bytes | None:
    """Undo a ``gzip`` or ``deflate`` content encoding; None if the body is broken."""
    if not body or encoding not in ENCODINGS:
        return body
    try:
        return gzip.decompress(body) if encoding == "gzip" else zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        return None
