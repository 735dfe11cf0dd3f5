"""URL helpers for extracting hosts and resolving links to absolute URLs."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from restframe.functions.text import ColumnOrName

# RFC 3986, appendix B: scheme, authority, path and query, each with its delimiter.
_URL_PARTS_PATTERN = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")


def url_host(url: ColumnOrName) -> Column:
    """Return the host with ASCII letters lowercased, or null if the URL is not absolute."""
    hosts = F.regexp_extract_all(url, F.lit("://([^/?#]*)"), 1)
    return F.translate(F.get(hosts, 0), string.ascii_uppercase, string.ascii_lowercase)


def resolve_url(base: str, link: str) -> str:
    """Resolve a link against a base URL according to RFC 3986 and drop its fragment.

    ``urllib.parse.urljoin`` also drops empty queries and path segments, which changes the target.
    """
    scheme, authority, path, query = _URL_PARTS_PATTERN.match(
        link.strip(" \t\n\f\r")
    ).groups("")
    base_scheme, base_authority, base_path, base_query = _URL_PARTS_PATTERN.match(
        base
    ).groups("")
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return base_scheme + authority + base_path + (query or base_query)
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or ("/" if authority else "")) + path
    return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    normalized = []
    for segment in segments:
        if segment == "..":
            del normalized[-1:]
        elif segment != ".":
            normalized.append(segment)
    if segments[-1] in (".", ".."):
        normalized.append("")
    return root + "/".join(normalized)
