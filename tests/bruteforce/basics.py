"""Reference helpers: in-memory tables, JSON parsing, and a client that replays recorded responses."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import zlib
from collections import Counter, defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

MAP_FIELDS = ("params", "headers", "form", "cookies")
NOT_JSON = object()


class Dataset:
    """A directory of Parquet tables, loaded lazily as lists of dicts."""

    def __init__(self, folder, **tables):
        self.folder = str(folder)
        self._tables = tables

    def __getitem__(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._tables[name]

    def starts(self, *styles):
        return [
            row
            for row in self["start_requests"]
            if not styles or row["style"] in styles
        ]

    @cached_property
    def recording(self):
        responses = {}
        for row in sorted(self["responses"], key=lambda row: row["response_id"]):
            responses.setdefault(
                (identity(row["url"], request(row)), row["attempt"]), row
            )
        return responses


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def integer(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def increment_token(text, step):
    current = integer(text)
    return (
        None
        if current is None or integer(str(current + step)) is None
        else str(current + step)
    )


def parse(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def token(text, path):
    value = parse(text)
    for segment in re.findall(r"\.length\(\)|\.\w+|\['[^']*'\]|\[-?\d+\]", path):
        if segment == ".length()":
            value = len(value) if isinstance(value, list) else None
        elif segment[0] == "." or segment[1] == "'":
            name = segment[1:] if segment[0] == "." else segment[2:-2]
            value = value.get(name) if isinstance(value, dict) else None
        else:
            index = int(segment[1:-1])
            in_bounds = isinstance(value, list) and -len(value) <= index < len(value)
            value = value[index] if in_bounds else None
    if value is NOT_JSON:
        return "null"
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return value if isinstance(value, str) else compact_json


def member(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def records(text):
    data = member(parse(text), "data")
    return data if isinstance(data, list) else None


def string(value):
    return value if isinstance(value, str) else None


def whole(value):
    return integer(str(value)) if type(value) is int else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def time(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", string(value) or "", re.A
    ):
        return None
    try:
        return dt.datetime.fromisoformat(value[:-1])
    except ValueError:
        return None


def date(value):
    timestamp = time(f"{value}T00:00:00Z")
    return timestamp and timestamp.date()


def string_array(value):
    return [string(element) for element in value] if isinstance(value, list) else None


def title(record, **place):
    parsed = SimpleNamespace(
        **{
            n: string(member(record, n))
            for n in ("code", "href", "name", "kind", "synopsis")
        },
        **{n: whole(member(record, n)) for n in ("episodes", "members", "seq")},
        **{n: string_array(member(record, n)) for n in ("genres", "related")},
        score=number(member(record, "score")),
        deleted=member(record, "deleted") is True,
        updated_at=time(member(record, "updated_at")),
        aired_from=date(member(record, "aired", "from")),
        studio_code=string(member(record, "studio", "code")),
        studio_name=string(member(record, "studio", "name")),
        **place,
    )
    parsed.valid = bool(parsed.code and parsed.updated_at)
    return parsed


def titles(text, **place):
    return [
        title(record, position=index, **place)
        for index, record in enumerate(records(text) or [])
    ]


def request(row, **overrides):
    row = {**row, **overrides}
    maps = {
        m: {k: v for k, v in dict(row.get(m) or {}).items() if v is not None}
        for m in MAP_FIELDS
    }
    method = "GET" if row.get("method") is None else row["method"]
    return {
        "url": row["url"],
        "endpoint": row.get("endpoint") or "",
        "method": method,
        **maps,
    }


def address(sent):
    endpoint = sent["endpoint"]
    return f"{sent['url']}/{endpoint[endpoint[:1] == '/':]}" if sent["url"] else None


def identity(url, sent):
    return url, sent["method"], *(frozenset(sent[name].items()) for name in MAP_FIELDS)


def with_cursor(sent, place, name, cursor):
    return {
        **sent,
        place: cursor if place == "endpoint" else {**sent[place], name: cursor},
    }


def decompress_body(row):
    body = row["body"] or b""
    encoding = get_header(row, "content-encoding")
    decompress = {"gzip": gzip.decompress, "deflate": zlib.decompress}.get(encoding)
    try:
        return decompress(body) if body and decompress else body
    except (OSError, EOFError, zlib.error):
        return None


def get_header(row, name):
    return dict(row["response_headers"] or {}).get(name)


def origin(url):
    return re.findall(r"^([^:/?#]+)://([^/?#]+)", url or "")


class Client:
    """Replay recorded responses for one pagination chain or lookup, counting attempts per request."""

    def __init__(self, data, redirects=0, connect_ms=0, read_ms=0, unpack=True):
        self.data = data
        self.redirects = redirects
        self.unpack = unpack
        self.timeouts = {"connect": connect_ms, "read": read_ms}
        self.sent = Counter()

    def attempt(self, sent, url=None):
        result = SimpleNamespace(
            sent=sent,
            final_url=url or address(sent),
            hops=0,
            ms=0,
            status=None,
            text=None,
        )
        while True:
            key = identity(result.final_url, sent)
            self.sent[key] += 1
            result.row = self.data.recording.get((key, self.sent[key]))
            result.verdict = self._judge(result)
            if result.verdict != "redirect":
                break
            result.final_url, result.hops = (
                get_header(result.row, "location"),
                result.hops + 1,
            )
        outcomes = {"ok": "page", "failed": "failed", "too_many_redirects": "failed"}
        result.outcome = outcomes.get(result.verdict, "unanswered")
        if result.outcome != "unanswered":
            result.status = result.row["status"]
        if result.outcome == "page":
            result.text = result.body.decode("utf-8", "replace")
        return result

    def _judge(self, result):
        row = result.row
        if row is None or row["status"] is None:
            return "unanswered"
        result.ms += (row["connect_ms"] or 0) + (row["read_ms"] or 0)
        for phase, timeout_ms in self.timeouts.items():
            if timeout_ms and (row[f"{phase}_ms"] or 0) > timeout_ms:
                return f"{phase}_timeout"
        target_origin = origin(get_header(row, "location"))
        if (
            row["status"] in (301, 302, 303, 307, 308)
            and target_origin == origin(result.final_url) != []
        ):
            return "redirect" if result.hops < self.redirects else "too_many_redirects"
        if not 200 <= row["status"] <= 299:
            return "failed"
        result.body = decompress_body(row) if self.unpack else row["body"] or b""
        return "unanswered" if result.body is None else "ok"

    def fetch(self, sent, url=None, limit=None):
        """Send a request with retries and return the last attempt, with all attempts in ``tries``."""
        attempts = [self.attempt(sent, url)]
        while attempts[-1].outcome == "failed" and len(attempts) != limit:
            attempts.append(self.attempt(sent, url))
        attempts[-1].tries = attempts
        return attempts[-1]

    def follow(
        self, sent, place, name, has_next_page, advance, limit=None, budget=None
    ):
        """Paginate and return every fetch result, storing the stop reason in ``self.end``."""
        results = []
        while True:
            result = self.fetch(sent, limit=limit or budget)
            result.cursor = (
                sent["endpoint"] if place == "endpoint" else sent[place].get(name)
            )
            result.index, self.pending = len(results), result.cursor
            results.append(result)
            budget = budget and budget - len(result.tries)
            if result.outcome != "page":
                self.end = "unanswered" if result.outcome == "unanswered" else "budget"
                return results
            if not has_next_page(result.text):
                self.end = "finished"
                return results
            self.pending = advance(result.cursor, result.text)
            if self.pending is None or budget == 0:
                self.end = "bad_cursor" if self.pending is None else "budget"
                return results
            sent = with_cursor(sent, place, name, self.pending)

    def pages(self, sent, *paging_rule):
        return [
            result
            for result in self.follow(sent, *paging_rule)
            if result.outcome == "page"
        ]


def token_paging_rule(path, place, name, step=None):
    def get_next_cursor(_, text):
        return (
            token(text, path)
            if step is None
            else increment_token(token(text, path), step)
        )

    return place, name, lambda text: token(text, path) != "null", get_next_cursor


NUMBERED = (
    "params",
    "page",
    lambda text: token(text, "$.pagination.has_next_page") == "true",
    lambda cursor, _: increment_token(cursor, 1),
)
CURSOR = token_paging_rule("$.next", "params", "cursor")
KEYSET = token_paging_rule("$.data[-1].seq", "params", "from", step=1)


def chain_pages(data, style, paging_rule):
    for row in data.starts(style):
        for page in Client(data).pages(request(row), *paging_rule):
            yield row["chain_id"], page
