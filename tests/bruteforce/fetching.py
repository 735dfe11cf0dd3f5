"""Reference implementations for per-row HTTP requests, sent sequentially."""

import csv
import hashlib
import io
import math
import re

from tests.bruteforce.basics import (
    Client,
    address,
    group,
    get_header,
    integer,
    parse,
    records,
    request,
    title,
    token,
    decompress_body,
)


def _encode_params(params):
    def url_encode(text):
        safe_chars = {
            byte: chr(byte) for byte in range(128) if re.match(r"[\w.*-]", chr(byte))
        }
        return "".join(
            {**safe_chars, 32: "+"}.get(byte, f"%{byte:02X}") for byte in text.encode()
        )

    return "&".join(
        f"{url_encode(name)}={url_encode(value)}"
        for name, value in sorted(params.items())
    )


def _fetch_start_requests(data, *styles, **options):
    for row in data.starts(*styles):
        yield row, Client(data, **options).fetch(request(row))


def rendered_requests(data):
    for row in data.starts():
        req = request(row)
        url = address(req)
        query = _encode_params(req["params"])
        full_url = f"{url}?{query}" if url and query else url
        yield row["chain_id"], req["method"], url, query, _encode_params(
            req["form"]
        ), full_url


def request_schedule(data):
    def get_host(row):
        return (row["url"] or "").partition("://")[2].partition("/")[0]

    rate_limits = {row["host"]: row for row in data["api_hosts"]}
    for host, rows in group(filter(get_host, data.starts()), get_host).items():
        min_interval_ms, quota = (
            rate_limits.get(host, {}).get(n) or 0
            for n in ("min_interval_ms", "quota_per_minute")
        )
        interval_ms = (
            max(min_interval_ms, math.ceil(60000 / quota) if quota > 0 else 0) or 1001
        )
        for slot, chain_id in enumerate(sorted(row["chain_id"] for row in rows)):
            yield chain_id, host, slot, interval_ms, slot * interval_ms


def single_resources(data):
    for row, result in _fetch_start_requests(data, "single"):
        if result.outcome == "page":
            yield row["chain_id"], result.status, get_header(
                result.row, "content-type"
            ), len(result.text), result.text


def fetched_rows(data):
    for row, result in _fetch_start_requests(data):
        status = next(
            (
                attempt.status
                for attempt in result.tries[::-1]
                if attempt.status is not None
            ),
            None,
        )
        input_values = (row[name] for name in ("chain_id", "style", "url", "endpoint"))
        yield *input_values, status, len(result.tries), result.text, (
            None if result.outcome == "page" else "unanswered"
        )


def packed_downloads(data):
    for row, result in _fetch_start_requests(data, "single", "csv", unpack=False):
        if result.outcome == "page":
            encoding = get_header(result.row, "content-encoding")
            decompressed = decompress_body(result.row)
            yield (
                row["chain_id"],
                encoding if encoding in ("gzip", "deflate") else "none",
                len(result.body),
                hashlib.sha256(result.body).hexdigest(),
                *(
                    (None, None)
                    if decompressed is None
                    else (len(decompressed), decompressed.decode("utf-8", "replace"))
                ),
            )


def probe_endpoints(data):
    for row in data.starts():
        attempt = Client(data, redirects=3, connect_ms=5000, read_ms=3000).attempt(
            request(row)
        )
        yield row[
            "chain_id"
        ], attempt.verdict, attempt.hops, attempt.final_url, attempt.status, attempt.text


def successful_answers(data):
    for row in data.starts():
        attempt = Client(data).attempt(request(row))
        if attempt.outcome == "page":
            yield row["chain_id"], attempt.status, attempt.text


def replay_dead_letters(data):
    for row in data.starts():
        client = Client(data)
        initial = client.attempt(request(row))
        retry = client.attempt(request(row))
        if initial.outcome != "page":
            yield row[
                "chain_id"
            ], initial.status, retry.status, retry.text is not None, retry.text


def next_offset_requests(data):
    for row, result in _fetch_start_requests(data, "offset"):
        count = len(records(result.text) or [])
        total = integer(token(result.text, "$.total"))
        offset = integer(result.sent["params"].get("offset"))
        if count and None not in (offset, total) and offset + count < total:
            params = {**result.sent["params"], "offset": str(offset + count)}
            param_pairs = [f"{name}={value}" for name, value in sorted(params.items())]
            input_values = row["chain_id"], row["url"], row["endpoint"]
            yield *input_values, result.sent["method"], params["offset"], param_pairs


def csv_titles(data):
    for row, result in _fetch_start_requests(data, "csv"):
        text = (result.text or "").removeprefix("\ufeff")
        header, *csv_rows = [
            values for values in csv.reader(io.StringIO(text, newline="")) if values
        ] or [[]]
        for row_number, values in enumerate(csv_rows, start=1):
            if len(values) == len(header):
                code, name, kind, score, members = (
                    values[header.index(field)] or None if field in header else None
                    for field in ("code", "name", "kind", "score", "members")
                )
                score = (
                    float(score)
                    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", score or "")
                    else None
                )
                yield row["chain_id"], row_number, code, name, kind, score, integer(
                    members
                )


def _download_export(data, row):
    client = Client(data)

    def fetch_text(endpoint):
        req = request(row, method="GET", endpoint=endpoint, params=None, form=None)
        return None if endpoint == "null" else client.fetch(req).text

    poll_endpoint = token(client.fetch(request(row)).text, "$.poll")
    status_body = fetch_text(poll_endpoint)
    while token(status_body, "$.state") == "running":
        status_body = fetch_text(poll_endpoint)
    return (
        fetch_text(token(status_body, "$.file"))
        if token(status_body, "$.state") == "done"
        else None
    )


def exported_titles(data):
    for row in data.starts("export"):
        for line_number, line in enumerate(
            (_download_export(data, row) or "").split("\n"), start=1
        ):
            if (t := title(parse(line))).valid:
                yield row[
                    "chain_id"
                ], line_number, t.code, t.name, t.score, t.updated_at
