"""Reference implementations that validate scan configurations and run the scans sequentially."""

import operator
import re

from tests.bruteforce.basics import (
    NOT_JSON,
    Client,
    address,
    group,
    integer,
    parse,
    increment_token,
    titles,
    token,
    whole,
)

_STRING_DEFAULTS = {
    "requestMethod": "GET",
    "endpoint": "",
    "compress": "none",
    "proxyHost": None,
}
_BOOLEAN_DEFAULTS = {"autoDecompress": True, "verifySslCerts": True}
_MAP_OPTIONS = (
    "params",
    "headers",
    "data",
    "cookies",
    "sslContext",
    "paginator",
    "paginatorAttr",
)
_INTEGER_DEFAULTS = {
    "numValues": 2147483647,
    "numPartitions": 200,
    "waitMili": 1001,
    "waitChanSec": 10,
    **dict.fromkeys(
        ("proxyPort", "maxRedirects", "connectTimeoutMili", "readTimeoutMili"), 0
    ),
}
_COMPARISON_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def _parse_condition(text):
    if match := re.fullmatch(r'([=!])= "([^"\\]*)"', text):
        return lambda value: (value == match[2]) == (match[1] == "=")
    if match := re.fullmatch(r'\.contains\("([^"\\]*)"\)', text):
        return lambda value: match[1] in value
    if match := re.fullmatch(r'\.matches\("([^"\\]*)"\)', text):
        try:
            return re.compile(match[1]).fullmatch
        except re.error:
            return None
    if (match := re.fullmatch(r"\.toLong (>=?|<=?) (.*)", text)) and integer(
        match[2]
    ) is not None:
        compare = _COMPARISON_OPERATORS[match[1]]
        return lambda value: integer(value) is not None and compare(
            int(value), int(match[2])
        )
    return None


def check(row):
    """Return the row's configuration with defaults applied, or an error code if it is invalid."""
    if not row["url"]:
        return "no_url"
    raw_conf = parse(row["conf"])
    if not isinstance(raw_conf, dict):
        return "bad_json"
    conf = {
        **_STRING_DEFAULTS,
        **_BOOLEAN_DEFAULTS,
        **_INTEGER_DEFAULTS,
        **{name: {} for name in _MAP_OPTIONS},
    }
    conf.update({name: value for name, value in raw_conf.items() if value is not None})
    if not all(isinstance(conf[name], dict) for name in _MAP_OPTIONS):
        return "bad_type"
    conf.update(
        {m: {k: v for k, v in conf[m].items() if v is not None} for m in _MAP_OPTIONS}
    )
    string_values = [conf[name] for name in _STRING_DEFAULTS] + [
        v for name in _MAP_OPTIONS for v in conf[name].values()
    ]
    if not (
        all(isinstance(value, str | None) for value in string_values)
        and all(isinstance(conf[name], bool) for name in _BOOLEAN_DEFAULTS)
        and all(
            whole(conf[name]) is not None and conf[name] >= 0
            for name in _INTEGER_DEFAULTS
        )
    ):
        return "bad_type"
    if not 1 <= conf["numPartitions"] <= conf["numValues"]:
        return "bad_budget"
    if paginator := conf["paginator"]:
        path_pattern = r"\$(\.\w+|\['[^']*'\]|\[-?\d+\])*(\.length\(\))?"
        condition = _parse_condition(paginator.get("validationFilter", ""))
        if not condition or not re.fullmatch(path_pattern, paginator.get("key", "$")):
            return "bad_filter"
        cursor_conf = conf["paginatorAttr"]
        if not (
            cursor_conf.get("type") in ("increment", "value_inc", "value", "eval")
            and cursor_conf.get("reqLocation")
            in ("params", "headers", "data", "cookies", "endpoint")
            and "attrName" in cursor_conf
            and integer(cursor_conf.get("incStep", "1")) is not None
            and re.fullmatch(r'|\+ "[^"\\]*"', cursor_conf.get("eval", ""))
        ):
            return "bad_cursor"
    return conf


def _rule(conf):
    if not conf["paginator"]:
        return "params", None, lambda _: False, None
    path = conf["paginator"].get("key", "$")
    cursor_conf = conf["paginatorAttr"]
    condition = _parse_condition(conf["paginator"]["validationFilter"])
    step = int(cursor_conf.get("incStep", 1))
    advance_by_type = {
        "increment": lambda cursor, _: increment_token(cursor, step),
        "value_inc": lambda _, text: increment_token(token(text, path), step),
        "value": lambda _, text: token(text, path),
        "eval": lambda cursor, _: (cursor or "") + cursor_conf.get("eval", "")[3:-1],
    }
    location = cursor_conf["reqLocation"].replace("data", "form")
    return (
        location,
        cursor_conf["attrName"],
        lambda text: condition(token(text, path)),
        advance_by_type[cursor_conf["type"]],
    )


def _run_scans(data):
    for row in data["scan_configs"]:
        conf = check(row)
        if isinstance(conf, str):
            continue
        start_request = {
            "url": row["url"],
            "endpoint": conf["endpoint"],
            "method": conf["requestMethod"],
            "params": conf["params"],
            "headers": conf["headers"],
            "form": conf["data"],
            "cookies": {k: v.removeprefix(k + "=") for k, v in conf["cookies"].items()},
        }
        client_options = (
            "maxRedirects",
            "connectTimeoutMili",
            "readTimeoutMili",
            "autoDecompress",
        )
        client = Client(data, *(conf[name] for name in client_options))
        results = client.follow(start_request, *_rule(conf), budget=conf["numValues"])
        yield row["scan_id"], conf, [
            attempt for result in results for attempt in result.tries
        ], client.end


def _proxy_address(conf):
    host, port = conf["proxyHost"], conf["proxyPort"]
    return f"{host}:{port}" if host is not None and port else None


def _page_bodies(attempts):
    return [attempt.text for attempt in attempts if attempt.outcome == "page"]


def validate_configs(data):
    output_options = (
        "requestMethod",
        "endpoint",
        "numPartitions",
        "numValues",
        "waitMili",
        "maxRedirects",
    )
    for row in data["scan_configs"]:
        conf = check(row)
        if isinstance(conf, str):
            yield row["scan_id"], conf, *[None] * 9
            continue
        compression = conf["compress"].lower()
        yield (
            row["scan_id"],
            None,
            *(conf[name] for name in output_options),
            compression if compression in ("gzip", "deflate") else "none",
            _proxy_address(conf),
            conf["paginatorAttr"]["type"] if conf["paginator"] else None,
        )


def configured_pages(data):
    for scan_id, _, attempts, _ in _run_scans(data):
        yield from (
            (scan_id, index, text) for index, text in enumerate(_page_bodies(attempts))
        )


def request_audit(data):
    for scan_id, _, attempts, _ in _run_scans(data):
        for attempt_number, attempt in enumerate(attempts, start=1):
            params = [
                f"{name}={value}"
                for name, value in sorted(attempt.sent["params"].items())
            ]
            names = (
                sorted(attempt.sent[field]) for field in ("headers", "form", "cookies")
            )
            yield scan_id, attempt_number, attempt.sent["method"], address(
                attempt.sent
            ), params, *names, attempt.status


def paced_attempts(data):
    for scan_id, conf, attempts, _ in _run_scans(data):
        start_ms = 0
        for attempt_number, attempt in enumerate(attempts, start=1):
            delay_ms = conf["waitMili"] * (2 if attempt.outcome == "failed" else 1)
            yield scan_id, attempt_number, attempt.outcome, start_ms, delay_ms
            start_ms += attempt.ms + delay_ms


def scan_outcomes(data):
    for row in data["scan_configs"]:
        if isinstance(check(row), str):
            yield row["scan_id"], "unusable", 0, 0, 0, 0, None
    for scan_id, _, attempts, stop_reason in _run_scans(data):
        bodies = _page_bodies(attempts)
        failed_count = sum(attempt.outcome == "failed" for attempt in attempts)
        last_is_json = parse(bodies[-1]) is not NOT_JSON if bodies else None
        yield scan_id, stop_reason, len(attempts), failed_count, len(bodies), sum(
            map(len, bodies)
        ), last_is_json


def scans_by_route(data):
    for scan_id, conf, attempts, stop_reason in _run_scans(data):
        tls = conf["sslContext"]
        cert_paths = tls.get("trustMaterial"), tls.get("identityMaterial")
        tls_options = (
            tls[n].split("::") if n in tls else None for n in ("protocols", "ciphers")
        )
        # None of the certificate files in the test data exist, so any configured path is an error.
        checks = zip(
            ("bad_trust_store", "bad_client_certificate", "bad_proxy"),
            (*cert_paths, _proxy_address(conf) == ":1"),
        )
        error = next((name for name, failed in checks if failed), None)
        result = (
            (0, 0, "unusable_route")
            if error
            else (len(attempts), len(_page_bodies(attempts)), stop_reason)
        )
        yield scan_id, _proxy_address(conf), conf[
            "verifySslCerts"
        ], *cert_paths, *tls_options, error, *result


def ingest_titles(data):
    valid_titles = [
        title
        for scan_id, index, text in configured_pages(data)
        for title in titles(text, scan_id=scan_id, page_index=index)
        if title.valid
    ]
    for code, versions in group(valid_titles, lambda title: title.code).items():
        t = max(
            versions, key=lambda t: (t.updated_at, t.scan_id, t.page_index, t.position)
        )
        yield code, t.name, t.kind, t.score, t.members, t.updated_at, t.deleted, t.scan_id, len(
            versions
        )
