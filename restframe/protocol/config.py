"""The JSON configuration of a scan: its schema, and a single-file parser for the ``rest`` source.

``restframe.operators.configs`` uses the same definitions to parse whole tables of configurations.
Filters and cursor expressions look like code, but are only matched against fixed patterns, never executed.
"""

from __future__ import annotations

import json
import re

from restframe.protocol.client import Scan
from restframe.protocol.messages import ENCODINGS, Request
from restframe.protocol.settings import Connection, Paging, Policy
from restframe.protocol.tokens import MAX_LONG, parse_integer

# The fields of a configuration, each with its type and default.
FIELDS = {
    "requestMethod": (str, "GET"),
    "endpoint": (str, ""),
    "params": (dict, {}),
    "headers": (dict, {}),
    "data": (dict, {}),
    "cookies": (dict, {}),
    "paginator": (dict, {}),
    "paginatorAttr": (dict, {}),
    "numValues": (int, 2147483647),
    "numPartitions": (int, 200),
    "waitMili": (int, 1001),
    "waitChanSec": (int, 10),
    "connectTimeoutMili": (int, 0),
    "readTimeoutMili": (int, 0),
    "maxRedirects": (int, 0),
    "compress": (str, "none"),
    "autoDecompress": (bool, True),
    "proxyHost": (str, None),
    "proxyPort": (int, 0),
    "verifySslCerts": (bool, True),
    "sslContext": (dict, {}),
}

# Mappings from configuration keywords to internal settings.
CONDITION_OPERATORS = {
    "==": "eq",
    "!=": "ne",
    "contains": "contains",
    "matches": "matches",
    "<": "lt",
    "<=": "le",
    ">": "gt",
    ">=": "ge",
}
ADVANCE_MODES = {
    "increment": "increment",
    "value_inc": "token_plus",
    "value": "token",
    "eval": "computed",
}
CURSOR_LOCATION_MAP = {
    "params": "params",
    "headers": "headers",
    "data": "form",
    "cookies": "cookies",
    "endpoint": "endpoint",
}
TLS_STRING_FIELDS = {
    "trustMaterial": "ca_bundle",
    "identityMaterial": "client_cert",
    "identityPassword": "client_key_password",
}
TLS_LIST_FIELDS = {"ciphers": "ciphers", "protocols": "tls_versions"}
LIST_SEPARATOR = "::"

# The validationFilter patterns, each capturing an operator and operand, and the eval pattern.
FILTER_PATTERNS = (
    r'(==|!=) "([^"\\]*)"',
    r'\.(contains|matches)\("([^"\\]*)"\)',
    r"\.toLong ([<>]=?) ([+-]?[0-9]+)",
)
SUFFIX_PATTERN = r'(?:\+ "([^"\\]*)")?'


def read_config(config_json: str) -> Scan:
    """Parse a JSON configuration into a scan without a base URL; raise ValueError if it is invalid."""
    config = _validate_fields(json.loads(config_json))
    if not 1 <= config["numPartitions"] <= config["numValues"]:
        raise ValueError("numPartitions must be from 1 to numValues")
    cookies = {
        name: value.removeprefix(f"{name}=")
        for name, value in config["cookies"].items()
    }
    request_maps = config["params"], config["headers"], config["data"], cookies
    compression = config["compress"].lower()
    return Scan(
        Request(None, config["endpoint"], config["requestMethod"], *request_maps),
        (
            _parse_paging(config["paginator"], config["paginatorAttr"])
            if config["paginator"]
            else None
        ),
        Policy(
            max_requests=config["numValues"],
            max_tries=None,
            pause_ms=config["waitMili"],
            retry_wait_ms=config["waitMili"],
            max_redirects=config["maxRedirects"],
            connect_timeout_ms=config["connectTimeoutMili"],
            read_timeout_ms=config["readTimeoutMili"],
            compress=compression if compression in ENCODINGS else "none",
            decompress=config["autoDecompress"],
        ),
        _parse_connection(config),
    )


def _validate_fields(raw_config: object) -> dict:
    if not isinstance(raw_config, dict):
        raise ValueError("a configuration must be a JSON object")
    config = {}
    for name, (expected_type, default) in FIELDS.items():
        value = raw_config.get(name)
        if isinstance(value, dict):
            value = {key: item for key, item in value.items() if item is not None}
        if value is not None and not _has_type(value, expected_type):
            raise ValueError(f"the configuration field {name} has the wrong type")
        config[name] = default if value is None else value
    return config


def _has_type(value: object, expected_type: type) -> bool:
    if type(value) is not expected_type:
        return False
    if expected_type is dict:
        return all(isinstance(item, str) for item in value.values())
    return expected_type is not int or 0 <= value <= MAX_LONG


def _parse_paging(paginator: dict[str, str], cursor_config: dict[str, str]) -> Paging:
    matches = (
        re.fullmatch(pattern, paginator.get("validationFilter", ""))
        for pattern in FILTER_PATTERNS
    )
    condition = next(filter(None, matches), None)
    if not condition:
        raise ValueError("paginator needs a validationFilter of a supported form")
    advance = ADVANCE_MODES.get(cursor_config.get("type"))
    location = CURSOR_LOCATION_MAP.get(cursor_config.get("reqLocation"))
    step = parse_integer(cursor_config.get("incStep", "1"))
    suffix = re.fullmatch(SUFFIX_PATTERN, cursor_config.get("eval", ""))
    if None in (advance, location, step, suffix, cursor_config.get("attrName")):
        raise ValueError(
            "paginatorAttr lacks an entry, or has one of an unsupported form"
        )
    return Paging(
        token_path=paginator.get("key", "$"),
        test=CONDITION_OPERATORS[condition[1]],
        operand=condition[2],
        advance=advance,
        step=step,
        template="{cursor}" + (suffix[1] or ""),
        cursor_in=location,
        cursor_name=cursor_config["attrName"],
    )


def _parse_connection(config: dict) -> Connection:
    tls = config["sslContext"]
    host = config["proxyHost"]
    port = config["proxyPort"]
    tls_lists = {key: tuple(value.split(LIST_SEPARATOR)) for key, value in tls.items()}
    return Connection(
        proxy=f"http://{host}:{port}" if host is not None and port else None,
        verify_tls=config["verifySslCerts"],
        **{name: tls.get(key) for key, name in TLS_STRING_FIELDS.items()},
        **{name: tls_lists.get(key) for key, name in TLS_LIST_FIELDS.items()},
    )
