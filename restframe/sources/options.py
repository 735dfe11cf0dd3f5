"""Option parsing and validation for the ``rest`` data source."""

from __future__ import annotations

import hashlib
import json
import pkgutil
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace

from restframe.protocol.client import Exchange, HttpTransport, Scan, Transport
from restframe.protocol.config import read_config
from restframe.protocol.messages import MAP_FIELDS, Request
from restframe.protocol.settings import ON_ERROR, Connection, Paging, require_choice
from restframe.protocol.tokens import parse_integer
from restframe.storage import read_file

FAILURE_OUTCOMES = ("gave_up", "unanswered", "bad_cursor")


class RequestFailed(RuntimeError):
    """Raised when a pagination chain fails before reaching its last page."""


def _parse_bool(text: str) -> bool:
    require_choice("a switch", text.lower(), ("true", "false"))
    return text.lower() == "true"


def _count(text: str) -> int:
    if int(text) < 1:
        raise ValueError("a count must be at least 1")
    return int(text)


def _words(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(",") if item.strip())


def _parse_map(text: str) -> dict[str, str]:
    entries = json.loads(text)
    if not isinstance(entries, dict):
        raise ValueError("a map must be a JSON object")
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in entries.items()
        if value is not None
    }


def _parse_max_tries(retries: str) -> int | None:
    return None if retries == "unlimited" else int(retries) + 1


# Each mapping is option name -> (target field, value parser).
_REQUEST_OPTIONS = {
    "endpoint": ("endpoint", str),
    "method": ("method", str),
    **{name: (name, _parse_map) for name in MAP_FIELDS},
}
_PAGING_OPTIONS = {
    "tokenPath": ("token_path", str),
    "continueOp": ("test", str),
    "continueValue": ("operand", str),
    "advance": ("advance", str),
    "step": ("step", int),
    "cursorTemplate": ("template", str),
    "cursorIn": ("cursor_in", str),
    "cursorName": ("cursor_name", str),
}
_POLICY_OPTIONS = {
    "maxRequests": ("max_requests", _count),
    "maxPages": ("max_pages", _count),
    "maxRetries": ("max_tries", _parse_max_tries),
    "retryStatuses": ("retry_statuses", lambda text: tuple(map(int, _words(text)))),
    "minIntervalMs": ("pause_ms", int),
    "retryWaitMs": ("retry_wait_ms", int),
    "maxRedirects": ("max_redirects", int),
    "connectTimeoutMs": ("connect_timeout_ms", int),
    "readTimeoutMs": ("read_timeout_ms", int),
    "compress": ("compress", str.lower),
    "decompress": ("decompress", _parse_bool),
}
_CONNECTION_OPTIONS = {
    "proxy": ("proxy", str),
    "verifyTls": ("verify_tls", _parse_bool),
    "caBundle": ("ca_bundle", str),
    "clientCert": ("client_cert", str),
    "clientKey": ("client_key", str),
    "clientKeyPassword": ("client_key_password", str),
    "ciphers": ("ciphers", _words),
    "tlsVersions": ("tls_versions", _words),
}
_READ_OPTIONS = {
    "onError": ("on_error", str),
    "includeMetadata": ("include_metadata", _parse_bool),
    "numPages": ("num_pages", _count),
    "numPartitions": ("num_partitions", _count),
    "replay": ("replay", str),
    "transport": ("transport", str),
    "totalPagesPath": ("total_pages_path", str),
    "progressPath": ("progress_path", str),
    "maxPagesPerTrigger": ("pages_per_trigger", _count),
    "pollIntervalMs": ("poll_interval_ms", int),
}


@dataclass(frozen=True)
class ReadOptions:
    """Validated read options. See the README for the full list."""

    scan: Scan
    on_error: str = "fail"
    include_metadata: bool = False
    num_pages: int | None = None
    num_partitions: int = 200
    replay: str | None = None
    transport: str | None = None
    total_pages_path: str | None = None
    progress_path: str | None = None
    pages_per_trigger: int = 1000
    poll_interval_ms: int | None = None

    def __post_init__(self) -> None:
        require_choice("onError", self.on_error, ON_ERROR)
        paging = self.scan.paging
        policy = self.scan.policy
        increments_cursor = paging is not None and paging.advance == "increment"
        if increments_cursor and parse_integer(self.scan.start().cursor) is None:
            raise ValueError("advance=increment needs an integer as the first cursor")
        if self.num_pages or self.total_pages_path:
            if not increments_cursor:
                raise ValueError("only advance=increment can be read as page ranges")
            if policy.max_requests or policy.max_pages:
                raise ValueError(
                    "the tasks of a split scan cannot share a request or page budget"
                )

    @classmethod
    def parse(cls, options: Mapping[str, str]) -> ReadOptions:
        """Parse options with case-insensitive names. Explicit options override ``configFile``."""
        raw_options = {
            name.lower(): value for name, value in options.items() if value is not None
        }
        config_path = raw_options.get("configfile")
        scan = (
            read_config(read_file(config_path).decode())
            if config_path
            else Scan(Request(None))
        )
        paging = scan.paging
        if overrides := _fields(raw_options, _PAGING_OPTIONS):
            paging = replace(paging, **overrides) if paging else Paging(**overrides)
        scan = Scan(
            replace(scan.request, **_fields(raw_options, _REQUEST_OPTIONS)),
            paging,
            replace(scan.policy, **_fields(raw_options, _POLICY_OPTIONS)),
            replace(scan.connection, **_fields(raw_options, _CONNECTION_OPTIONS)),
        )
        return cls(scan, **_fields(raw_options, _READ_OPTIONS))

    def scan_of(self, url: str | None) -> Scan:
        """Return a copy of the scan for the given base URL."""
        return replace(self.scan, request=replace(self.scan.request, url=url))

    def digest(self, url: str) -> str:
        """Return a hash of the settings that determine which rows a scan of ``url`` produces."""
        settings = {
            **asdict(self.scan_of(url)),
            "connection": None,
            "on_error": self.on_error,
        }
        return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()

    def open_transport(self) -> Transport:
        """Create the configured custom transport, or ``HttpTransport`` by default."""
        return (
            pkgutil.resolve_name(self.transport)()
            if self.transport
            else HttpTransport()
        )

    def reported(self, exchanges: Iterable[Exchange]) -> Iterator[Exchange]:
        """Yield successful pages and apply ``onError`` to chains that end early."""
        for exchange in exchanges:
            attempt = exchange.attempt
            if attempt.end in FAILURE_OUTCOMES and self.on_error == "fail":
                raise RequestFailed(
                    f"page {attempt.page_index} ended its chain: {attempt.problem or attempt.end}, "
                    f"status {attempt.status}, after {attempt.tries} attempt(s)"
                )
            if attempt.outcome == "page" or (attempt.end and self.on_error == "keep"):
                yield exchange


def connection_options(connection: Connection) -> dict[str, object]:
    """Convert connection settings to data source options."""
    return {
        option: getattr(connection, field)
        for option, (field, _) in _CONNECTION_OPTIONS.items()
    }


def serialize_options(options: Mapping[str, object]) -> dict[str, str]:
    """Serialize option values to strings: dicts and booleans as JSON, lists as comma-separated values."""

    def serialize_value(value: object) -> str:
        if isinstance(value, Mapping | bool):
            return json.dumps(value)
        return (
            ",".join(map(str, value)) if isinstance(value, list | tuple) else str(value)
        )

    return {
        name: serialize_value(value)
        for name, value in options.items()
        if value is not None
    }


def _fields(raw_options: Mapping[str, str], option_specs: Mapping[str, tuple]) -> dict:
    fields = {}
    for option, (field, parser) in option_specs.items():
        if option.lower() in raw_options:
            try:
                fields[field] = parser(raw_options[option.lower()])
            except ValueError:
                raise ValueError(
                    f"the option {option} has a value of the wrong form"
                ) from None
    return fields
