"""Pagination, retry and connection settings for a scan."""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass, field, replace

from restframe.protocol.messages import CURSOR_LOCATIONS, ENCODINGS
from restframe.protocol.tokens import MISSING, add_step, parse_integer, parse_path

_NUMERIC_OPERATORS = {
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}
_STRING_OPERATORS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "contains": operator.contains,
    "matches": lambda token, pattern: re.fullmatch(pattern, token) is not None,
    "present": lambda token, _: token not in ("", MISSING),
}
CONDITION_OPERATORS = (*_STRING_OPERATORS, *_NUMERIC_OPERATORS, "found")
ADVANCE_MODES = ("increment", "token_plus", "token", "computed", "repeat")
ON_ERROR = ("fail", "drop", "keep")


@dataclass(frozen=True)
class Paging:
    """A declarative pagination rule that can be loaded from options, a file or a table.

    The token is the text of the JSON value at ``token_path``, or ``null`` if there is none.
    Pagination continues while the token satisfies ``test``:

    - ``eq``, ``ne``, ``contains`` and ``matches`` (a full regular expression match) compare it
      with ``operand`` as text;
    - ``lt``, ``le``, ``gt`` and ``ge`` compare integers, and are false for non-integer tokens;
    - ``present`` requires a token that is neither empty nor ``null``;
    - ``found`` requires any value other than a JSON null.

    ``advance`` determines the next cursor: the current cursor plus ``step`` (``increment``), the
    token plus ``step`` (``token_plus``), the ``token`` itself, or ``template`` with the current
    cursor substituted for its first ``{cursor}`` (``computed``). The cursor replaces the endpoint,
    or the ``cursor_name`` entry of the map named by ``cursor_in``. ``repeat`` needs no cursor and
    resends the same request.
    """

    token_path: str = "$"
    test: str = "present"
    operand: str = ""
    advance: str = "token"
    step: int = 1
    template: str = "{cursor}"
    cursor_in: str = "params"
    cursor_name: str | None = None

    def __post_init__(self) -> None:
        parse_path(self.token_path)
        require_choice("test", self.test, CONDITION_OPERATORS)
        require_choice("advance", self.advance, ADVANCE_MODES)
        require_choice("cursor_in", self.cursor_in, CURSOR_LOCATIONS)
        if (
            self.cursor_in != "endpoint"
            and self.cursor_name is None
            and self.advance != "repeat"
        ):
            raise ValueError(f"a cursor in {self.cursor_in} needs a cursor_name")
        if self.test in _NUMERIC_OPERATORS and parse_integer(self.operand) is None:
            raise ValueError(f"the test {self.test} needs an integer operand")
        if self.test == "matches" and not is_pattern(self.operand):
            raise ValueError(
                "the test matches needs a regular expression as its operand"
            )

    def passes(self, token: str | None) -> bool:
        """Return whether ``token`` indicates that there is a next page."""
        if self.test == "found":
            return token is not None
        if self.test in _NUMERIC_OPERATORS:
            number = parse_integer(token)
            return number is not None and _NUMERIC_OPERATORS[self.test](
                number, int(self.operand)
            )
        return _STRING_OPERATORS[self.test](
            MISSING if token is None else token, self.operand
        )

    def next_cursor(self, current_cursor: str | None, token: str | None) -> str | None:
        """Return the cursor to send next, or None if a required integer is missing or invalid."""
        match self.advance:
            case "increment":
                return add_step(current_cursor, self.step)
            case "token_plus":
                return add_step(token, self.step)
            case "token":
                return MISSING if token is None else token
            case "computed":
                return self.template.replace("{cursor}", current_cursor or "", 1)
        return current_cursor


@dataclass(frozen=True)
class Policy:
    """Limits, retries and delays for one chain or lookup. A limit of None, or a timeout of 0, means unlimited.

    ``max_requests`` limits all attempts of a chain, ``max_pages`` its successful ones, and
    ``max_tries`` the attempts per request. Only ``retry_statuses`` are retried; by default
    every failed status is. ``pause_ms`` follows each attempt, and ``retry_wait_ms`` is added to it
    after a failure. ``compress`` applies to the form body, and ``decompress`` to the response body.
    """

    max_requests: int | None = None
    max_pages: int | None = None
    max_tries: int | None = 4
    retry_statuses: tuple[int, ...] | None = None
    pause_ms: int = 0
    retry_wait_ms: int = 1000
    max_redirects: int = 0
    connect_timeout_ms: int = 10_000
    read_timeout_ms: int = 60_000
    compress: str = "none"
    decompress: bool = True

    def __post_init__(self) -> None:
        require_choice("compress", self.compress, ("none", *ENCODINGS))
        limits = (self.max_requests, self.max_pages, self.max_tries)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("max_requests, max_pages and max_tries must be at least 1")
        durations_ms = (
            self.pause_ms,
            self.retry_wait_ms,
            self.connect_timeout_ms,
            self.read_timeout_ms,
        )
        if min(*durations_ms, self.max_redirects) < 0:
            raise ValueError("waits, timeouts and max_redirects must not be negative")


@dataclass(frozen=True)
class Connection:
    """Proxy and TLS settings for a live API. Certificates and keys are PEM files that executors can read."""

    proxy: str | None = field(default=None, repr=False)
    verify_tls: bool = True
    ca_bundle: str | None = None
    client_cert: str | None = None
    client_key: str | None = None
    client_key_password: str | None = field(default=None, repr=False)
    ciphers: tuple[str, ...] | None = None
    tls_versions: tuple[str, ...] | None = None

    def filled_from(self, fallback: Connection) -> Connection:
        """Return a copy that uses ``fallback`` for every setting left at its default."""
        defaults = vars(Connection())
        return replace(
            fallback,
            **{
                name: value
                for name, value in vars(self).items()
                if value != defaults[name]
            },
        )


def is_pattern(text: str) -> bool:
    """Return whether ``text`` is a valid regular expression for the ``matches`` operator."""
    try:
        re.compile(text)
    except (re.error, OverflowError, RecursionError):
        return False
    return True


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ValueError if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
