"""Sending requests from a task: the HTTP transport, and the loop that takes one chain to its end."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import urllib3
from urllib3 import exceptions

from restframe.protocol.chain import Attempt, Chain, Position
from restframe.protocol.messages import (
    ENCODINGS,
    Response,
    Request,
    encode_form,
    origin_of,
    compress_body,
    unpack,
)
from restframe.protocol.routes import ConnectionConfigError, open_pool
from restframe.protocol.settings import Connection, Paging, Policy
from restframe.protocol.tokens import read_token


class Transport(ABC):
    """Answers requests one at a time."""

    def begin_chain(self) -> None:
        """Forget whatever belongs to the previous chain."""

    @abstractmethod
    def send(
        self, url: str, request: Request, policy: Policy, connection: Connection
    ) -> Response:
        """Send the method and maps of ``request`` to ``url``."""

    def pause(self, milliseconds: int) -> None:
        """Let that much time pass before the next request, if the other side is a real API."""

    def close(self) -> None:
        """Release connections and files."""


TransportFactory = Callable[[], Transport]


class Exchange(NamedTuple):
    """An attempt with its answer's headers and, for a page, its bytes and text."""

    attempt: Attempt
    response_headers: dict[str, str] | None
    body: bytes | None
    value: str | None


@dataclass(frozen=True)
class Scan:
    """Everything needed to read one chain."""

    request: Request
    paging: Paging | None = None
    policy: Policy = Policy()
    connection: Connection = Connection()

    def start(self) -> Position:
        """Return the position before the first request."""
        paging = self.paging
        return Position(
            paging and self.request.cursor(paging.cursor_in, paging.cursor_name)
        )

    def run(
        self,
        transport: Transport,
        at: Position | None = None,
        *,
        paced_alone: bool = False,
    ) -> Iterator[Exchange]:
        """Make attempts until the chain ends, moving ``at`` along. Nothing is fetched ahead.

        The pause after the last attempt holds back the transport's next chain, unless this one is ``paced_alone``.
        """
        paging, policy = self.paging, self.policy
        if at is None:
            transport.begin_chain()
            at = self.start()
        chain = Chain(self.request.url, self.request.endpoint, paging, policy, at)
        while not at.end:
            answer = self._send(chain, transport)
            body = text = token = None
            if answer.status and 200 <= answer.status < 300:
                encoding = (answer.headers or {}).get("content-encoding")
                body = (
                    unpack(answer.body, encoding) if policy.decompress else answer.body
                )
            if body is not None:
                text = body.decode(errors="replace")
                token = paging and read_token(text, paging.token_path)
            attempt = chain.receive(answer, body is None, token)
            if attempt.outcome != "redirect":
                if not (paced_alone and attempt.end):
                    transport.pause(attempt.pause_ms)
                page = (body, text) if attempt.outcome == "page" else (None, None)
                yield Exchange(attempt, answer.headers, *page)

    def _send(self, chain: Chain, transport: Transport) -> Response:
        if not chain.target:
            return Response()
        request = self.request
        if chain.entry is not None:
            request = request.with_entry(
                self.paging.cursor_in, self.paging.cursor_name, chain.entry
            )
        return transport.send(chain.target, request, self.policy, self.connection)


class HttpTransport(Transport):
    """Real HTTP with pooled connections. It keeps no cookies, so chains share no credentials."""

    def __init__(self) -> None:
        self._pools: dict[Connection, urllib3.PoolManager] = {}
        self._origin: str | None = None
        self._not_before: dict[str | None, float] = {}

    def send(
        self, url: str, request: Request, policy: Policy, connection: Connection
    ) -> Response:
        """Send one request. Errors become a fixed word, as their text may quote credentials."""
        self._origin = origin_of(url)
        time.sleep(max(0.0, self._not_before.pop(self._origin, 0.0) - time.monotonic()))
        try:
            if connection not in self._pools:
                self._pools[connection] = self.open_pool(connection)
        except ConnectionConfigError:
            return Response(problem="bad_connection_settings")
        try:
            return _exchange(self._pools[connection], url, request, policy)
        except (exceptions.HTTPError, OSError, ValueError) as error:
            return Response(problem=_classify_error(error))

    def open_pool(self, connection: Connection) -> urllib3.PoolManager:
        """Create the connection pool for one route."""
        return open_pool(connection)

    def pause(self, milliseconds: int) -> None:
        """Delay the next request to the same origin; a task's last attempt is followed by no wait."""
        self._not_before[self._origin] = time.monotonic() + milliseconds / 1000

    def close(self) -> None:
        """Close all pooled connections."""
        for pool in self._pools.values():
            pool.clear()


def _exchange(
    pool: urllib3.PoolManager, url: str, request: Request, policy: Policy
) -> Response:
    if request.params:
        url += ("&" if "?" in url else "?") + encode_form(request.params)
    headers = urllib3.HTTPHeaderDict({"accept-encoding": ", ".join(ENCODINGS)})
    body = None
    if request.form:
        body = encode_form(request.form).encode()
        headers["content-type"] = "application/x-www-form-urlencoded"
        if policy.compress in ENCODINGS:
            body = compress_body(body, policy.compress)
            headers["content-encoding"] = policy.compress
    if request.cookies:
        headers["cookie"] = "; ".join(
            f"{name}={text}" for name, text in request.cookies.items()
        )
    headers.update(request.headers)

    started = time.monotonic()
    response = pool.urlopen(
        request.method,
        url,
        body=body,
        headers={name: text.encode() for name, text in headers.items()},
        timeout=urllib3.Timeout(
            connect=policy.connect_timeout_ms / 1000 or None,
            read=policy.read_timeout_ms / 1000 or None,
        ),
        redirect=False,
        retries=False,
        decode_content=False,
    )
    # The read timeout limits each silence on the socket, not the whole of a long download.
    elapsed_ms = int((time.monotonic() - started) * 1000)
    read_ms = min(elapsed_ms, policy.read_timeout_ms or elapsed_ms)
    received = {name.lower(): text for name, text in response.headers.itermerged()}
    return Response(
        response.status,
        None,
        read_ms,
        received.get("location"),
        received,
        response.data or b"",
    )


def _classify_error(error: Exception) -> str:
    kinds = (
        (exceptions.NewConnectionError, "no_answer"),
        (exceptions.ConnectTimeoutError, "connect_timeout"),
        (exceptions.ReadTimeoutError, "read_timeout"),
        (exceptions.SSLError, "tls_error"),
        (exceptions.ProxyError, "proxy_error"),
        (ValueError, "bad_request"),
    )
    return next((name for kind, name in kinds if isinstance(error, kind)), "no_answer")
