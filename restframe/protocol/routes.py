"""Validating proxy and TLS settings and building connection pools from them."""

from __future__ import annotations

import os
import re
import ssl
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import lru_cache

import certifi
import urllib3

from restframe.protocol.settings import Connection

# Rewrite rules from standard (IANA) cipher suite names to OpenSSL names, for TLS 1.2 and earlier.
_OPENSSL_NAME_REWRITES = (
    (r"^(TLS|SSL)_(RSA_WITH_)?|WITH_|_CBC", ""),
    (r"(AES|ARIA|CAMELLIA)_([0-9]+)", r"\1\2"),
    ("POLY1305_SHA256", "POLY1305"),
    ("CCM_8", "CCM8"),
    ("_", "-"),
)
_VERSIONS = ("TLSv1", "TLSv1.1", "TLSv1.2", "TLSv1.3")
_CONTEXTS_LOCK = threading.Lock()


class ConnectionConfigError(ValueError):
    """Connection settings cannot be applied. The message is a fixed error code, so it leaks no credentials."""


class _TlsVersionCheckMixin:
    """Rejects unlisted TLS versions before any request, since OpenSSL negotiates a range and ignores gaps."""

    def do_handshake(self, *args) -> None:
        super().do_handshake(*args)
        if self.version() not in self.context.versions:
            raise ssl.SSLError("the peer chose a protocol that is not listed")


class _VersionCheckedSocket(_TlsVersionCheckMixin, ssl.SSLSocket):
    pass


class _VersionCheckedSSLObject(_TlsVersionCheckMixin, ssl.SSLObject):
    pass


class _VersionCheckedContext(ssl.SSLContext):
    sslsocket_class = _VersionCheckedSocket
    sslobject_class = _VersionCheckedSSLObject
    versions = _VERSIONS[2:]


def open_pool(connection: Connection) -> urllib3.PoolManager:
    """Create a connection pool for the given settings. Connections are opened lazily."""
    options = {
        "ssl_context": _shared_context(connection),
        "cert_reqs": ssl.CERT_REQUIRED if connection.verify_tls else ssl.CERT_NONE,
    }
    if not connection.proxy:
        return urllib3.PoolManager(**options)
    with _reraise_as_config_error("bad_proxy"):
        proxy = urllib3.util.parse_url(connection.proxy)
        if not proxy.host:
            raise ValueError
        headers = urllib3.make_headers(proxy_basic_auth=proxy.auth)
        return urllib3.ProxyManager(connection.proxy, proxy_headers=headers, **options)


@lru_cache(maxsize=1024)
def route_problem(connection: Connection) -> str | None:
    """Validate the connection settings on this machine and return an error code, or None if they are valid.

    Error codes: ``bad_trust_store``, ``bad_client_certificate``, ``bad_ciphers``, ``bad_protocols``, ``bad_proxy``.
    """
    try:
        open_pool(connection)
    except ConnectionConfigError as error:
        return str(error)
    return None


def tls_context(connection: Connection) -> ssl.SSLContext:
    """Build the TLS context for a connection: trust store, client certificate, ciphers and versions.

    Ciphers may use standard or OpenSSL names. Python cannot select individual TLS 1.3 suites:
    listing any of them allows that version, and a list without one disables it.
    """
    context = _VersionCheckedContext(ssl.PROTOCOL_TLS_CLIENT)
    with _reraise_as_config_error("bad_trust_store"):
        context.load_verify_locations(connection.ca_bundle or certifi.where())
    if not connection.verify_tls:
        context.check_hostname = False
        context.verify_mode = ssl.CERT_NONE
    if connection.client_cert:
        with _reraise_as_config_error("bad_client_certificate"):
            password = connection.client_key_password or ""
            context.load_cert_chain(
                connection.client_cert, connection.client_key, password
            )
    with _reraise_as_config_error("bad_ciphers"):
        supported_versions = (
            _configure_ciphers(context, connection.ciphers)
            if connection.ciphers
            else _VERSIONS
        )
    with _reraise_as_config_error("bad_protocols"):
        requested_versions = sorted(
            connection.tls_versions or context.versions, key=_VERSIONS.index
        )
        context.versions = [
            name for name in requested_versions if name in supported_versions
        ]
        tls_versions = [
            ssl.TLSVersion[name.replace(".", "_")] for name in context.versions
        ]
        context.minimum_version, context.maximum_version = (
            tls_versions[0],
            tls_versions[-1],
        )
    return context


def _shared_context(connection: Connection) -> ssl.SSLContext:
    """Return a cached TLS context, rebuilding it when a certificate or key file changes.

    Loading certificates is slow, so the context is shared across threads and proxies.
    """
    pem_paths = filter(
        None, (connection.ca_bundle, connection.client_cert, connection.client_key)
    )
    with _CONTEXTS_LOCK:
        return _cached_context(
            replace(connection, proxy=None), tuple(map(_modified_at, pem_paths))
        )


@lru_cache(maxsize=64)
def _cached_context(
    connection: Connection, file_times: tuple[int | None, ...]
) -> ssl.SSLContext:
    return tls_context(connection)


def _modified_at(path: str) -> int | None:
    try:
        return os.stat(path).st_mtime_ns
    except (OSError, ValueError):
        return None


def _configure_ciphers(
    context: ssl.SSLContext, cipher_names: tuple[str, ...]
) -> tuple[str, ...]:
    """Restrict the context to the given ciphers and return the TLS versions they support."""
    tls13_ciphers = {
        cipher["name"]
        for cipher in context.get_ciphers()
        if cipher["protocol"] == _VERSIONS[-1]
    }
    pre_tls13_ciphers = [name for name in cipher_names if name not in tls13_ciphers]
    for pattern, replacement in _OPENSSL_NAME_REWRITES:
        pre_tls13_ciphers = [
            re.sub(pattern, replacement, name) for name in pre_tls13_ciphers
        ]
    if not pre_tls13_ciphers:
        return _VERSIONS[-1:]
    context.set_ciphers(":".join(pre_tls13_ciphers))
    return _VERSIONS if tls13_ciphers.intersection(cipher_names) else _VERSIONS[:-1]


@contextmanager
def _reraise_as_config_error(problem: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError, LookupError):
        raise ConnectionConfigError(problem) from None
