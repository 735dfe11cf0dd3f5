"""Tests for the live HTTP client. No sockets are opened: TLS runs over in-memory buffers.

All credentials, keys and certificates are dummy test values.
"""

import gzip
import io
import os
import shutil
import ssl
import subprocess
import time
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
import urllib3
from urllib3 import exceptions

from restframe import Connection, Paging, Policy
from restframe.protocol.client import HttpTransport, Scan
from restframe.protocol.messages import Request
from restframe.protocol.routes import route_problem, tls_context
from tests.support import BASE_URL


class StubTransport(HttpTransport):
    """HTTP transport with a stub connection pool that records requests and returns canned responses."""

    def __init__(self, *responses):
        super().__init__()
        self.replies, self.calls = list(responses), []

    def open_pool(self, connection):
        return self

    def urlopen(self, method, url, **options):
        self.calls.append(
            {"method": method, "url": url, "at": time.monotonic(), **options}
        )
        response = self.replies.pop(0)
        if isinstance(response, Exception):
            raise response
        status, headers, body = response
        decode_content = options["decode_content"]
        return urllib3.HTTPResponse(
            io.BytesIO(body), headers, status, decode_content=decode_content
        )


def ok(body=b"", **headers):
    return 200, {name.replace("_", "-"): value for name, value in headers.items()}, body


def test_sends_all_request_components():
    request_maps = (
        {"q": "a b&é", "a": ""},
        {"X-Key": "ké"},
        {"f": "~"},
        {"c": "1", "d": "2"},
    )
    transport = StubTransport(ok(gzip.compress("ü".encode()), Content_Encoding="gzip"))
    policy = Policy(connect_timeout_ms=1500, read_timeout_ms=0)
    (exchange,) = Scan(
        Request(f"{BASE_URL}/", "/x", "PUT", *request_maps), policy=policy
    ).run(transport)
    (call,) = transport.calls
    assert (call["method"], call["url"]) == ("PUT", f"{BASE_URL}//x?a=&q=a+b%26%C3%A9")
    assert call["body"] == b"f=%7E"
    assert call["headers"]["X-Key"] == "ké".encode()
    assert call["headers"]["cookie"] == b"c=1; d=2"
    assert (call["timeout"].connect_timeout, call["timeout"].read_timeout) == (
        1.5,
        None,
    )
    assert exchange.value == "ü"


@pytest.mark.parametrize(
    ("name", "unpack"), [("gzip", gzip.decompress), ("deflate", zlib.decompress)]
)
def test_compresses_form_body_when_configured(name, unpack):
    transport = StubTransport(ok())
    list(
        Scan(
            Request(BASE_URL, method="POST", form={"a": "b"}),
            policy=Policy(compress=name),
        ).run(transport)
    )
    assert unpack(transport.calls[0]["body"]) == b"a=b"
    assert transport.calls[0]["headers"]["content-encoding"] == name.encode()


def test_waits_between_requests_and_retries():
    transport = StubTransport(ok(b'"next"'), (503, {}, b""), ok(b"null"))
    scan = Scan(
        Request(BASE_URL),
        Paging(cursor_name="at"),
        Policy(pause_ms=30, retry_wait_ms=40),
    )
    assert [exchange.attempt.pause_ms for exchange in scan.run(transport)] == [
        30,
        70,
        30,
    ]
    first, second, third = (call["at"] for call in transport.calls)
    assert second - first >= 0.03 and third - second >= 0.07


def test_stops_sending_at_max_requests():
    transport = StubTransport(*[(500, {}, b"")] * 9)
    policy = Policy(max_requests=2, max_tries=None, retry_wait_ms=0)
    assert [
        exchange.attempt.end
        for exchange in Scan(Request(BASE_URL), policy=policy).run(transport)
    ] == [None, "budget"]
    assert len(transport.calls) == 2


def test_does_not_leak_cookies_or_follow_cross_origin_redirects():
    transport = StubTransport(
        ok(Set_Cookie="session=1"), (302, {"Location": "https://other.example/"}, b"")
    )
    list(Scan(Request(BASE_URL, cookies={"mine": "1"})).run(transport))
    (redirect,) = Scan(
        Request(BASE_URL), policy=Policy(max_redirects=5, max_tries=1)
    ).run(transport)
    assert (redirect.attempt.outcome, len(transport.calls)) == ("failed", 2)
    assert "cookie" not in transport.calls[1]["headers"]


@pytest.mark.parametrize(
    ("error", "problem"),
    [
        (exceptions.ConnectTimeoutError("secret"), "connect_timeout"),
        (exceptions.ReadTimeoutError(None, "/", "secret"), "read_timeout"),
        (exceptions.NewConnectionError(None, "secret"), "no_answer"),
        (exceptions.SSLError("secret"), "tls_error"),
        (ValueError("Invalid header value secret"), "bad_request"),
    ],
)
def test_network_errors_end_chain_without_raising_or_leaking_secrets(error, problem):
    (exchange,) = Scan(Request(BASE_URL)).run(StubTransport(error))
    assert (exchange.attempt.end, exchange.attempt.problem) == ("unanswered", problem)
    assert "secret" not in repr(exchange)


def test_proxy_credentials_set_proxy_authorization_header():
    pool = HttpTransport().open_pool(
        Connection(proxy="http://user:made-up@proxy.example:8080")
    )
    assert (pool.proxy.host, pool.proxy.port) == ("proxy.example", 8080)
    assert pool.proxy_headers == {"proxy-authorization": "Basic dXNlcjptYWRlLXVw"}


def test_missing_ca_bundle_is_reported_without_raising(tmp_path):
    connection = Connection(ca_bundle=str(tmp_path / "absent.pem"))
    response = HttpTransport().send(BASE_URL, Request(BASE_URL), Policy(), connection)
    assert response.problem == "bad_connection_settings"


@pytest.fixture(scope="module")
def keys(tmp_path_factory):
    if not shutil.which("openssl"):
        pytest.skip("needs the openssl command")
    cert_dir = tmp_path_factory.mktemp("keys")
    for name, encryption_args in (
        ("api", "-nodes"),
        ("client", "-passout pass:made-up"),
    ):
        command = (
            f"openssl req -x509 -newkey rsa:2048 -days 2 {encryption_args} -subj /CN={name} "
            f"-addext subjectAltName=DNS:{name}.example -keyout {name}.key -out {name}.pem"
        )
        subprocess.run(command.split(), cwd=cert_dir, check=True, capture_output=True)
    return cert_dir


def perform_tls_handshake(
    cert_dir, connection, wants_client=False, newest=ssl.TLSVersion.TLSv1_3
):
    """Run a TLS handshake against an in-memory server and return the server-side SSL object."""
    server_context = ssl.SSLContext(ssl.PROTOCOL_TLS_SERVER)
    server_context.maximum_version = newest
    server_context.load_cert_chain(cert_dir / "api.pem", cert_dir / "api.key")
    if wants_client:
        server_context.load_verify_locations(cert_dir / "client.pem")
        server_context.verify_mode = ssl.CERT_REQUIRED
    to_server = ssl.MemoryBIO()
    to_client = ssl.MemoryBIO()
    client = tls_context(connection).wrap_bio(
        to_client, to_server, server_hostname="api.example"
    )
    server = server_context.wrap_bio(to_server, to_client, server_side=True)
    for peer in (client, server) * 3:
        try:
            peer.do_handshake()
        except ssl.SSLWantReadError:
            continue
    return server


def test_self_signed_certificate_requires_ca_bundle_or_disabled_verification(keys):
    with pytest.raises(ssl.SSLCertVerificationError):
        perform_tls_handshake(keys, Connection())
    assert (
        perform_tls_handshake(
            keys, Connection(ca_bundle=str(keys / "api.pem"))
        ).version()
        == "TLSv1.3"
    )
    assert (
        perform_tls_handshake(keys, Connection(verify_tls=False)).version() == "TLSv1.3"
    )


def test_ciphers_and_tls_versions_are_configurable(keys):
    cipher = "ECDHE-RSA-AES128-GCM-SHA256"
    connection = Connection(
        verify_tls=False, ciphers=(cipher,), tls_versions=("TLSv1.2",)
    )
    assert perform_tls_handshake(keys, connection).cipher()[:2] == (cipher, "TLSv1.2")


@pytest.mark.parametrize(
    ("name", "chosen"),
    [
        ("TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256", "ECDHE-RSA-AES128-GCM-SHA256"),
        ("TLS_ECDHE_RSA_WITH_AES_256_CBC_SHA384", "ECDHE-RSA-AES256-SHA384"),
        ("TLS_ECDHE_RSA_WITH_CHACHA20_POLY1305_SHA256", "ECDHE-RSA-CHACHA20-POLY1305"),
        ("TLS_AES_128_GCM_SHA256", "TLSv1.3"),
    ],
)
def test_accepts_iana_cipher_names(keys, name, chosen):
    assert (
        chosen
        in perform_tls_handshake(
            keys, Connection(verify_tls=False, ciphers=(name,))
        ).cipher()
    )


@pytest.mark.filterwarnings("ignore:ssl.TLSVersion.TLSv1_1 is deprecated")
def test_rejects_unlisted_tls_version_between_allowed_versions(keys):
    connection = Connection(verify_tls=False, tls_versions=("TLSv1.3", "TLSv1.1"))
    assert perform_tls_handshake(keys, connection).version() == "TLSv1.3"
    with pytest.raises(ssl.SSLError, match="not listed"):
        perform_tls_handshake(keys, connection, newest=ssl.TLSVersion.TLSv1_2)


@pytest.mark.parametrize(
    ("connection", "problem"),
    [
        (Connection(proxy="http://proxy.example:3128"), None),
        (Connection(proxy="http://proxy.example:99999"), "bad_proxy"),
        (Connection(ca_bundle="trust.jks"), "bad_trust_store"),
        (Connection(client_cert=__file__), "bad_client_certificate"),
        (Connection(ciphers=("TLS_NO_SUCH_SUITE",)), "bad_ciphers"),
        (Connection(tls_versions=("SSLv3",)), "bad_protocols"),
        (
            Connection(ciphers=("TLS_AES_128_GCM_SHA256",), tls_versions=("TLSv1.2",)),
            "bad_protocols",
        ),
    ],
)
def test_invalid_connection_settings_return_error_code(connection, problem):
    assert route_problem(connection) == problem


def context_of(connection):
    return HttpTransport().open_pool(connection).connection_pool_kw["ssl_context"]


def test_threads_and_proxies_share_ssl_context_only_when_tls_settings_match():
    connections = [
        Connection(proxy=f"http://proxy.example:{port}") for port in range(3128, 3136)
    ]
    with ThreadPoolExecutor(len(connections)) as executor:
        (shared_context,) = set(executor.map(context_of, connections))
    assert context_of(Connection(verify_tls=False)).verify_mode == ssl.CERT_NONE
    assert shared_context.verify_mode == ssl.CERT_REQUIRED


def test_reloads_modified_ca_bundle(keys, tmp_path):
    ca_bundle_path = tmp_path / "trust.pem"
    for mtime, name in enumerate(("api", "client")):
        shutil.copy(keys / f"{name}.pem", ca_bundle_path)
        os.utime(ca_bundle_path, (mtime, mtime))
        (ca_cert,) = context_of(
            Connection(ca_bundle=str(ca_bundle_path))
        ).get_ca_certs()
        assert ca_cert["subject"] == ((("commonName", name),),)


def test_presents_client_certificate(keys):
    anonymous_connection = Connection(verify_tls=False)
    with pytest.raises(ssl.SSLError):
        perform_tls_handshake(keys, anonymous_connection, wants_client=True)
    cert_files = {
        "client_cert": str(keys / "client.pem"),
        "client_key": str(keys / "client.key"),
    }
    mtls_connection = replace(
        anonymous_connection, **cert_files, client_key_password="made-up"
    )
    assert perform_tls_handshake(keys, mtls_connection, True).getpeercert()[
        "subject"
    ] == ((("commonName", "client"),),)
