"""Tests that scan configs parse the same from files and tables, and behave the same live and in replay."""

import json
import time
from dataclasses import asdict

import pytest
from urllib3 import HTTPResponse
from urllib3.exceptions import NewConnectionError

from restframe import LiveApi
from restframe.operators.configs import parse_configs, run_scans
from restframe.plans.configured import ingest_live
from restframe.plans.tables import load
from restframe.protocol.client import HttpTransport, Transport
from restframe.protocol.config import read_config
from restframe.protocol.messages import Response
from restframe.protocol.settings import Connection, Paging, Policy
from restframe.sources.api import parse_settings, settings_column
from tests.bruteforce.configured import configured_pages
from tests.playback import live
from tests.support import BASE_URL, assert_rows_equal

CONFIG_CLASSES = {"paging": Paging, "policy": Policy, "connection": Connection}


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_file_and_table_configs_parse_identically(spark, request, tables):
    data = request.getfixturevalue(tables)
    conf_by_scan_id = {
        row["scan_id"]: row["conf"] or "" for row in data["scan_configs"]
    }
    scans_df = parse_configs(
        load(spark, data.folder, "scan_configs").where("url != ''")
    )
    for row in scans_df.withColumns(
        {name: settings_column(scans_df[name]) for name in CONFIG_CLASSES}
    ).collect():
        if row.problem:
            with pytest.raises(ValueError):
                read_config(conf_by_scan_id[row.scan_id])
            continue
        scan = read_config(conf_by_scan_id[row.scan_id])
        assert all(
            row[field] == value
            for field, value in asdict(scan.request).items()
            if field != "url"
        )
        assert all(
            parse_settings(config_cls, row[name]) == getattr(scan, name)
            for name, config_cls in CONFIG_CLASSES.items()
        )


def test_config_table_runs_against_live_api(spark, odd):
    scans_df = parse_configs(load(spark, odd.folder, "scan_configs"))
    log_df = run_scans(live(odd["responses"]), scans_df, "scan_id")
    pages_df = log_df.where("outcome = 'page'").select("scan_id", "page_index", "value")
    assert_rows_equal(pages_df, configured_pages(odd))


class RouteEchoTransport(Transport):
    """Transport that echoes the connection's proxy and TLS settings in the response body."""

    def send(self, url, request, policy, connection):
        connection_settings = (
            connection.proxy,
            connection.verify_tls,
            connection.ca_bundle,
            connection.ciphers,
        )
        return Response(200, body=repr(connection_settings).encode())


def test_each_live_scan_uses_its_own_connection_settings(spark):
    custom_conf = (
        '{"proxyHost": "proxy.example", "proxyPort": 8080, "verifySslCerts": false,'
        ' "sslContext": {"trustMaterial": "ca.pem", "ciphers": "A::B"}}'
    )
    configs_df = spark.createDataFrame(
        [(1, BASE_URL, "{}"), (2, BASE_URL, custom_conf)], ["scan_id", "url", "conf"]
    )
    api = LiveApi(
        Connection(ca_bundle="default.pem"), partitions=1, transport=RouteEchoTransport
    )
    log_df = run_scans(api, parse_configs(configs_df), "scan_id")
    expected = [
        (None, True, "default.pem", None),
        ("http://proxy.example:8080", False, "ca.pem", ("A", "B")),
    ]
    assert_rows_equal(
        log_df.select("scan_id", "value"), enumerate(map(repr, expected), start=1)
    )


class UnreachableTransport(HttpTransport):
    """The real HTTP transport with a stub connection pool that always fails to connect."""

    def open_pool(self, connection):
        return self

    def urlopen(self, method, url, **options):
        raise NewConnectionError(None, "no route")

    def clear(self):
        pass


def test_live_ingestion_reports_every_scan_when_hosts_are_unreachable(spark, sample):
    report = ingest_live(
        spark,
        sample.folder,
        api=LiveApi(concurrency=16, transport=UnreachableTransport),
    ).collect()
    assert sorted(row.scan_id for row in report) == sorted(
        row["scan_id"] for row in sample["scan_configs"]
    )
    assert {row[1:] for row in report if row.attempts} == {
        ("unanswered", "no_answer", 1, 0)
    }
    assert "bad_trust_store" in {row.problem for row in report}


class TimestampTransport(UnreachableTransport):
    """The real HTTP transport with a stub pool that serves two-page listings containing the request time."""

    def urlopen(self, method, url, **options):
        page = {"at": time.monotonic(), "next": None if "cursor" in url else "second"}
        return HTTPResponse(json.dumps(page).encode(), status=200)


def get_request_times(log_df):
    return sorted(json.loads(row.value)["at"] for row in log_df.collect())


def test_request_delay_applies_per_live_scan(spark):
    conf = {
        "waitMili": 1000,
        "paginator": {"key": "$.next", "validationFilter": '!= "null"'},
        "paginatorAttr": {
            "type": "value",
            "reqLocation": "params",
            "attrName": "cursor",
        },
    }
    configs_df = spark.createDataFrame(
        [(scan_id, BASE_URL, json.dumps(conf)) for scan_id in (1, 2)],
        ["scan_id", "url", "conf"],
    )
    log_df = run_scans(
        LiveApi(partitions=1, transport=TimestampTransport),
        parse_configs(configs_df),
        "scan_id",
    )
    first_start, first_end, second_start, second_end = get_request_times(log_df)
    assert first_end - first_start >= 1 and second_end - second_start >= 1
    assert second_start - first_end < 1


def test_requests_with_same_policy_share_rate_limit(spark):
    requests_df = spark.createDataFrame([(BASE_URL,), (BASE_URL,)], ["url"])
    first, second = get_request_times(
        LiveApi(partitions=1, transport=TimestampTransport).fetch(
            requests_df, Policy(pause_ms=200)
        )
    )
    assert second - first >= 0.2
