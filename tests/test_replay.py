"""Compare join-based, block-based and sequential pagination against a brute-force reference."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from restframe import ExpressionPaging, Keep, Paging, Policy, RecordedApi, json_token
from restframe.plans.tables import SCHEMAS
from restframe.sources import blocks
from restframe.sources.api import UNLIMITED_RETRY_POLICY, PagingChoice
from restframe.sources.walk import walk
from tests.bruteforce import basics
from tests.playback import live
from tests.support import (
    BASE_URL,
    Recording,
    arrow_table,
    assert_rows_equal,
    settings,
    write_table,
)

CURSOR_LOCATIONS = ("params", "headers", "form", "cookies", "endpoint")
TOKEN_PAGING = Paging("$.next", "ne", "null", "token", cursor_name="at")
LOG_COLUMNS = (
    "chain_id",
    "attempt_no",
    "page_index",
    "cursor",
    "final_url",
    "outcome",
    "status",
    "value",
)


def create_start_requests_df(spark, rows):
    return spark.createDataFrame(
        arrow_table("start_requests", rows), SCHEMAS["start_requests"]
    )


def make_random_listings(seed, cursor_location):
    """Generate listings with random links, redirects and failures, including cycles and duplicates."""
    rng = random.Random(seed)
    recording, start_requests = Recording(), []
    for listing_id in range(6):
        listing_url = f"{BASE_URL}/{listing_id}"
        cursors = [f"c{n}" for n in range(rng.randint(1, 5))]
        for _ in range(rng.randint(5, 40)):
            cursor = rng.choice(cursors)
            url = (
                f"{listing_url}/{cursor}"
                if cursor_location == "endpoint"
                else f"{listing_url}/list"
            )
            fields = (
                {}
                if cursor_location == "endpoint"
                else {cursor_location: {"at": cursor}}
            )
            url = rng.choice([url, url, url, f"{BASE_URL}/moved"])
            fields["read_ms"] = rng.choice([None, *range(30), 9000])
            draw = rng.random()
            if draw < 0.15:
                recording.redirect(
                    url,
                    rng.choice([url, "moved", "moved", "https://x.example/"]),
                    **fields,
                )
            elif draw < 0.35:
                recording.add(url, "busy", status=rng.choice([429, 500]), **fields)
            else:
                recording.add(
                    url, {"next": rng.choice([*cursors * 6, None]), "n": draw}, **fields
                )
        for cursor in [*cursors[:3], cursors[0], "unknown"]:
            cursor_fields = (
                {"endpoint": cursor}
                if cursor_location == "endpoint"
                else {cursor_location: {"at": cursor}}
            )
            start_requests.append(
                {
                    "chain_id": len(start_requests),
                    "url": listing_url,
                    "endpoint": "list",
                    **cursor_fields,
                }
            )
    for row in rng.sample(recording.rows, 10):
        recording.rows.append(
            {**row, "response_id": -row["response_id"] - 1, "status": 503}
        )
    return recording, start_requests


def expected_log(data_dir, recording, start_requests, cursor_location, policy):
    write_table(data_dir, "responses", recording.rows)
    dataset = basics.Dataset(data_dir)
    for row in start_requests:
        client = basics.Client(
            dataset, policy.max_redirects, read_ms=policy.read_timeout_ms
        )
        paging_rule = basics.token_paging_rule("$.next", cursor_location, "at")
        fetches = client.follow(
            basics.request(row), *paging_rule, policy.max_tries, policy.max_requests
        )
        attempts = [(fetch, attempt) for fetch in fetches for attempt in fetch.tries]
        for attempt_no, (fetch, attempt) in enumerate(attempts, start=1):
            request_fields = row["chain_id"], attempt_no, fetch.index, fetch.cursor
            yield *request_fields, attempt.final_url, attempt.outcome, attempt.status, attempt.text


@pytest.mark.parametrize(
    ("seed", "place", "policy"),
    [
        (1, "params", UNLIMITED_RETRY_POLICY),
        (
            2,
            "cookies",
            replace(UNLIMITED_RETRY_POLICY, max_redirects=2, read_timeout_ms=1000),
        ),
        (3, "endpoint", replace(UNLIMITED_RETRY_POLICY, max_redirects=10**9)),
        (
            4,
            "endpoint",
            replace(UNLIMITED_RETRY_POLICY, max_redirects=1, max_requests=6),
        ),
        (5, "form", replace(UNLIMITED_RETRY_POLICY, max_tries=2)),
    ],
)
def test_recorded_and_live_chains_match_brute_force(
    spark, tmp_path, seed, place, policy
):
    recording, start_requests = make_random_listings(seed, place)
    expected = list(expected_log(tmp_path, recording, start_requests, place, policy))
    responses_df = recording.frame(spark)
    paging_rule = replace(TOKEN_PAGING, cursor_in=place)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recorded_df = RecordedApi(responses_df).follow(
            create_start_requests_df(spark, start_requests), paging_rule, policy
        )
        assert_rows_equal(recorded_df.select(*LOG_COLUMNS), expected)
    assert_rows_equal(
        live(responses_df, concurrency=3).follow(
            create_start_requests_df(spark, start_requests), paging_rule, policy
        ),
        recorded_df,
    )


@pytest.mark.parametrize("place", ["params", "endpoint"])
def test_block_replay_matches_brute_force(spark, tmp_path, place):
    recording, start_requests = make_random_listings(6, place)
    policy = replace(UNLIMITED_RETRY_POLICY, max_redirects=2, max_requests=9)
    api = RecordedApi(recording.frame(spark), block_size=20)
    log_df = api.follow(
        create_start_requests_df(spark, start_requests),
        replace(TOKEN_PAGING, cursor_in=place),
        policy,
    )
    assert_rows_equal(
        log_df.select(*LOG_COLUMNS),
        expected_log(tmp_path, recording, start_requests, place, policy),
    )


def make_long_chains(cursor_location, anomalies):
    """Generate long cursor and scroll chains with failures, plus ``anomalies`` that invalidate speculation."""
    rng, recording = random.Random(8), Recording()

    def add_response(
        page, body=None, status=200, name="long", url=None, response_headers=None
    ):
        cursor_fields = (
            {}
            if cursor_location == "endpoint"
            else {cursor_location: {"at": f"/{page}"}}
        )
        url = url or f"{name}/{page if cursor_location == 'endpoint' else ''}"
        recording.add(
            url,
            body,
            status,
            response_headers,
            read_ms=rng.randint(0, 9),
            **cursor_fields,
        )

    for page in range(1500):
        while rng.random() < 0.3:
            add_response(page, status=500)
        anomaly = anomalies.get(page)
        if anomaly == "loop":
            add_response(page, {"next": f"/{page - 300}"})
            add_response(page - 300, {"next": f"/{page}"})
        elif anomaly == "redirect":
            add_response(
                page, status=307, response_headers={"location": f"{BASE_URL}/moved"}
            )
        next_page = page + (250 if anomaly == "jump" else 1)
        add_response(
            page,
            {"next": f"/{next_page}"},
            url="moved" if anomaly == "redirect" else None,
        )
    for page in range(600):
        add_response(
            0, {"next": "/0", "page": page}, rng.choice([200, 200, 429]), name="scroll"
        )
    start_requests = [
        {"chain_id": chain_id, "url": f"{BASE_URL}/{name}"}
        | (
            {"endpoint": f"/{page}"}
            if cursor_location == "endpoint"
            else {cursor_location: {"at": f"/{page}"}}
        )
        for chain_id, (name, page) in enumerate(
            [("long", 0), ("long", 0), ("long", 700), ("scroll", 0)]
        )
    ]
    return recording, start_requests


@pytest.mark.parametrize(
    ("place", "troubles", "limits"),
    [
        ("params", {600: "loop", 900: "redirect", 1000: "jump"}, {}),
        ("endpoint", {200: "redirect", 1200: "redirect"}, {"max_pages": 1300}),
        ("headers", {}, {"max_requests": 1000}),
    ],
)
def test_speculative_replay_matches_sequential_log(spark, place, troubles, limits):
    recording, start_requests = make_long_chains(place, troubles)
    policy = replace(UNLIMITED_RETRY_POLICY, max_redirects=1, pause_ms=3, **limits)
    follow_args = (
        create_start_requests_df(spark, start_requests),
        replace(TOKEN_PAGING, cursor_in=place),
        policy,
    )
    responses_df = recording.frame(spark)
    sequential_rows = live(responses_df).follow(*follow_args).collect()
    assert len(sequential_rows) > 3000
    assert_rows_equal(
        RecordedApi(responses_df, block_size=100).follow(*follow_args), sequential_rows
    )


def test_multi_block_chain_takes_few_passes_regardless_of_recording_order(
    spark, monkeypatch
):
    passes = []
    monkeypatch.setattr(blocks, "walk", lambda *args: passes.append(1) or walk(*args))
    recording, start_requests = make_long_chains("params", {})
    for row, shuffled_row in zip(
        recording.rows,
        random.Random(0).sample([*map(dict, recording.rows)], len(recording.rows)),
    ):
        row.update(
            sent_at=shuffled_row["sent_at"], response_id=shuffled_row["response_id"]
        )
    api = RecordedApi(recording.frame(spark), block_size=50)
    assert (
        api.paginate(
            create_start_requests_df(spark, start_requests[:1]),
            TOKEN_PAGING,
            UNLIMITED_RETRY_POLICY,
        ).count()
        == 1500
    )
    assert len(passes) <= 5


@pytest.mark.parametrize(
    "policy",
    [
        UNLIMITED_RETRY_POLICY,
        Policy(max_tries=1),
        Policy(max_tries=3, retry_statuses=(429, 503), read_timeout_ms=25),
        Policy(retry_statuses=()),
    ],
)
def test_aggregation_based_fetch_matches_sequential_fetch(spark, policy):
    rng, recording = random.Random(7), Recording()
    for endpoint_id in range(150):
        for attempt in rng.choices(range(0, 5), k=rng.randint(0, 9)):
            status = rng.choice([200, 429, 500, 503, 503, None])
            body, response_headers = rng.choice(
                [(f"{endpoint_id}", None)] * 4
                + [(b"cut", {"content-encoding": "gzip"})]
            )
            recording.add(
                f"{endpoint_id}",
                body,
                status,
                response_headers,
                attempt=attempt,
                read_ms=rng.randint(0, 30),
            )
    requests_df = spark.range(200).selectExpr(
        "id", f"'{BASE_URL}' AS url", "string(id % 160) AS endpoint"
    )
    responses_df = recording.frame(spark)
    sequential_rows = live(responses_df).fetch(requests_df, policy).collect()
    assert_rows_equal(
        RecordedApi(responses_df).fetch(requests_df, policy), sequential_rows
    )
    assert_rows_equal(
        RecordedApi(responses_df).fetcher(policy)(requests_df), sequential_rows
    )


def test_all_paging_rules_support_all_cursor_locations(spark):
    cursors_by_mode = {
        "increment": ["007", "5", "3"],
        "token_plus": ["0", "8", "18"],
        "token": ["start", 'a"b/é', "c d"],
        "computed": ["m", "<m>", "<<m>>"],
    }
    recording = Recording()
    paging_rules = {}
    start_requests = []
    expected = []
    for mode, cursors in cursors_by_mode.items():
        for cursor_location in CURSOR_LOCATIONS:
            style = f"{mode}-{cursor_location}"
            paging_rules[style] = Paging(
                "$.t", "present", "", mode, -2, "<{cursor}>", cursor_location, "at"
            )
            requests = [{"endpoint": "list", "params": {"q": "x"}} for _ in cursors]
            tokens = [*cursors[1:], ""] if mode == "token" else [10, 20, None]
            for request, cursor, token in zip(requests, cursors, tokens):
                field_value = (
                    {**request.get(cursor_location, {}), "at": cursor}
                    if cursor_location != "endpoint"
                    else cursor
                )
                request[cursor_location] = field_value
                request_maps = {
                    name: request[name] for name in request if name != "endpoint"
                }
                recording.add(
                    f"{style}/{request['endpoint']}", {"t": token}, **request_maps
                )
            start_requests.append(
                {"style": style, "url": f"{BASE_URL}/{style}", **requests[0]}
            )
            expected += [(style, index, cursor) for index, cursor in enumerate(cursors)]
    start_requests.append({**start_requests[0], "style": "unpaged"})
    expected.append(("unpaged", 0, None))
    responses_df = recording.frame(spark)
    for api in (RecordedApi(responses_df), live(responses_df, partitions=3)):
        pages_df = api.paginate(
            create_start_requests_df(spark, start_requests),
            PagingChoice("style", paging_rules),
        )
        assert_rows_equal(pages_df.select("style", "page_index", "cursor"), expected)


@pytest.mark.parametrize("place", ["params", "endpoint"])
def test_expression_paging_matches_between_live_and_recorded_apis(spark, place):
    recording = Recording()
    for cursor, status in [
        (1, 200),
        (2, 500),
        (2, 200),
        (4, 200),
        (8, 200),
        (3, 200),
        (6, 200),
    ]:
        cursor_fields = {"params": {"at": str(cursor)}} if place == "params" else {}
        url = "list" if place == "params" else str(cursor)
        recording.add(
            url, {"more": cursor < 6}, status, headers={"factor": "2"}, **cursor_fields
        )
    start_requests = [
        {"chain_id": start_cursor, "url": BASE_URL, "headers": {"factor": "2"}}
        | (
            {"endpoint": "list", "params": {"at": str(start_cursor)}}
            if cursor_fields
            else {"endpoint": str(start_cursor)}
        )
        for start_cursor in (1, 3, 5)
    ]
    next_cursor_col = F.col("cursor").cast("long") * F.col("headers")["factor"].cast(
        "long"
    )
    paging_rule = ExpressionPaging(
        json_token("value", "$.more") == "true", next_cursor_col, place, "at"
    )
    responses_df = recording.frame(spark)
    for api in (RecordedApi(responses_df), live(responses_df, partitions=2)):
        log_df = api.follow(
            create_start_requests_df(spark, start_requests),
            paging_rule,
            Policy(max_requests=4),
        )
        assert_rows_equal(
            log_df.select(
                "chain_id", "attempt_no", "page_index", "cursor", "next_cursor", "end"
            ),
            [
                (1, 1, 0, "1", "2", None),
                (1, 2, 1, "2", "2", None),
                (1, 3, 1, "2", "4", None),
                (1, 4, 2, "4", "8", "budget"),
                (3, 1, 0, "3", "6", None),
                (3, 2, 1, "6", None, "finished"),
                (5, 1, 0, "5", "5", "unanswered"),
            ],
        )


def test_similar_requests_match_their_own_responses(spark):
    variants = [
        {"params": {"a": "b"}},
        {"headers": {"a": "b"}},
        {"params": {"a": "", "b": ""}},
        {"params": {"a": "b", "c": "d"}},
        {"params": {"a": "b\nparams:1:c1:d"}},
        {"params": {"🌙" * 300: "é"}},
        {"method": "POST"},
        {},
    ]
    recording = Recording()
    for index, variant in enumerate(variants):
        recording.add("x", str(index), **variant)
    start_requests = [
        {"chain_id": n, "url": BASE_URL, "endpoint": "/x", **v}
        for n, v in enumerate(variants)
    ]
    start_requests.append(
        {**start_requests[3], "params": {"c": "d", "gone": None, "a": "b"}}
    )
    responses_df = recording.frame(spark)
    expected = [(row["chain_id"], str(row["chain_id"])) for row in start_requests]
    for api in (RecordedApi(responses_df), live(responses_df)):
        assert_rows_equal(
            api.fetch(create_start_requests_df(spark, start_requests)).select(
                "chain_id", "value"
            ),
            expected,
        )


def test_fetch_preserves_input_columns_and_follow_rejects_reserved_names(spark):
    responses_df = Recording().add("x", "hello", reply={"etag": "7"}).frame(spark)
    requests_df = spark.sql(
        f"SELECT '{BASE_URL}' url, 'x' endpoint, 1 cursor, 2 attempt, 3 `a.b`, 4 policy"
    )
    output_columns = {"size": F.length("body"), "tag": F.col("response_headers.etag")}
    projection = Keep(output_columns, reading=["body", "response_headers"])
    for api in (RecordedApi(responses_df), live(responses_df)):
        assert_rows_equal(
            api.fetch(requests_df, keep=projection),
            [(BASE_URL, "x", 1, 2, 3, 4, 1, "page", 200, None, 5, "7")],
        )
        with pytest.raises(
            ValueError, match="rename these columns of the requests: cursor"
        ):
            api.follow(requests_df, TOKEN_PAGING)


def test_fetch_follows_redirects_up_to_max_redirects(spark):
    api = RecordedApi(
        Recording().redirect("a", "b").redirect("b", "c").add("c", "here").frame(spark)
    )
    requests_df = spark.createDataFrame(
        [(BASE_URL, "a"), (BASE_URL, "b")], "url string, endpoint string"
    )
    result_df = api.fetcher(Policy(max_redirects=1, max_tries=1))(requests_df)
    expected = [("a", 1, "failed", 302, 302, None), ("b", 1, "page", 200, None, "here")]
    assert_rows_equal(result_df.drop("url"), expected)


def test_live_and_recorded_paging_handle_numeric_tokens_and_large_or_deep_json(spark):
    tokens = [
        "1741000000.5",
        '[1741000000.5,"a"]',
        "0.0001",
        "1.50E+3",
        "12345678901234567890.123456789",
    ]
    extra_values = [
        '"' + "x" * 25_000_000 + '"',
        "[" * 1500 + "]" * 1500,
        "0",
        "0",
        "0",
        "0",
    ]
    recording = Recording()
    for cursor, token, extra_json in zip(
        [None, *tokens], [*tokens, "null"], extra_values
    ):
        recording.add(
            "list", f'{{"extra": {extra_json}, "next": {token}}}', params={"at": cursor}
        )
    requests_df = create_start_requests_df(
        spark, [{"url": BASE_URL, "endpoint": "list"}]
    )
    responses_df = recording.frame(spark)
    for api in (RecordedApi(responses_df), live(responses_df, partitions=1)):
        pages_df = api.paginate(requests_df, TOKEN_PAGING, keep=())
        assert_rows_equal(
            pages_df.select("page_index", "cursor"), enumerate([None, *tokens])
        )


def test_live_api_caps_unlimited_retries(spark):
    recording = Recording()
    for _ in range(9):
        recording.add("", status=404)
    result_df = live(recording.frame(spark), max_tries=3).fetch(
        create_start_requests_df(spark, [{"url": BASE_URL}]), UNLIMITED_RETRY_POLICY
    )
    assert_rows_equal(result_df.select("attempts", "outcome"), [(3, "failed")])


def test_requests_are_rescanned_only_for_sensitive_columns(spark):
    requests_df = spark.range(3).selectExpr(
        "id", f"'{BASE_URL}' AS url", "map('key', string(id)) AS headers"
    )
    api = RecordedApi(Recording().add("", "hello", headers={"key": "1"}).frame(spark))
    for result_df in (api.fetch(requests_df), api.follow(requests_df)):
        assert (
            "Range"
            not in result_df.select("id", "value")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        assert_rows_equal(
            result_df.select("headers.key", "value"),
            [("0", None), ("1", "hello"), ("2", None)],
        )
