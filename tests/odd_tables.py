"""Small test tables that cover edge cases.

All data is synthetic, including the credentials and the malformed text.
"""

import datetime as dt
import gzip
import json
import zlib

import numpy as np

from tests.support import BASE_URL, NOON, Recording, encode_png, write_table

MAIN_URL = "https://api.mainshelf.example"
LONG_MAX = 2**63 - 1
INVALID_PAGES = [
    "",
    " ",
    "null",
    "[]",
    '{"data":null}',
    '{"data":"[]"}',
    '{"data":[]} x',
    "{'data':[]}",
]
INVALID_PAGES += [
    '{"data":[1,]}',
    '{"data":[NaN]}',
    '{"data":[{"code":"T1"}',
    '{"data":[]},{"data":[]}',
]


def title(code, day=5, **fields):
    return {
        "code": code,
        "name": f"N {code}",
        "updated_at": f"2025-03-{day:02}T10:00:00Z",
        **fields,
    }


EDGE_CASE_TITLES = [
    title(
        "T1", score="7.5", members=8.0, episodes=True, kind=404, genres="drama", seq="3"
    ),
    title(
        "T2", score=8, members=2**63, genres=["a", None, 3, "", "a", ["b"]], related=[]
    ),
    title(
        "t2",
        name=' é "q" \\ \n 🌙',
        aired={"from": "2025-02-30"},
        studio={"code": "S", "name": 1},
    ),
    title(
        "T3",
        aired={"from": "2024-02-29"},
        studio=["S"],
        deep={"a": [[{"b": [{}, []]}], None]},
    ),
    title("T4", updated_at="2025-03-05T10:00:00.1234567Z"),
    title("T5", updated_at="2025-03-05T24:00:00Z"),
    title("T6", updated_at="2025-03-05T10:00:00Z\n"),
    title(
        "T7",
        updated_at="2025-03-05T10:00:00.5Z",
        score=1e2,
        deleted="true",
        href=f"{BASE_URL}/none",
    ),
    title(""),
    title(7),
    {},
    [title("T8")],
    None,
    "withheld",
]


def listing(records, page=1, total=1, more=False):
    pagination = {
        "page": page,
        "total_pages": total,
        "total_records": 9,
        "has_next_page": more,
    }
    return {"pagination": pagination, "data": records}


class _MockApis:
    """Builder for request chains of every style and their recorded responses."""

    def __init__(self):
        self.recording, self.starts = Recording(), []

    def start(self, style, name, endpoint="v2/titles", **request_fields):
        url = name if not name or "://" in name else f"{BASE_URL}/{name}"
        row = {
            "chain_id": len(self.starts),
            "style": style,
            "url": url,
            "endpoint": endpoint,
        }
        self.starts.append({**row, **request_fields})
        return f"{url}/{(endpoint or '').removeprefix('/')}"

    def chain(self, style, name, cursor_name, pages, cursor_location="params"):
        """Add a chain from ``pages``, a list of (request cursor, response body or error status) pairs."""
        cursor_params = [
            {} if cursor is None else {cursor_name: cursor} for cursor, _ in pages
        ]
        url = self.start(
            style, name, **{cursor_location: {**cursor_params[0], "unsent": None}}
        )
        for params, (_, body) in zip(cursor_params, pages):
            response = (None, body) if isinstance(body, int) else (body, 200)
            self.recording.add(
                url, *response, connect_ms=3, **{cursor_location: params}
            )


def _add_paginated_apis(apis):
    linked_title = title(
        "T1", href=f"{BASE_URL}/v2/titles/T1", kind="film", members=3, score=2.5
    )
    first_page = listing([*EDGE_CASE_TITLES, linked_title], total=4, more=True)
    apis.chain(
        "numbered",
        MAIN_URL,
        "page",
        [("1", first_page), ("2", 500), ("2", first_page), ("3", "<html>")],
    )
    apis.start("numbered", MAIN_URL, "/v2/titles", params={"page": "1"})
    apis.start("numbered", f"{MAIN_URL}/", params={"page": "1"})
    apis.chain(
        "numbered",
        "gives-up",
        "page",
        [("+01", first_page), *[("2", 503)] * 4, ("2", ""), ("4", "")],
    )
    apis.chain("numbered", "no-number", "page", [("one", first_page)])
    apis.chain("numbered", "overflow", "page", [(str(LONG_MAX), first_page)])

    cyclic_pages = [
        (None, {"next": ""}),
        ("", {"next": "a"}),
        ("a", {"next": ""}),
        ("", 429),
    ]
    cyclic_pages += [
        ("", {"next": {"z": 1.0, "a": [True]}, "data": [1, 2]}),
        ('{"z":1.0,"a":[true]}', "{"),
    ]
    apis.chain("cursor", "loop", "cursor", cyclic_pages)
    apis.chain("cursor", "failing", "cursor", [(None, 500)] * 6)
    apis.chain(
        "cursor", "said-null", "cursor", [(None, {"next": "null"}), ("null", "never")]
    )
    for cursor_location in ("headers", "form", "cookies"):
        apis.chain(
            f"cursor_{cursor_location}", "loop", "cursor", cyclic_pages, cursor_location
        )

    keyset_pages = [
        ("0", [title("A", seq=4)]),
        ("5", [None, title("B", seq=-1)]),
        ("0", [title("C", seq=8.0)]),
    ]
    apis.chain(
        "keyset",
        "keys",
        "from",
        [(cursor, {"data": rows}) for cursor, rows in [*keyset_pages, ("9", [])]],
    )
    large_key_pages = [
        (None, [title("D", seq=LONG_MAX - 1)]),
        (str(LONG_MAX), [title("E", seq=LONG_MAX)]),
    ]
    apis.chain(
        "keyset",
        "large-keys",
        "from",
        [(cursor, {"data": rows}) for cursor, rows in large_key_pages],
    )

    apis.chain(
        "offset",
        "offsets",
        "offset",
        [("000", {"data": [1], "total": 2}), ("5", {"data": []})],
    )
    apis.chain("offset", "no-offset", "offset", [(None, {"data": [1], "total": "7"})])
    apis.chain(
        "countdown",
        "down",
        "page",
        [("002", {"page": "2"}), ("1", {"page": 1}), ("0", "")],
    )
    more_body = {"more": True}
    done_body = {"more": False}
    apis.chain(
        "computed",
        "marks",
        "mark",
        [(None, more_body), ("x", {"more": "true"}), ("xx", done_body)],
    )
    apis.chain(
        "scroll",
        "scroll",
        "mark",
        [(None, more_body), ("", more_body), ("", 500), ("", more_body)],
    )
    compound_pages = [
        (None, {**more_body, "data": [title("A")]}),
        ("2025-03-05T10:00:00Z|A", {**more_body, "data": [{}]}),
    ]
    apis.chain(
        "compound", "pairs", "after", [*compound_pages, ("null|null", done_body)]
    )

    apis.start("link", "links", None, params={"q": "a b"})
    for path, next_link in [
        ("", "/a"),
        ("a", "//b"),
        ("/b", "https://x.example/c"),
        ("https://x.example/c", ""),
    ]:
        apis.recording.add(
            f"{BASE_URL}/links/{path}",
            {"links": {"next": next_link}},
            params={"q": "a b"},
        )


def _add_other_apis(apis):
    add = apis.recording.add
    gzip_headers = {"content-encoding": "gzip"}
    text = "grüße".encode()
    bodies = [
        (None, gzip_headers),
        (b"caf\xe9 \xed\xa0\x80", None),
        (gzip.compress(text)[:-3], gzip_headers),
    ]
    bodies += [
        (gzip.compress(text) * 2, gzip_headers),
        (zlib.compress(text), {"content-encoding": "deflate"}),
    ]
    for index, (body, response_headers) in enumerate(
        [*bodies, (text, {"content-encoding": "GZIP"})]
    ):
        add(apis.start("single", f"file{index}"), body, 204, response_headers)
    form = {"b": "~*+ é", "B": "", "a&": "="}
    form_request = {"method": "PUT", "form": form, "params": form}
    add(apis.start("single", "form", **form_request), "x", **form_request)
    add(apis.start("single", "lost"), status=None).add(
        f"{BASE_URL}/lost/v2/titles", "second try"
    )
    add(apis.start(None, "slow"), "late", connect_ms=5001, read_ms=3001)
    add(apis.start("Single", "slow-read"), "late", connect_ms=5000, read_ms=3001)
    apis.start("single", None)
    apis.start("cursor", "")
    for hops in (1, 4):
        url = apis.start("single", f"hops{hops}")
        for hop in range(hops):
            apis.recording.redirect(
                url, url := f"{BASE_URL}/hops{hops}/{hop}", read_ms=10
            )
        add(url, listing([title("T2", 6)]))
    apis.recording.redirect(apis.start("single", "away"), "https://api.example.org/")

    csv = '\ufeffscore,code,name,code\r\n\r\n1.,"a,""b""",x\\,y\n+2.5,,"line\r\nbreak",\n1,2\n""\n-3, c ,"",z'
    for index, body in enumerate([csv, "", 'members\n007\n1.0\n"9']):
        add(apis.start("csv", f"csv{index}"), body)

    for name, access_token in [("account", "made-up-token"), ("locked", "")]:
        login_request = {
            "method": "POST",
            "form": {"client": "made-up"},
            "cookies": {"c": "1"},
        }
        add(
            apis.start("login", name, "signin", **login_request),
            {"access": access_token},
            **login_request,
        )
        add(
            f"{name}/v2/titles",
            {},
            headers={"authorization": f"Bearer {access_token}"},
            cookies={"c": "1"},
        )

    json_lines = "\n".join(
        [
            "",
            *map(json.dumps, EDGE_CASE_TITLES),
            json.dumps(title("T9")) + "\r",
            "{",
            "",
        ]
    )
    for name, states in [
        ("export", ["running", 500, "running", "done"]),
        ("broken", ["failed"]),
    ]:
        add(apis.start("export", name, method="POST"), {"poll": "/job"}, method="POST")
        for state in states:
            add(
                f"{name}/job",
                {"state": state, "file": "file"},
                500 if state == 500 else 200,
            )
        add(f"{name}/file", json_lines)
    add(apis.start("export", "refused"), {"poll": None})

    related_by_code = {
        "T1": ["T2", "T1", "", None, 5],
        "T2": ["T3", "T3", "gone"],
        "T3": ["T1", "T4"],
    }
    for code, related_codes in related_by_code.items():
        add(
            f"v2/titles/{code}",
            {"data": title(code, related=related_codes, score="x", episodes=2)},
        )
    add("v2/titles/T4", {"data": []}).add("v2/titles/T5", status=404).add(
        "v2/titles/T6", {"data": {}}
    )


def _growing_listings():
    """Build two runs in which one listing grows with a page temporarily missing, and another's page count drops."""
    runs = {
        1: {"grows": {1: 3, 3: 3, 4: 3}, "falls": {1: "2", 2: 0}, "late": {1: 0}},
        2: {
            "grows": {1: 4, 2: 4, 3: 4, 4: 4},
            "falls": {1: 1, 2: 9, 3: 9},
            "late": {1: 1},
        },
    }
    responses = []
    for run_no, listings in runs.items():
        recording = Recording().add("grows/", status=503, params={"page": "3"})
        for name, pages in listings.items():
            for page, total in pages.items():
                recording.add(
                    f"{name}/", listing([], page, total), params={"page": str(page)}
                )
        responses += [
            row | {"run_no": run_no, "response_id": 100 * run_no + n}
            for n, row in enumerate(recording.rows)
        ]
    urls = [f"{BASE_URL}/{name}" for name in ("grows", "grows", "falls", "late")] + [
        None
    ]
    requests = [
        {
            "chain_id": chain_id,
            "url": url,
            "params": {"page": "7"} if chain_id else None,
        }
        for chain_id, url in enumerate(urls)
    ]
    return {"growing_requests": requests, "growing_responses": responses}


def _configs():
    cursor_attr = {"type": "value", "reqLocation": "params", "attrName": "cursor"}
    paginated_conf = {
        "paginator": {"key": "$.next", "validationFilter": '!= "null"'},
        "paginatorAttr": cursor_attr,
    }
    increment_attr = {"type": "increment", "reqLocation": "params", "attrName": "page"}
    confs = [
        ("loop", {**paginated_conf, **overrides})
        for overrides in ({}, {}, {"numValues": 4, "numPartitions": 4})
    ]
    for json_path, condition in [
        ("$['pagination']['page']", ".toLong <= +1"),
        ("$.data[-1].code", '.matches("T[0-9]")'),
        ("$.data[-99].code", '== "null"'),
        ("$.data.length()", ".toLong > -3"),
        (None, '.contains("has_next")'),
        ("$..page", '== "1"'),
        ("$.data", '.matches("(")'),
        ("$.data", ".toLong > 9223372036854775808"),
        ("$.data", '=="1"'),
    ]:
        paginator = {"key": json_path, "validationFilter": condition}
        confs.append(
            (
                MAIN_URL,
                {
                    "params": {"page": "1"},
                    "paginator": paginator,
                    "paginatorAttr": increment_attr,
                },
            )
        )
    for overrides in (
        {"type": "jump"},
        {"incStep": "1.5"},
        {"eval": ".trim"},
        {"attrName": None},
        increment_attr,
    ):
        confs.append(
            ("loop", {**paginated_conf, "paginatorAttr": {**cursor_attr, **overrides}})
        )
    cookie_conf = {
        "paginatorAttr": {**cursor_attr, "reqLocation": "cookies"},
        "cookies": {"cursor": "cursor=a"},
    }
    tls = {
        "protocols": "TLSv1.2::TLSv1.3",
        "identityMaterial": "me.pem",
        "identityPassword": "made-up",
    }
    confs += [
        (
            "loop",
            {
                **paginated_conf,
                **cookie_conf,
                "sslContext": tls,
                "proxyHost": "",
                "proxyPort": 1,
            },
        ),
        (
            "file2",
            {
                "autoDecompress": False,
                "compress": "DeFlAtE",
                "paginator": {"key": None},
            },
        ),
        (
            "file2",
            {
                "compress": "zip",
                "proxyHost": "proxy",
                "NUMVALUES": -1,
                "waitMili": None,
            },
        ),
        ("slow", {"readTimeoutMili": 3000}),
        *[("hops4", {"maxRedirects": limit, "waitMili": 7}) for limit in (0, 3, 4)],
    ]
    invalid_confs = [
        {"waitMili": -1},
        {"waitMili": 1.0},
        {"numValues": "5"},
        {"verifySslCerts": 1},
    ]
    invalid_confs += [
        {"params": {"page": 1}},
        {"headers": []},
        {"endpoint": {}},
        {"numValues": 199},
    ]
    confs += [("loop", conf) for conf in invalid_confs]
    rows = [
        (
            name if "://" in name else f"{BASE_URL}/{name}",
            json.dumps({"endpoint": "v2/titles", **conf}),
        )
        for name, conf in confs
    ]
    rows += [
        (None, "{}"),
        ("", None),
        (BASE_URL, None),
        (BASE_URL, "[]"),
        (BASE_URL, "{} {}"),
        (BASE_URL, "{}"),
    ]
    return [
        {"scan_id": scan_id, "url": url, "conf": conf}
        for scan_id, (url, conf) in enumerate(rows)
    ]


def _landed_pages():
    pages = [
        (0, 1, 0, listing(EDGE_CASE_TITLES, total=2)),
        (0, 1, 1, listing([title("T2", score=1)])),
    ]
    pages += [(0, 2, 0, listing([title("T1", 6)], total=2))]
    pages += [
        (0, 3, 0, listing([title("T1", 7, kind="film"), title("T9", 3, deleted=True)]))
    ]
    pages += [(0, 3, 5, listing([title("T0")])), (0, 3, -1, listing([title("T1", 8)]))]
    pages += [(0, 4, 0, listing([], total=4)), (0, 4, 0, "{"), (0, 4, 2, "")]
    pages += [
        (1, 1, 0, listing([title("T3", 9, deleted=True)], total=0)),
        (999, 1, 1, listing([])),
    ]
    pages += [
        (
            998,
            1,
            0,
            '{"data": 1, "pagination": {"total_pages": 1.0}, "data": [{"a": 1, "a": ""}]}',
        )
    ]
    pages += [
        (997, 1, page_index, text) for page_index, text in enumerate(INVALID_PAGES)
    ]
    rows = [
        {
            "landing_id": landing_id,
            "chain_id": chain_id,
            "host": f"host{chain_id % 2}",
            "run_date": dt.date(2025, 3, day),
            "page_index": page_index,
            "fetched_at": NOON,
            "value": (
                body
                if isinstance(body, str)
                else json.dumps(body, indent=landing_id % 2 or None)
            ),
        }
        for landing_id, (chain_id, day, page_index, body) in enumerate(pages)
    ]
    return rows + rows[:2]


def _feed_pages():
    def make_event(event_id, time, event_type="rate", rating=None, user="u"):
        timestamp = f"2025-03-01T{time}Z"
        return {
            "event_id": event_id,
            "ts": timestamp,
            "user": user,
            "code": "T1",
            "type": event_type,
            "rating": rating,
        }

    early_events = [
        make_event("a", "11:00:00", rating=3),
        make_event("b", "10:59:59.999999", rating=4, user="v"),
    ]
    tied_events = [
        make_event("c", "13:00:00", "unrate"),
        make_event("c", "13:00:00", rating=9),
        make_event("", "12:00:00"),
    ]
    other_events = [
        make_event("d", "12:30:00", None),
        make_event("d", "12:30:00", rating="5", user="w"),
        None,
    ]
    other_events += [
        make_event("e", "12:00:00", rating=n, user="x") for n in (1, 2)
    ] + [make_event("f", "25:00:00")]
    pages = [
        (1, 3, tied_events),
        (1, 1, early_events[:1]),
        (1, 1, early_events),
        (1, 1, early_events[:1]),
        (1, 0, other_events),
    ]
    pages += [(2, page, early_events) for page in (*range(1, 125), 126, 10**15)] + [
        (3, 2, []),
        (3, -70, []),
    ]
    pages = [
        (feed_id, page, json.dumps({"data": events})) for feed_id, page, events in pages
    ]
    pages += [(4, 1, text) for text in INVALID_PAGES]
    rows = [
        {
            "delivery_id": delivery_id,
            "feed_id": feed_id,
            "page_no": page,
            "received_at": NOON,
            "value": text,
        }
        for delivery_id, (feed_id, page, text) in enumerate(pages)
    ]
    return rows + rows[:1]


def _site_pages():
    table_html = (
        "<TABLE><tr><th colspan=2>A<th>B</tr><tr><td>1<td colspan=x>2<td>3 <table><td>no row<tr><td>in"
        "</table> out</tr><td>between<tr><td colspan='+2'>&nbsp;<td>"
    )
    scripts_html = (
        '<script type="Application/LD+JSON">[1, {"name": "&amp;", "rating": {"value": 7}}]</script>'
        '<script type="application/ld+json">{</script><script>"<a href=x>"</script >'
        '<script type=application/ld+json>{"@type": 5, "identifier": "i", "rating": 3}'
    )
    links_html = (
        '<base target=x><base href="/deep/er/"><title>A &lt; B</title><A HREF=" ../up#f " href=other>x'
        '<!-- <a href=no> -->y</A><a href="#top">\n top <b>of</b>\tpage<a href=mailto:x@y><a name=n>'
        '<a href="//SITE.example/1"><a href=/1><a href=/1 hidden></a><h1>open <img src=pic.png/ alt>'
    )
    images_html = "".join(
        f'<img src="{BASE_URL}/{name}">'
        for name in ("a.png", "a.png", "cut.png", "no.png")
    )
    pages = {
        1: "<a rel='x NEXT' href=2>",
        2: "<link rel=next href=3>",
        3: "<a rel=next href=2>",
    }
    pages |= {
        4: "<a rel=next><a rel=nextone href=9><a rel=next href=3#x>",
        5: "<a rel=next href=5>",
    }
    pages |= {
        6: "<a rel=next href=7>",
        7: "<a rel=next href=1>",
        8: "<a rel=next href=gone>",
    }
    captures = [
        *pages.items(),
        (7, None),
        (10, ""),
        (11, table_html),
        (12, scripts_html),
        (13, links_html),
    ]
    captures += [(14, images_html), (15, images_html + '<a href="cut')]
    listing_html = (
        "<base href=/shelf/><table><tr><th>Name<th>Code<th>Members<th>Score<th>Code"
        "<tr><td>old<td>T1<td>1<td>1<tr><td><a name=n><a href='t#1'>new</a><td>T1<td>-5&nbsp;fans<td>7.50<td>X"
        "<tr><td><td>T2<td>1,000<td>+7<tr><td>no code<td> <td>1<td>1<tr><td>short<td>T3<tr><td>shorter"
    )
    captures.append((16, listing_html))
    return [
        {
            "capture_id": capture_id,
            "url": f"https://site.example/{path}",
            "fetched_at": NOON,
            "html": html,
        }
        for capture_id, (path, html) in enumerate(captures)
    ]


def _image_contents():
    pixels = np.full((40, 70, 4), 99)
    pixels[0:3, 0:4, 0] = pixels[3:6, 4:8, 0] = pixels[10:11, 0:11, 0] = 160
    pixels[20:40, 25:45, 1] = pixels[0:10, 50:60, 2] = 255
    pixels[23:37, 28:42, 1] = pixels[1:9, 51:59, 2] = 0
    rgba = encode_png(pixels, range(5))
    rgb = encode_png(pixels[..., :3], (4, 3))
    return [
        rgba,
        rgb,
        rgb,
        encode_png(pixels[..., :1]),
        rgb[:-1],
        rgb[:8],
        b"GIF89a",
        b"",
        None,
    ]


def write_edge_case_tables(data_dir):
    apis, images = _MockApis(), _image_contents()
    _add_paginated_apis(apis)
    _add_other_apis(apis)
    apis.recording.add(
        "a.png", gzip.compress(images[0]), reply={"content-encoding": "gzip"}
    )
    apis.recording.add("cut.png", images[4], sent_at=NOON)

    stale_timestamp = dt.datetime(2025, 1, 1)
    updated_at_by_code = {
        "T1": stale_timestamp,
        "T2": dt.datetime(2025, 3, 5, 10),
        "T3": stale_timestamp,
        "T5": stale_timestamp,
    }
    cyclic_chain_id = next(
        row["chain_id"] for row in apis.starts if row["style"] == "cursor"
    )
    saved_cursors = [
        (0, cyclic_chain_id, "a", 7),
        (1, cyclic_chain_id, "", 3),
        (1, cyclic_chain_id, "", 3),
        (2, cyclic_chain_id + 2, None, 1),
    ]
    watchlist = [
        (BASE_URL, code) for code in ("T1", "T1", "T5", "T6", "t1", "", None)
    ] + [(None, "T1")]
    watchlist = [
        {"entry_id": entry_id, "url": url, "code": code}
        for entry_id, (url, code) in enumerate(watchlist)
    ]
    boxes = [
        (0, "crate", 0, 0, 4, 6),
        (0, "crate", 0, 0, 4, 6),
        (0, "ball", 24, 19, 46, 41),
    ]
    boxes += [
        (1, "crate", 4, 3, 0, 0),
        (1, None, 0, 0, 4, 3),
        (1, "ball", -(2**31), 0, 2**31 - 1, 9),
    ]
    boxes += [(4, "cone", 0, 0, 5, 5), (1, "hat", 0, 0, 5, 5), (99, "cone", 0, 0, 5, 5)]
    article_html = "<p>out</article><ARTICLE><p>a<br>b<p><article><p>c</article>d<p>e</P>f</article><p>out"
    tables = {
        "responses": apis.recording.rows,
        "start_requests": apis.starts,
        **_growing_listings(),
        "api_hosts": [
            {"host": "api.example", "min_interval_ms": 1000, "quota_per_minute": 59},
            {"host": "api.mainshelf.example", "min_interval_ms": 0},
        ],
        "scan_configs": _configs(),
        "landed_pages": _landed_pages(),
        "title_store": [
            {"code": c, "name": "stored", "updated_at": t}
            for c, t in updated_at_by_code.items()
        ],
        "saved_cursors": [
            dict(
                zip(
                    ("save_id", "chain_id", "next_cursor", "next_page_index"),
                    saved_cursor,
                ),
                saved_at=NOON,
            )
            for saved_cursor in saved_cursors
        ],
        "watchlist": watchlist + watchlist[:1],
        "feed_pages": _feed_pages(),
        "site_pages": _site_pages(),
        "pages": [
            {"page_id": 0, "html": article_html},
            {"page_id": 1, "url": BASE_URL},
        ],
        "image_files": [
            {"image_id": image_id, "origin": f"{image_id}.png", "content": content}
            | {"subset": ("train", "test", None)[image_id % 3]}
            for image_id, content in enumerate(images)
        ],
        "image_boxes": [
            dict(zip(("image_id", "label", "x0", "y0", "x1", "y1"), box), box_id=box_id)
            for box_id, box in enumerate(boxes)
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
