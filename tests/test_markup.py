"""Tests for HTML tokenization and URL resolution, covering edge cases where lenient parsers differ."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from restframe.functions.markup import Markup
from restframe.functions.urls import resolve_url
from restframe.operators.web import select_elements
from restframe.sources.files import read_html
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("html", "tags", "text"),
    [
        ("a < b <3 </", [], "a < b <3 </"),
        ('a<b x="never closed>c', [], "a"),
        ("a</>b</ x>c<?pi>d<!x>e", [], "abcde"),
        ("a<!-->b<!--->c<!-- <i> --!>d<!-- <i>", [], "abcd"),
        ("<STYLE>a<i></stylex></style\n>b", ["style", "/style"], "b"),
        ("<script><!--<script></script>--></script>a", ["script", "/script"], "a"),
        ("<script><!--</script>a<script/><i>", ["script", "/script", "script"], "a"),
        ("<i x='>'>a</I y='>'><br/>", ["i", "/i", "br"], "a"),
        (
            "&amp &notit; &#x41;&#0;&#150;&#1; &no; &am<i>p;",
            ["i"],
            "& ¬it; A�–\x01 &no; &amp;",
        ),
        (" \r\n a&#32;\f b&nbsp; ", [], "a b\xa0"),
    ],
)
def test_extracts_tags_and_text(html, tags, text):
    page = Markup(f"<p>{html}")
    assert [name for name in page.names[1:] if name] == tags
    assert page.text(0, len(page.names)) == text


def test_parses_attributes():
    page = Markup(
        "<a HREF = ?a&copy=1&amp;b&lt href=2 hidden x=a/ y=' 1 '/z=\"\"=q w=>"
    )
    expected = {
        "href": "?a&copy=1&b<",
        "hidden": "",
        "x": "a/",
        "y": " 1 ",
        "z": "",
        "=q": "",
        "w": "",
    }
    assert page.attributes(0) == expected


@given(st.lists(st.sampled_from([*"<>/=\"'!-& ;#ax9", "script", "style"])).map("".join))
def test_arbitrary_markup_does_not_raise(html):
    page = Markup(html)
    for index, name in enumerate(page.names):
        assert isinstance(page.text(index, len(page.names)), str)
        assert not name or isinstance(page.attributes(index), dict)


@pytest.mark.parametrize(
    "piece", ["<a ", "<a x='", "<!--", "<script><!--<script>", "<", "&#9"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.monotonic()
    Markup("<p>" + piece * 100_000).text(0, 1)
    assert time.monotonic() - start_time < 5


@pytest.mark.parametrize(
    ("link", "target"),
    [
        ("", "http://h/b/c;p?q"),
        (" #part\n", "http://h/b/c;p?q"),
        ("?", "http://h/b/c;p?"),
        ("d//e/./f/..", "http://h/b/d//e/"),
        ("../../../d?x/../y", "http://h/d?x/../y"),
        ("/./d.", "http://h/d."),
        ("//Other", "http://Other"),
        ("HTTPS://x/a/../b", "HTTPS://x/b"),
        ("http:d", "http:d"),
    ],
)
def test_resolves_links_without_extra_normalization(link, target):
    assert resolve_url("http://h/b/c;p?q#old", link) == target


def test_reads_html_directory_as_dataframe(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.html").write_bytes(b"<h2>caf\xe9</h2>")
    (tmp_path / "notes.txt").write_text("<h2>no page</h2>")
    elements_df = select_elements(read_html(spark, str(tmp_path)), ["H2"])
    assert_rows_equal(
        elements_df, [(f"file:{tmp_path}/deep/a.html", 0, "h2", {}, "caf�")]
    )
