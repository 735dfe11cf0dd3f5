"""Tokenize an HTML document into a flat sequence of tags, following the HTML standard's tokenizer.

Tags are never inserted or reordered, and malformed markup never raises. ``html.parser`` would be slower,
and its handling of truncated tags, comments and attribute entities varies between Python releases.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache
from html import unescape
from html.entities import html5

_SPACE = r"\t\n\f\r "
_NAME_END = rf"[{_SPACE}/>]"
_ATTRIBUTE_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
# After "<!--", a script may contain a nested script whose end tag doesn't close the outer one.
_ESCAPED = rf"(?!-->|</script{_NAME_END})."
_INNER_SCRIPT = rf"<script{_NAME_END}(?:{_ESCAPED})*+(?:</script{_NAME_END})?"
_SCRIPT = (
    rf"(?:[^<]++|<!(?=--)(?:{_INNER_SCRIPT}|{_ESCAPED})*+|<(?!/script{_NAME_END}))*+"
)
_STYLE = rf"(?:[^<]++|<(?!/style{_NAME_END}))*+"
_MARKUP = re.compile(
    rf"<(?:(?=(script{_NAME_END})|(style{_NAME_END})|)(?P<name>/?[a-z][^{_SPACE}/>]*+)"
    rf"(?P<attributes>(?:[{_SPACE}/]++|{_ATTRIBUTE_NAME}(?:{_EQUALS}{_VALUE})?+)*+)>"
    rf"(?P<source>(?(1){_SCRIPT}|(?(2){_STYLE})))"
    r"|/?[a-z].*"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?:[!?]|/(?!\Z))[^>]*+>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(rf"({_ATTRIBUTE_NAME})(?:{_EQUALS}({_VALUE}))?")
_ENTITY = re.compile(r"&(?:#0*([0-9]+);?|#[xX]0*([0-9a-fA-F]+);?|([a-zA-Z0-9]+[;=]?))")
_SPACES = re.compile(rf"[{_SPACE}]{{2,}}|[\t\n\f\r]")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Markup:
    """A tokenized document. ``names`` holds the lowercase tag names, with end tags prefixed by a slash."""

    def __init__(self, html: str) -> None:
        parts = _MARKUP.split(html.replace("\r\n", "\n").replace("\r", "\n"))
        stride = _MARKUP.groups + 1
        group_index = _MARKUP.groupindex
        self.names = list(map(_ascii_lower, parts[group_index["name"] :: stride]))
        self._attributes = parts[group_index["attributes"] :: stride]
        self._sources = parts[group_index["source"] :: stride]
        self._texts_after = parts[stride::stride]

    def attributes(self, tag_index: int) -> dict[str, str]:
        """Return a tag's decoded attributes, keeping the first of any duplicates."""
        attrs = {}
        for name, value in _ATTRIBUTE.findall(
            self._attributes[tag_index].replace("\0", _REPLACEMENT)
        ):
            value = value[1:-1] if value.startswith(('"', "'")) else value
            attrs.setdefault(
                _ascii_lower(name), _ENTITY.sub(_decode_attribute_entity, value)
            )
        return attrs

    def source(self, tag_index: int) -> str:
        """Return the raw content of a script or style element."""
        return self._sources[tag_index]

    def text(self, start: int, end: int) -> str:
        """Return the text between two tags, collapsing each run of ASCII whitespace to one space."""
        parts = self._texts_after[start:end]
        text = "".join(
            [
                _ENTITY.sub(_decode_entity, part) if "&" in part else part
                for part in parts
            ]
        )
        return _SPACES.sub(" ", text).strip(" ")


@lru_cache(maxsize=4096)
def _ascii_lower(name: str | None) -> str:
    return (name or "").translate(_ASCII_LOWER)


def _decode_entity(entity: re.Match) -> str:
    decimal, hexadecimal, name = entity.groups()
    if name:
        return html5.get(name) or unescape(entity[0])
    if len(decimal or hexadecimal) > 7:
        return _REPLACEMENT
    code_point = int(decimal) if decimal else int(hexadecimal, 16)
    # The HTML standard keeps the control characters that unescape drops.
    return unescape(f"&#{code_point};") or chr(code_point)


def _decode_attribute_entity(entity: re.Match) -> str:
    # Named entities must match exactly, so "&copy" in "?a=1&copy=2" isn't decoded as a copyright sign.
    return html5.get(entity[3], entity[0]) if entity[3] else _decode_entity(entity)
