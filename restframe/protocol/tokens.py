"""Pagination tokens: the supported JSONPath subset, and extracting a value from one page within a task.

``restframe.functions.json`` evaluates the same paths on whole columns.
"""

from __future__ import annotations

import json
import re
import sys
from functools import lru_cache
from json.scanner import py_make_scanner

MISSING = "null"
MAX_LONG = 2**63 - 1

# Both patterns behave the same in Python and Java, so they are also used to validate columns.
STEP_PATTERN = (
    r"""\.([^.\[\]()*?'" ]++)(?!\()|\['([^']*)'\]|\[([0-9]{1,9}|-[1-9][0-9]{0,8})\]"""
)
PATH_PATTERN = rf"\$(?:{STEP_PATTERN})*(?:\.length\(\))?"
LENGTH_SUFFIX = ".length()"

_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,19})")


@lru_cache(maxsize=1024)
def parse_path(path: str) -> tuple[tuple[str | int, ...], bool]:
    """Return the object keys and array indexes of a path, and whether it ends in ``.length()``."""
    if not re.fullmatch(PATH_PATTERN, path):
        raise ValueError(
            f"unsupported JSON path {path!r}: use $, .name, ['name'], [n], [-n] "
            "and a final .length()"
        )
    steps = tuple(
        int(index) if index else dotted_key or quoted_key
        for dotted_key, quoted_key, index in re.findall(STEP_PATTERN, path)
    )
    return steps, path.endswith(LENGTH_SUFFIX)


class RawNumber(str):
    """A JSON number kept as its source text, because a cursor must be sent back to the API unchanged."""


def load_json(text: str) -> object:
    """Parse strict JSON of any size and depth, keeping numbers as text; raise ValueError if it is invalid."""
    decoder = json.JSONDecoder(
        parse_float=RawNumber,
        parse_int=_parse_raw_integer,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        ensure_recursion_limit(text)
        decoder.scan_once = py_make_scanner(decoder)
        return decoder.decode(text)


def ensure_recursion_limit(text: str) -> None:
    """Increase the recursion limit to cover the maximum possible nesting depth of the JSON ``text``."""
    sys.setrecursionlimit(
        max(sys.getrecursionlimit(), 1000 + 3 * (text.count("[") + text.count("{")))
    )


def read_token(text: str, path: str) -> str | None:
    """Return the value at ``path`` as text, or None if it is missing or null, or the JSON is invalid."""
    steps, has_length_suffix = parse_path(path)
    try:
        value = load_json(text)
        for step in steps:
            if not isinstance(value, list if isinstance(step, int) else dict):
                return None
            value = value[step]
    except (ValueError, LookupError):
        return None
    if has_length_suffix:
        return str(len(value)) if isinstance(value, list) else None
    if value is None:
        return None
    return (
        (value if isinstance(value, str) else _to_compact_json(value))
        .encode(errors="replace")
        .decode()
    )


def parse_integer(text: str | None) -> int | None:
    """Parse an optional sign and ASCII digits as a 64-bit integer; return None for anything else."""
    match = _INTEGER.fullmatch(text or "")
    if not match:
        return None
    number = int(match[1] + match[2])
    return number if -MAX_LONG - 1 <= number <= MAX_LONG else None


def add_step(text: str | None, step: int) -> str | None:
    """Add ``step`` to an integer string; return None if it is not an integer or the sum overflows."""
    number = parse_integer(text)
    if number is None or not -MAX_LONG - 1 <= number + step <= MAX_LONG:
        return None
    return str(number + step)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_raw_integer(text: str) -> RawNumber:
    return RawNumber("0" if text == "-0" else text)


def _to_compact_json(value: object) -> str:
    """Serialize to JSON without whitespace. The stack holds pending values, and delimiters as bytes."""
    parts, stack = [], [value]
    while stack:
        match item := stack.pop():
            case bytes() | RawNumber():
                parts.append(item if isinstance(item, str) else item.decode())
            case list():
                stack += [
                    b"]",
                    *[part for element in item for part in (b",", element)][:0:-1],
                    b"[",
                ]
            case dict():
                stack += [
                    b"}",
                    *[part for key in item for part in (b",", key, b":", item[key])][
                        :0:-1
                    ],
                    b"{",
                ]
            case _:
                parts.append(json.dumps(item, ensure_ascii=False))
    return "".join(parts)
