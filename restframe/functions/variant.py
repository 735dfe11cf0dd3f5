"""Variant encoder for valid JSON documents that exceed the limits of Spark's parser.

Uses Parquet's variant encoding, with four bytes for every count, field ID and offset.
"""

from __future__ import annotations

import struct
from itertools import accumulate

from restframe.protocol.tokens import RawNumber, parse_integer

# Header bytes for the metadata and for each value type.
_METADATA = b"\xc1"
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_STRING = b"\x40"
_OBJECT = b"\x7e"
_ARRAY = b"\x1f"
_CONSTANTS = {None: b"\x00", True: b"\x04", False: b"\x08"}


def to_variant(document: object) -> dict[str, bytes]:
    """Encode a ``load_json`` result as the ``value`` and ``metadata`` buffers that Arrow passes to Spark."""
    key_ids: dict[str, int] = {}
    value = _encode(document, key_ids)
    return {
        "value": value,
        "metadata": _encode_container(
            _METADATA, [key.encode(errors="replace") for key in key_ids]
        ),
    }


def _encode(value: object, key_ids: dict[str, int]) -> bytes:
    match value:
        case RawNumber():
            integer = parse_integer(value)
            return (
                _DOUBLE + struct.pack("<d", float(value))
                if integer is None
                else _LONG + struct.pack("<q", integer)
            )
        case str():
            encoded = value.encode(errors="replace")
            return _STRING + struct.pack("<I", len(encoded)) + encoded
        case list():
            return _encode_container(
                _ARRAY, [_encode(element, key_ids) for element in value]
            )
        case dict():
            # Spark's field lookup expects keys in Java string (UTF-16) order.
            sorted_keys = sorted(
                value, key=lambda key: key.encode("utf-16-be", "replace")
            )
            field_ids = [key_ids.setdefault(key, len(key_ids)) for key in sorted_keys]
            return _encode_container(
                _OBJECT,
                [_encode(value[key], key_ids) for key in sorted_keys],
                *field_ids,
            )
    return _CONSTANTS[value]


def _encode_container(header: bytes, elements: list[bytes], *field_ids: int) -> bytes:
    index_values = [
        len(elements),
        *field_ids,
        *accumulate(map(len, elements), initial=0),
    ]
    return b"".join(
        [header, struct.pack(f"<{len(index_values)}I", *index_values), *elements]
    )
