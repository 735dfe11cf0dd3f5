"""Decode PNG bytes into pixels. Spark's image source reads only files, not columns."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel by colour type: greyscale, RGB, greyscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
# First row, first column, row step and column step of each pass, by interlace method.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
_SUB, _UP, _AVERAGE, _PAETH = range(1, 5)


def decode(content: bytes) -> np.ndarray | None:
    """Decode an 8-bit PNG to a (height, width, channels) array; None if truncated, corrupt or unsupported."""
    try:
        header, compressed = _read_chunks(content)
        width, height, bit_depth, colour_type, compression, filter_method, interlace = (
            struct.unpack(">IIBBBBB", header)
        )
        if bit_depth != 8 or compression or filter_method or not width or not height:
            return None
        return _read_passes(
            compressed,
            (height, width, _CHANNELS[colour_type]),
            _INTERLACE_PASSES[interlace],
        )
    except (ValueError, KeyError, OverflowError, struct.error, zlib.error):
        return None


def to_rgb(samples: np.ndarray) -> np.ndarray:
    """Convert samples to RGB, replicating greyscale across channels and dropping alpha."""
    return (
        samples[..., :3]
        if samples.shape[2] >= 3
        else samples[..., :1].repeat(3, axis=2)
    )


def _read_chunks(content: bytes) -> tuple[bytes, bytes]:
    """Validate every chunk through IEND, and return the header and the compressed image data."""
    if not content.startswith(SIGNATURE):
        raise ValueError("no PNG signature")
    offset, chunk_type, chunks = len(SIGNATURE), None, []
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        if zlib.crc32(chunk_type + data) != checksum or (chunk_type == b"IHDR") == bool(
            chunks
        ):
            raise ValueError("damaged or misplaced chunk")
        chunks.append((chunk_type, data))
        offset += length + 12
    return chunks[0][1], b"".join(
        data for chunk_type, data in chunks if chunk_type == b"IDAT"
    )


def _read_passes(
    compressed: bytes, shape: tuple[int, int, int], passes: list[tuple]
) -> np.ndarray:
    height, width, channels = shape
    grids = [
        (range(top, height, row_step), range(left, width, col_step))
        for top, left, row_step, col_step in passes
    ]
    grids = [(rows, columns) for rows, columns in grids if rows and columns]
    sizes = [len(rows) * (1 + len(columns) * channels) for rows, columns in grids]
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(compressed, sum(sizes) + 1)
    if len(data) != sum(sizes) or not decompressor.eof:
        raise ValueError("image data of the wrong size")

    samples = np.empty(shape, np.uint8)
    parts = np.split(np.frombuffer(data, np.uint8), np.cumsum(sizes))
    for (rows, columns), part in zip(grids, parts):
        pass_slices = slice(rows.start, None, rows.step), slice(
            columns.start, None, columns.step
        )
        samples[pass_slices] = _unfilter(part.reshape(len(rows), -1), channels)
    return samples


def _unfilter(scanlines: np.ndarray, channels: int) -> np.ndarray:
    """Reverse each scanline's filter. ``uint8`` sums wrap modulo 256, as PNG requires."""
    filter_types = scanlines[:, 0]
    rows = scanlines[:, 1:].copy().reshape(len(scanlines), -1, channels)
    rows[filter_types == _SUB] = rows[filter_types == _SUB].cumsum(
        axis=1, dtype=np.uint8
    )
    if (filter_types > _PAETH).any():
        raise ValueError("unknown line filter")
    if (filter_types >= _AVERAGE).any():
        return _unfilter_by_diagonals(filter_types, rows)
    for row_index in np.flatnonzero(filter_types[1:] == _UP):
        rows[row_index + 1] += rows[row_index]
    return rows


def _unfilter_by_diagonals(filter_types: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Unfilter a whole anti-diagonal at a time, since each pixel depends only on pixels to its left and above."""
    height, width, channels = rows.shape
    pixels, filter_types = rows.reshape(-1, channels), filter_types.repeat(
        channels
    ).reshape(height, channels)
    is_up, is_average, is_paeth = (
        filter_types == filter_type for filter_type in (_UP, _AVERAGE, _PAETH)
    )
    # Rolling buffers for the last three diagonals, indexed by row and padded with a leading row of zeros.
    current, previous, earlier = np.zeros((3, height + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        top = max(diagonal - width + 1, 0)
        end = min(diagonal + 1, height)
        left = previous[top + 1 : end + 1]
        up = previous[top:end]
        corner = earlier[top:end]
        d_left = abs(up - corner)
        d_up = abs(left - corner)
        d_corner = abs(left + up - 2 * corner)
        paeth = np.where(
            d_left <= np.minimum(d_up, d_corner),
            left,
            np.where(d_up <= d_corner, up, corner),
        )
        predictor = (
            paeth * is_paeth[top:end]
            + (left + up >> 1) * is_average[top:end]
            + up * is_up[top:end]
        )
        diagonal_pixels = pixels[diagonal + top * (width - 1) :: max(width - 1, 1)][
            : end - top
        ]
        diagonal_pixels[:] = current[top + 1 : end + 1] = (
            diagonal_pixels + predictor
        ) & 255
        current, previous, earlier = earlier, current, previous
    return rows
