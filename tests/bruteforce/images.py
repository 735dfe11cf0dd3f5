"""Pure-Python reference implementations for PNG decoding and flood-fill object detection."""

import struct
import zlib
from collections import Counter
from functools import cache

from tests.bruteforce.basics import Client, group, request
from tests.bruteforce.web import extract_link_targets

LABELS = ("crate", "ball", "cone")
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def predict(filter_type, left, up, upper_left):
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


@cache
def decode(content):
    """Decode a PNG to (width, height, channels, scanlines), or return None if it is invalid."""
    if not content or content[:8] != PNG_SIGNATURE:
        return None
    chunks, remaining = {}, content[8:]
    while b"IEND" not in chunks:
        end = int.from_bytes(remaining[:4]) + 8
        if len(remaining) < end + 4 or zlib.crc32(remaining[4:end]) != int.from_bytes(
            remaining[end : end + 4]
        ):
            return None
        chunks[remaining[4:8]] = chunks.get(remaining[4:8], b"") + remaining[8:end]
        remaining = remaining[end + 4 :]
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    data = zlib.decompress(chunks[b"IDAT"])
    stride = width * channels + 1
    rows = [bytes(stride - 1 + channels)]
    for start in range(0, height * stride, stride):
        filter_type, prev_row, row = (
            data[start],
            rows[-1],
            bytearray(channels) + data[start + 1 : start + stride],
        )
        for x in range(channels, len(row)) if filter_type else ():
            left, up = row[x - channels], prev_row[x]
            predictor = (
                (left, up)[filter_type - 1]
                if filter_type < 3
                else predict(filter_type, left, up, prev_row[x - channels])
            )
            row[x] = (row[x] + predictor) % 256
        rows.append(row)
    return width, height, channels, [bytes(row[channels:]) for row in rows[1:]]


def _iter_pixels(content):
    _, _, channels, rows = decode(content)
    for y, row in enumerate(rows):
        planes = (
            [row] * 3
            if channels == 1
            else [row[channel::channels] for channel in range(3)]
        )
        yield from (((x, y), pixel) for x, pixel in enumerate(zip(*planes)))


@cache
def objects(content):
    pixel_labels = {
        position: LABELS[pixel.index(max(pixel))]
        for position, pixel in _iter_pixels(content)
        if max(pixel) >= 160 and sorted(pixel)[1] < 100
    }
    detections = []
    while pixel_labels:
        position, label = pixel_labels.popitem()
        region = [position]
        for x, y in region:
            for neighbour in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)):
                if pixel_labels.get(neighbour) == label:
                    del pixel_labels[neighbour]
                    region.append(neighbour)
        xs, ys = zip(*region)
        box = min(xs), min(ys), max(xs) + 1, max(ys) + 1
        if len(region) >= 12 and len(region) / _area(*box) >= 0.5:
            detections.append((label, len(region) / _area(*box), box))
    return detections


def _area(x0, y0, x1, y1):
    return max(x1 - x0, 0) * max(y1 - y0, 0)


def overlap(one, other):
    intersection = _area(*map(max, one[:2], other[:2]), *map(min, one[2:], other[2:]))
    return intersection / (_area(*one) + _area(*other) - intersection)


def get_ground_truth_boxes(data):
    """Return valid bounding boxes grouped by (image_id, label) and ordered by box_id."""
    rows = sorted(data["image_boxes"], key=lambda row: row["box_id"])
    valid_rows = (
        r
        for r in rows
        if None not in r.values() and r["x0"] < r["x1"] and r["y0"] < r["y1"]
    )
    by_image_label = group(valid_rows, lambda row: (row["image_id"], row["label"]))
    return {
        k: [(r["x0"], r["y0"], r["x1"], r["y1"]) for r in box_rows]
        for k, box_rows in by_image_label.items()
    }


def image_inventory(data):
    for content, rows in group(
        data["image_files"], lambda row: row["content"] or b""
    ).items():
        stats = [None] * 4
        outcome = "corrupt" if content[:8] == PNG_SIGNATURE else "not_png"
        if decode(content):
            width, height, channels, _ = decode(content)
            brightness = sum(sum(pixel) for _, pixel in _iter_pixels(content)) / (
                3 * width * height
            )
            stats = [width, height, channels, brightness]
            outcome = "ok"
        canonical_id = min(row["image_id"] for row in rows) if content else None
        for row in rows:
            yield row["image_id"], outcome if content else "empty", len(
                content
            ), *stats, canonical_id


def detected_objects(data):
    for row in data["image_files"]:
        for label, score, box in (
            objects(row["content"]) if decode(row["content"]) else ()
        ):
            yield row["image_id"], row["origin"], label, score, *box


def detection_quality(data):
    ground_truth = get_ground_truth_boxes(data)
    rows = [
        r
        for r in data["image_files"]
        if r["subset"] in ("train", "test") and decode(r["content"])
    ]
    for label in LABELS:
        for threshold_pct in (50, 70, 90):
            precision_hits, recall_hits = [], []
            for row in rows:
                true_boxes = ground_truth.get((row["image_id"], label), [])
                detections = objects(row["content"])
                pred_boxes = [
                    box
                    for name, score, box in detections
                    if name == label and score >= threshold_pct / 100
                ]
                precision_hits += [
                    any(overlap(a, b) >= 0.5 for b in true_boxes) for a in pred_boxes
                ]
                recall_hits += [
                    any(overlap(a, b) >= 0.5 for a in pred_boxes) for b in true_boxes
                ]
            metrics = (
                sum(hits) / len(hits) if hits else None
                for hits in (precision_hits, recall_hits)
            )
            yield label, threshold_pct, len(precision_hits), len(recall_hits), sum(
                precision_hits
            ), sum(recall_hits), *metrics


def objects_on_pages(data):
    urls_per_page = (
        {url for url, _ in extract_link_targets(row, ["img"], "src")}
        for row in data["site_pages"]
    )
    for url, capture_count in Counter(
        url for urls in urls_per_page for url in urls
    ).items():
        result = Client(data).fetch(request({"url": url}), url)
        counts = [None] * 3
        outcome = "undecodable" if result.outcome == "page" else "unanswered"
        if result.outcome == "page" and decode(result.body):
            labels = [label for label, _, _ in objects(result.body)]
            counts, outcome = map(labels.count, LABELS), "ok"
        yield url, capture_count, outcome, *counts
