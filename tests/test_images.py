"""Tests for image decoding, pluggable detectors and trained detector accuracy on held-out images."""

import time
from functools import partial

import numpy as np
import pytest

from restframe.functions import png
from restframe.functions.detectors import OnnxDetector, PrimaryColourDetector
from restframe.operators.images import detect_objects
from restframe.plans.images import learned_detections
from restframe.sources.files import read_images, read_photos
from tests.bruteforce import images as slow
from tests.support import assert_rows_equal, encode_png


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 2, 2), (11, 17, 3), (20, 9, 4)])
def test_png_round_trip(shape, interlaced):
    pixels = np.random.default_rng(0).integers(0, 256, shape)
    assert np.array_equal(
        png.decode(encode_png(pixels, (4, 3, 2, 1, 0), interlaced)), pixels
    )


def test_truncated_or_corrupt_png_decodes_to_none():
    png_bytes = encode_png(np.ones((3, 3, 3)))
    for index in range(len(png_bytes)):
        assert png.decode(png_bytes[:index]) is None
        assert (
            png.decode(
                png_bytes[:index]
                + bytes([png_bytes[index] ^ 1])
                + png_bytes[index + 1 :]
            )
            is None
        )


@pytest.mark.parametrize("seed", range(5))
def test_detected_regions_match_flood_fill(seed):
    palette = np.array([[160, 99, 99], [0, 255, 0], [0, 0, 200], [160, 100, 0]])
    pixels = (
        palette[np.random.default_rng(seed).integers(0, 4, (20, 30))]
        .repeat(2, 0)
        .repeat(2, 1)
    )
    detections = (
        box for box in PrimaryColourDetector(slow.LABELS)(pixels) if box.score >= 0.5
    )
    assert_rows_equal(
        [(*box[:2], box[2:]) for box in detections], slow.objects(encode_png(pixels))
    )


@pytest.mark.parametrize("read", [read_images, read_photos])
def test_image_readers_produce_same_detections(spark, tmp_path, read):
    pixels = np.full((9, 12, 4), 50)
    pixels[1:5, 2:7, 0] = 200
    for channels in (3, 4):
        (tmp_path / f"{channels}.png").write_bytes(encode_png(pixels[..., :channels]))
    (tmp_path / "notes.png").write_text("no image")
    detections_df = detect_objects(
        read(spark, str(tmp_path)), partial(PrimaryColourDetector, slow.LABELS)
    )
    assert_rows_equal(detections_df.drop("origin"), [("crate", 1.0, 2, 1, 7, 5)] * 2)


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as protobuf. Values may be integers, strings or encoded messages."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number * 8 + 2) + encode_varint(len(data)) + data
            )
    return encoded


def build_brightness_model():
    """Build an ONNX model that predicts one fixed bounding box, scored by the image's mean brightness."""

    def make_node(op_type, inputs, output, *extra_fields):
        return 1, encode_protobuf(
            *((1, name) for name in inputs), (2, output), (4, op_type), *extra_fields
        )

    def make_initializer(name, values):
        array = np.array(values, np.float32)
        return 5, encode_protobuf(
            *((1, size) for size in array.shape),
            (2, 1),
            (8, name),
            (9, array.tobytes()),
        )

    def make_value_info(field_number, name, element_type):
        return field_number, encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    graph = encode_protobuf(
        make_node(
            "Cast",
            ["image"],
            "pixels",
            (5, encode_protobuf((1, "to"), (3, 1), (20, 2))),
        ),
        make_node(
            "ReduceMean",
            ["pixels"],
            "mean",
            (5, encode_protobuf((1, "keepdims"), (3, 0), (20, 2))),
        ),
        make_node("Div", ["mean", "white"], "detection_scores"),
        make_node("Identity", ["box"], "detection_boxes"),
        make_node("Identity", ["class"], "detection_classes"),
        make_initializer("white", [[256]]),
        make_initializer("box", [[[0.25, 0.5, 0.75, 1.5]]]),
        make_initializer("class", [[1]]),
        make_value_info(11, "image", 2),
        *(
            make_value_info(12, f"detection_{name}", 1)
            for name in ("boxes", "classes", "scores")
        ),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_detector_runs_on_image_directory(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_brightness_model())
    for name, brightness in (("dark", 64), ("light", 192)):
        (tmp_path / f"{name}.png").write_bytes(
            encode_png(np.full((8, 20, 1), brightness))
        )
    load_detector = partial(
        OnnxDetector, str(tmp_path / "model.onnx"), ["nothing", "lamp"]
    )
    detections_df = detect_objects(
        read_images(spark, str(tmp_path)), load_detector, min_score=0.5
    )
    assert_rows_equal(
        detections_df, [(f"file:{tmp_path}/light.png", "lamp", 0.75, 10, 2, 20, 6)]
    )


def test_trained_detector_precision_and_recall_on_held_out_images(spark, sample):
    images_by_id = {
        row["image_id"]: row
        for row in sample["image_files"]
        if slow.decode(row["content"])
    }
    held_out_ids = {
        image_id for image_id, row in images_by_id.items() if row["subset"] == "test"
    }
    unmatched_boxes = {
        key: boxes
        for key, boxes in slow.get_ground_truth_boxes(sample).items()
        if key[0] in held_out_ids
    }
    n_ground_truth = sum(map(len, unmatched_boxes.values()))
    match_flags = []
    predictions = learned_detections(spark, sample.folder).collect()
    for image_id, label, score, *box in sorted(
        predictions, key=lambda row: (-row.score, row[3:])
    ):
        width, height, *_ = slow.decode(images_by_id[image_id]["content"])
        assert (
            images_by_id[image_id]["subset"] != "train"
            and label in slow.LABELS
            and 0 <= score <= 1
        )
        assert 0 <= box[0] < box[2] <= width and 0 <= box[1] < box[3] <= height
        if image_id in held_out_ids:
            best_match = max(
                unmatched_boxes.get((image_id, label), []),
                key=partial(slow.overlap, box),
                default=None,
            )
            match_flags.append(
                best_match is not None and slow.overlap(box, best_match) >= 0.5
            )
            if match_flags[-1]:
                unmatched_boxes[image_id, label].remove(best_match)
    assert sum(match_flags) / len(match_flags) >= 0.7
    assert sum(match_flags) / n_ground_truth >= 0.7


def test_large_paeth_filtered_image_decodes_quickly():
    scanlines = np.random.default_rng(0).integers(
        0, 256, (1080, 1 + 1920 * 3), np.uint8
    )
    scanlines[:, 0] = 4
    start_time = time.process_time()
    pixels = png._unfilter(scanlines, 3)
    assert time.process_time() - start_time < 2
    assert (
        pixels[0] == scanlines[0, 1:].reshape(-1, 3).cumsum(axis=0, dtype=np.uint8)
    ).all()
