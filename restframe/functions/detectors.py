"""Object detectors that run on a single RGB image, used by ``restframe.operators.images``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import import_module
from typing import NamedTuple

import numpy as np

from restframe.storage import read_file


class BoundingBox(NamedTuple):
    """A detection covering the pixels ``x0 <= x < x1`` and ``y0 <= y < y1``."""

    label: str
    score: float
    x0: int
    y0: int
    x1: int
    y1: int


Detector = Callable[[np.ndarray], Iterable[BoundingBox]]


@dataclass(frozen=True)
class PrimaryColourDetector:
    """Detects saturated red, green and blue regions, named by ``labels`` in that order.

    A pixel matches a colour if that channel is at least ``strong`` and the others are below ``weak``.
    The score is the fraction of the bounding box that the region fills.
    """

    labels: Sequence[str]
    strong: int = 160
    weak: int = 100
    min_pixels: int = 12

    def __call__(self, pixels: np.ndarray) -> Iterator[BoundingBox]:
        planes = np.ascontiguousarray(pixels.transpose(2, 0, 1))
        is_strong = planes >= self.strong
        is_weak = planes < self.weak
        class_map = sum(
            (is_strong[channel] & is_weak[channel - 1] & is_weak[channel - 2])
            * np.int8(channel + 1)
            for channel in range(3)
        )
        for class_id, area, x0, y0, x1, y1 in find_connected_regions(class_map):
            if area >= self.min_pixels:
                yield BoundingBox(
                    self.labels[class_id - 1],
                    area / ((x1 - x0) * (y1 - y0)),
                    x0,
                    y0,
                    x1,
                    y1,
                )


class OnnxDetector:
    """Runs a pretrained detection network, such as an SSD, from an ONNX file on shared storage.

    The network takes a batch of 8-bit RGB images. ``outputs`` names the tensors for the boxes (top, left,
    bottom and right, normalized to 0-1), the class IDs (which index ``labels``) and the scores.
    """

    def __init__(
        self,
        path: str,
        labels: Sequence[str] | Mapping[int, str],
        outputs: Sequence[str] = (
            "detection_boxes",
            "detection_classes",
            "detection_scores",
        ),
    ) -> None:
        onnxruntime = import_module("onnxruntime")
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(read_file(path), options)
        self._labels = labels
        self._outputs = list(outputs)

    def __call__(self, pixels: np.ndarray) -> Iterator[BoundingBox]:
        batch = {
            self._network.get_inputs()[0].name: np.ascontiguousarray(pixels[np.newaxis])
        }
        boxes, class_ids, scores = (
            output[0] for output in self._network.run(self._outputs, batch)
        )
        corners = (
            np.rint(boxes.clip(0, 1) * np.tile(pixels.shape[:2], 2))
            .astype(int)
            .tolist()
        )
        for (y0, x0, y1, x1), class_id, score in zip(
            corners, class_ids.tolist(), scores.tolist()
        ):
            if x0 < x1 and y0 < y1:
                yield BoundingBox(self._labels[int(class_id)], score, x0, y0, x1, y1)


def find_connected_regions(class_map: np.ndarray) -> list[tuple[int, ...]]:
    """Return the class ID, pixel count and bounding box of each 4-connected component with a class above 0.

    Uses union-find over horizontal runs of equal pixels, since there are far fewer runs than pixels.
    """
    width = class_map.shape[1]
    is_start = np.ones(class_map.shape, bool)
    is_start[:, 1:] = class_map[:, 1:] != class_map[:, :-1]
    run_starts = np.flatnonzero(is_start)
    run_lengths = np.diff(run_starts, append=class_map.size)
    is_foreground = class_map.flat[run_starts] > 0
    run_starts = run_starts[is_foreground]
    run_lengths = run_lengths[is_foreground]

    connects_below = (
        (class_map[1:] == class_map[:-1])
        & (class_map[1:] > 0)
        & (is_start[1:] | is_start[:-1])
    )
    upper_pixels = np.flatnonzero(connects_below)
    parents = list(range(len(run_starts)))

    def find_root(run: int) -> int:
        while parents[run] != run:
            parents[run] = run = parents[parents[run]]
        return run

    for above, below in (
        np.searchsorted(run_starts, [upper_pixels, upper_pixels + width], "right") - 1
    ).T.tolist():
        parents[find_root(below)] = find_root(above)

    regions = {}
    for run, (start, length) in enumerate(
        zip(run_starts.tolist(), run_lengths.tolist())
    ):
        y, x = divmod(start, width)
        root = find_root(run)
        class_id, area, x0, y0, x1, _ = regions.get(root) or (
            int(class_map[y, x]),
            0,
            x,
            y,
            x,
            y,
        )
        regions[root] = (
            class_id,
            area + length,
            min(x0, x),
            y0,
            max(x1, x + length),
            y + 1,
        )
    return list(regions.values())
