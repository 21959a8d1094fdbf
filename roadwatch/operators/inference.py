"""Batch object detection over decoded frames.

``detect_objects`` runs a caller-supplied detector on Arrow batches of frames: it is
built once per task from a factory, so model weights load once per partition, not per
frame.  The output is one row per frame with its list of boxes, the same layout as stored
detector output.  Frames that failed to decode are set aside first.

``window_detector`` makes such a detector of a table of windows: a linear model over the
pixels, laid over every place of a frame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.detections import valid_frames
from roadwatch.schema import BOX_TYPE

Box = tuple[int, float, float, float, float, float]  # class_id, confidence, x1, y1, x2, y2
#: Frames that a detector gets at once, and the bytes of pixels beyond which it gets fewer.
FRAMES_AT_ONCE = 256
BYTES_AT_ONCE = 8_000_000
FOUND_SCHEMA = f"media_id string, frame_idx long, model_tag string, boxes array<{BOX_TYPE.simpleString()}>"


class Detector(Protocol):
    """Anything that maps BGR frames (H x W x 3 uint8 arrays) to box lists."""

    tag: str

    def __call__(self, frames: Sequence[np.ndarray]) -> list[list[Box]]: ...


def image_to_array(image: dict) -> np.ndarray:
    """Spark image struct (row-major BGR bytes) to an H x W x 3 uint8 array.

    One-channel frames are repeated to three channels and four-channel frames
    lose their alpha channel.
    """
    h, w, c = int(image["height"]), int(image["width"]), int(image["nChannels"])
    arr = np.frombuffer(image["data"], dtype=np.uint8).reshape(h, w, c)
    if c == 1:
        arr = np.repeat(arr, 3, axis=2)
    elif c == 4:
        arr = arr[:, :, :3]
    return arr


@dataclass(frozen=True)
class Window:
    """What a class looks like: the weighted sum of a window's bytes, plus ``bias``, is its
    score.  ``weights`` has the window's height, width and three channels."""

    class_id: int
    bias: int
    weights: np.ndarray = field(repr=False)

    def scores(self, frames: np.ndarray) -> np.ndarray:
        """Score of the window at every place of equally large frames.

        Added up by rows of the window, so that no pixel is copied for each place it is in.
        """
        height, width, channels = self.weights.shape
        down, across = frames.shape[1] - height + 1, frames.shape[2] - width + 1
        if down < 1 or across < 1:
            return np.zeros((len(frames), 0, 0))
        lines = frames.reshape(len(frames), frames.shape[1], -1)
        scores = np.full((len(frames), down, across), float(self.bias))
        for y, weights in enumerate(self.weights.reshape(height, -1)):
            places = np.lib.stride_tricks.sliding_window_view(lines[:, y : y + down], width * channels, axis=2)
            scores += places[:, :, ::channels] @ weights
        return scores


@dataclass(frozen=True)
class WindowDetector:
    """Finds the places where windows score high.

    A score of ``scale`` gives a confidence of 0.73, one of 0 gives 0.5.  Of places of one
    class that share more than half a window with a better one only the best is kept;
    of equal scores, the upper and then the left place.  Boxes are listed by falling
    confidence, then by class, row and column.
    """

    windows: tuple[Window, ...]
    min_confidence: float = 0.25
    scale: float = 10_000.0
    tag: str = "windows"

    def _best_places(self, scores: np.ndarray, height: int, width: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Frame, row, column and score of the places kept, a frame's best ones first."""
        least = self.scale * np.log(self.min_confidence / (1 - self.min_confidence))
        scores = np.where(scores >= least, scores, -np.inf)
        rows, columns = np.indices(scores.shape[1:])
        frames = np.arange(len(scores)) if scores.size else np.zeros(0, int)
        while len(frames):
            best = scores[frames].reshape(len(frames), -1).argmax(axis=1)
            y, x = np.divmod(best, scores.shape[2])
            score = scores[frames, y, x]
            frames, y, x, score = (c[score > -np.inf] for c in (frames, y, x, score))
            yield frames, y, x, score
            down = np.maximum(height - np.abs(rows - y[:, None, None]), 0)
            across = np.maximum(width - np.abs(columns - x[:, None, None]), 0)
            scores[frames] = np.where(2 * down * across > height * width, -np.inf, scores[frames])

    def __call__(self, frames: Sequence[np.ndarray]) -> list[list[Box]]:
        found: list[list[tuple]] = [[] for _ in frames]
        by_size: dict[tuple, list[int]] = {}
        for i, frame in enumerate(frames):
            by_size.setdefault(frame.shape, []).append(i)
        for members in by_size.values():
            pixels = np.stack([frames[i] for i in members]).astype(np.float64)
            for window in self.windows:
                height, width, _ = window.weights.shape
                for places in self._best_places(window.scores(pixels), height, width):
                    for n, y, x, score in zip(*(c.tolist() for c in places)):
                        found[members[n]].append((-score, window.class_id, y, x, height, width))
        sure = lambda less: float(1 / (1 + np.exp(less / self.scale)))
        return [
            [(c, sure(less), float(x), float(y), float(x + w), float(y + h)) for less, c, y, x, h, w in sorted(boxes)]
            for boxes in found
        ]


def window_detector(weights: DataFrame, **settings) -> Callable[[], WindowDetector]:
    """A detector of the windows in ``weights``: ``class_id``, ``window_height``,
    ``window_width``, ``bias`` and ``weights``, one per byte of the window, row by row.

    The windows are a model's parameters, a row per class, and travel with the tasks.
    """
    shape = lambda r: (r["window_height"], r["window_width"], 3)
    windows = tuple(
        Window(r["class_id"], r["bias"], np.array(r["weights"], np.float64).reshape(shape(r)))
        for r in weights.orderBy("class_id").collect()
    )
    return lambda: WindowDetector(windows, **settings)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The frames of a batch, in order, as many at once as a detector gets."""
    sizes = pc.binary_length(pc.struct_field(batch["image"], "data")).to_pylist()
    first = held = 0
    for i, size in enumerate(sizes):
        if i > first and (i - first == FRAMES_AT_ONCE or held + size > BYTES_AT_ONCE):
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if sizes:
        yield batch.slice(first)


def detect_objects(frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
    """One detection row per decodable frame: media_id, frame_idx, run_at,
    model_tag and the boxes the detector found.

    The detector gets a bounded number of frames at once, so that its memory doesn't depend
    on the number of frames.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = make_detector()
        names = BOX_TYPE.fieldNames()
        for batch in (portion for whole in batches for portion in _portions(whole)):
            images = [image_to_array(image) for image in batch["image"].to_pylist()]
            boxes = [[dict(zip(names, box)) for box in found] for found in detector(images)]
            yield pa.RecordBatch.from_pydict({
                "media_id": batch["media_id"], "frame_idx": batch["frame_idx"],
                "model_tag": pa.array([detector.tag] * len(images), pa.string()), "boxes": pa.array(boxes, box_lists),
            })

    numbers = [pa.field(name, pa.float32()) for name in BOX_TYPE.fieldNames()[1:]]
    box_lists = pa.list_(pa.struct([pa.field("class_id", pa.int32()), *numbers]))
    usable = valid_frames(frames).select("media_id", "frame_idx", "image")
    found = usable.mapInArrow(run, FOUND_SCHEMA)
    return found.select("media_id", "frame_idx", F.current_timestamp().alias("run_at"), "model_tag", "boxes")
