"""Objects followed through the frames of a video.

The same car is detected in frame after frame.  A box continues one of the frame before if
both are of one class and share more than half a box; boxes chained this way are one
object, which counts as one violation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.operators.detections import DEFAULT_RULES, flatten_detections, rule_names
from roadwatch.operators.ordering import chain_starts, successive


def _area(left: np.ndarray, top: np.ndarray, right: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return np.fmax((right - left).astype(float), 0) * np.fmax((bottom - top).astype(float), 0)


def _same_objects(earlier: list[np.ndarray], later: list[np.ndarray]) -> list[dict]:
    """Pairs of one frame and the next, whose boxes are given as class and corners."""
    (kind, *a), (later_kind, *b) = [c[:, None] for c in earlier], later
    shared = _area(np.fmax(a[0], b[0]), np.fmax(a[1], b[1]), np.fmin(a[2], b[2]), np.fmin(a[3], b[3]))
    i, j = np.nonzero((kind == later_kind) & (2 * shared > _area(*a)))
    order = np.lexsort((j, i, -shared[i, j]))
    pairs, continued, continuing = [], set(), set()
    for x, y in zip(i[order].tolist(), j[order].tolist()):
        if x not in continued and y not in continuing:
            continued.add(x)
            continuing.add(y)
            pairs.append({"i": x, "j": y})
    return pairs


def continued_boxes(earlier: Column, later: Column) -> Column:
    """Pairs of list positions, ``i`` in ``earlier`` and ``j`` in ``later``, of boxes that show
    the same object.

    The pairs that share most are taken first, of equals those earlier in the lists; every
    box is used once on each side.
    """

    def lists(boxes: pa.Array) -> Iterator[list[np.ndarray]]:
        flat = boxes.flatten()
        columns = [pc.struct_field(flat, c).to_numpy(zero_copy_only=False) for c in ("class_id", "x1", "y1", "x2", "y2")]
        ends = np.cumsum(pc.list_value_length(boxes).to_numpy(zero_copy_only=False))
        for first, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            yield [c[first:end] for c in columns]

    @F.arrow_udf("array<struct<i: int, j: int>>")
    def pairs(earlier: pa.Array, later: pa.Array) -> pa.Array:
        found = [_same_objects(a, b) for a, b in zip(lists(earlier), lists(later))]
        return pa.array(found, pa.list_(pa.struct({"i": pa.int32(), "j": pa.int32()})))

    return pairs(earlier, later)


def object_violations(detections: DataFrame, class_names: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row per object and rule that one of its boxes meets.

    ``media_id``, ``violation_type``, ``object``; ``confidence``, the highest of its boxes;
    ``first_frame``, ``last_frame`` and ``frames``, the number of its boxes.  ``detections``
    holds one run over each frame; frames missing there are passed over.
    """
    frames = detections.select("media_id", F.struct("frame_idx", F.coalesce("boxes", F.array()).alias("boxes")).alias("frame"))
    first, second = F.col("first"), F.col("second")
    node = lambda frame, box: F.struct("media_id", frame.alias("frame_idx"), box.cast("int").alias("box_idx"))
    links = (
        successive(frames, "media_id", "frame")
        .withColumn("pair", F.explode(continued_boxes(first["boxes"], second["boxes"])))
        .select(
            node(second["frame_idx"], F.col("pair.j")).alias("node"), node(first["frame_idx"], F.col("pair.i")).alias("before")
        )
    )
    boxes = flatten_detections(detections, class_names).withColumn("node", node(F.col("frame_idx"), F.col("box_idx")))
    objects = (
        boxes.join(chain_starts(links), "node", "left")
        .groupBy(F.coalesce("start", "node").alias("start"), "media_id", "label")
        .agg(
            F.max("confidence").alias("confidence"), F.min("frame_idx").alias("first_frame"),
            F.max("frame_idx").alias("last_frame"), F.count("*").alias("frames"),
        )
    )
    return objects.select(
        "media_id", rule_names(rules).alias("violation_type"), F.col("label").alias("object"),
        "confidence", "first_frame", "last_frame", "frames",
    )
