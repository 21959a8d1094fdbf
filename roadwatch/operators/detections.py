"""From object-detector output to violation rows and drawing instructions.

Detector output arrives as one row per (frame, run) with a list of boxes.
Boxes are exploded to rows, labelled through the class table, and matched
against rules; all of it is built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

FRAME_KEY = ["media_id", "frame_idx"]
RUN_KEY = ["media_id", "frame_idx", "run_at", "model_tag"]


@dataclass(frozen=True)
class Rule:
    """A detection rule: boxes with one of ``labels`` and confidence strictly
    above ``min_conf`` give a row of ``name``."""

    name: str
    labels: tuple[str, ...]
    min_conf: float = 0.4

    def matches(self) -> Column:
        return F.col("label").isin(*self.labels) & (F.col("confidence") > F.lit(self.min_conf))


def no_helmet_rule(min_conf: float = 0.4) -> Rule:
    """Placeholder rule that flags every confident person as ``no_helmet``."""
    return Rule("no_helmet", ("person",), min_conf)


def vehicle_rule(min_conf: float = 0.4) -> Rule:
    """Confident motorcycles, cars and buses give ``vehicle_detected``; trucks do not."""
    return Rule("vehicle_detected", ("motorcycle", "car", "bus"), min_conf)


DEFAULT_RULES = (no_helmet_rule(), vehicle_rule())


def flatten_detections(detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per box with its position, label and double-widened values.

    A NULL or empty list gives no rows; boxes are kept exactly as stored.
    """
    boxes = detections.select(*RUN_KEY, F.posexplode("boxes").alias("box_idx", "b"))
    flat = boxes.select(
        *RUN_KEY,
        F.col("box_idx").cast("int").alias("box_idx"),
        F.col("b.class_id").alias("class_id"),
        *[F.col(f"b.{c}").cast("double").alias(c) for c in ("confidence", "x1", "y1", "x2", "y2")],
    )
    joined = flat.join(class_names.select("class_id", "label").dropDuplicates(["class_id"]), on="class_id", how="left")
    return joined.select(
        *RUN_KEY, "box_idx", "class_id", "label", "confidence", "x1", "y1", "x2", "y2"
    )


def rule_names(rules=DEFAULT_RULES) -> Column:
    """A row for the name of each rule that a ``label`` and its ``confidence`` meet."""
    names = F.array(*[F.when(r.matches(), F.lit(r.name)) for r in rules])
    return F.explode(F.filter(names, lambda x: x.isNotNull()))


def apply_rules(boxes: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Every (box, matching rule) pair as a row ``violation_type, object, confidence``;
    a box matching two rules gives two rows."""
    return boxes.select(
        *RUN_KEY,
        "box_idx",
        rule_names(rules).alias("violation_type"),
        F.col("label").alias("object"),
        "confidence",
    )


def detected_violations(detections: DataFrame, class_names: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return apply_rules(flatten_detections(detections, class_names), rules)


def caption(label: Column, confidence: Column) -> Column:
    """``label 0.87``: the confidence with exactly two decimals.

    ``format_number`` with a ``0.00`` pattern rounds the exact binary value
    of the double, half-way cases to even, and adds no grouping separators.
    """
    two_decimals = F.call_function("format_number", confidence, F.lit("0.00"))
    return F.concat(label, F.lit(" "), two_decimals)


def box_annotations(boxes: DataFrame) -> DataFrame:
    """Drawing instructions for every box whatever its confidence: integer
    corners (truncated), the caption and its anchor 10 px above the corner."""
    ints = {c: F.col(c).try_cast("int") for c in ("x1", "y1", "x2", "y2")}
    return boxes.select(
        *RUN_KEY,
        "box_idx",
        ints["x1"].alias("ix1"),
        ints["y1"].alias("iy1"),
        ints["x2"].alias("ix2"),
        ints["y2"].alias("iy2"),
        caption(F.col("label"), F.col("confidence")).alias("caption"),
        ints["x1"].alias("anchor_x"),
        (ints["y1"] - F.lit(10)).alias("anchor_y"),
    )


def class_confidence_histogram(boxes: DataFrame) -> DataFrame:
    """Boxes per label and confidence tenth (0-9, clamped); NULL/NaN skipped."""
    conf = F.col("confidence")
    bucket = F.least(F.greatest(F.floor(conf * 10), F.lit(0)), F.lit(9)).cast("int")
    return (
        boxes.where(conf.isNotNull() & ~F.isnan(conf))
        .groupBy("label", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("boxes"))
    )


def detections_per_media(violations: DataFrame) -> DataFrame:
    """Violations and distinct frames per media item and violation type."""
    return violations.groupBy("media_id", "violation_type").agg(
        F.count(F.lit(1)).alias("violations"),
        F.countDistinct("frame_idx").alias("frames"),
    )


def detections_per_location(violations: DataFrame, media: DataFrame) -> DataFrame:
    """Violations and distinct cameras per site.

    Violations are first counted per (media, type), so the join to the media
    catalogue sees one row per media item and type, not one per box.
    """
    per_media = violations.groupBy("media_id", "violation_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    catalogue = media.select("media_id", "LocationID", "camera_id").dropDuplicates(["media_id"])
    return (
        per_media.join(catalogue, on="media_id", how="inner")
        .groupBy("LocationID", "violation_type")
        .agg(
            F.sum("n").cast("bigint").alias("violations"),
            F.countDistinct("camera_id").alias("cameras"),
        )
    )


def frames_without_boxes(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Stored frames with no detection row holding a box, and whether any run exists.

    Detections are folded to one row per frame before the join, and only the
    frame keys are read from the frame table (never the pixels).
    """
    per_frame = detections.groupBy(*FRAME_KEY).agg(
        F.max(F.coalesce(F.size("boxes") > 0, F.lit(False))).alias("has_box")
    )
    keys = frames.select(*FRAME_KEY).dropDuplicates()
    return (
        keys.join(per_frame, on=FRAME_KEY, how="left")
        .where(~F.coalesce(F.col("has_box"), F.lit(False)))
        .select(*FRAME_KEY, F.col("has_box").isNotNull().alias("has_run"))
    )


def frame_is_valid(image: Column | None = None) -> Column:
    """True when height, width and channels are positive and the pixel bytes
    number exactly height x width x channels; false for any NULL field."""
    img = F.col("image") if image is None else image
    byte_count = F.octet_length(img["data"]).cast("bigint")
    h, w, c = img["height"], img["width"], img["nChannels"]
    return F.coalesce(
        (h > 0) & (w > 0) & (c > 0)
        & (byte_count == h.cast("bigint") * w.cast("bigint") * c.cast("bigint")),
        F.lit(False),
    )


def frame_inventory(frames: DataFrame) -> DataFrame:
    """Per frame: size, channels, byte count and whether it decoded."""
    img = F.col("image")
    return frames.select(
        *FRAME_KEY,
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("n_channels"),
        F.octet_length(img["data"]).cast("bigint").alias("byte_count"),
        frame_is_valid(img).alias("is_valid"),
    )


def valid_frames(frames: DataFrame) -> DataFrame:
    """Frames whose pixels decoded; broken frames are set aside from detection."""
    return frames.where(frame_is_valid())
