"""Jobs over camera media, frames and detector output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.operators import dedup, detections as D, inference, tracking
from roadwatch.operators.inference import Detector
from roadwatch.plans.inputs import camera_media, class_names, detections, stored_detector, video_frames
from roadwatch.schema import DETECTION_SCHEMA
from roadwatch.sources.media import read_images
from roadwatch.sources.sinks import export_csv, write_table
from roadwatch.sources.versions import VersionedTable


def flatten_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.flatten_detections(detections(spark, data_dir), class_names(spark, data_dir))


def detected_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.detected_violations(detections(spark, data_dir), class_names(spark, data_dir))


def detection_violation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected violations over all stored frames, written once as Parquet and
    exported from there as CSV with a header (also when nothing matches);
    returns the Parquet rows, which keep empty texts and line breaks."""
    return _write_and_export(detected_violations(spark, data_dir), new_run_dir(spark, "detections"))


def _write_and_export(violations: DataFrame, out_dir: str) -> DataFrame:
    write_table(violations, f"{out_dir}/violations")
    written = violations.sparkSession.read.schema(violations.schema).parquet(f"{out_dir}/violations")
    export_csv(written, f"{out_dir}/violations_csv")
    return written


def box_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.box_annotations(flatten_detections(spark, data_dir))


def class_confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.class_confidence_histogram(flatten_detections(spark, data_dir))


def detections_per_media(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.detections_per_media(detected_violations(spark, data_dir))


def detections_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.detections_per_location(detected_violations(spark, data_dir), camera_media(spark, data_dir))


def frames_without_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.frames_without_boxes(video_frames(spark, data_dir), detections(spark, data_dir))


def frame_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.frame_inventory(video_frames(spark, data_dir))


def latest_detection_run_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_detection_run_per_frame(detections(spark, data_dir))


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boxes that the stored windows find in every decodable frame."""
    return inference.detect_objects(video_frames(spark, data_dir), stored_detector(spark, data_dir))


class DetectionRun:
    """Detector output of a set of frames, kept group by group.

    Media are cut into groups of about ``group_size`` frames by their ids, each a range that
    the scan can skip to.  A group's boxes are committed once they are written, so a run
    that stops goes on with the next group and never scores a committed frame again.
    """

    def __init__(self, spark: SparkSession, path: str, group_size: int = 1_000_000):
        self.plan = VersionedTable(spark, f"{path}/plan", {"bounds": "first string, last string"})
        self.done = VersionedTable(spark, f"{path}/boxes", {"boxes": DETECTION_SCHEMA, "range": "first string, last string"})
        self.group_size = group_size

    def _ranges(self, frames: DataFrame) -> list[tuple]:
        """First id of each group and of the next one, as planned when the run began."""
        if not self.plan.runs():
            groups = 1 + frames.count() // self.group_size
            # cuts taken from a bounded sample only decide how even the groups are
            sample = frames.select("media_id").orderBy(F.xxhash64("media_id", "frame_idx")).limit(10_000).collect()
            ids = sorted(r[0] for r in sample if r[0] is not None)
            cuts = sorted({ids[len(ids) * i // groups] for i in range(1, groups)} - {ids[0]} if ids else ())
            ranges = list(zip([None, *cuts], [*cuts, None]))
            bounds = frames.sparkSession.createDataFrame(ranges, self.plan.schemas["bounds"])
            self.plan.commit({self.plan.write(bounds=bounds): len(ranges)})
        return sorted((tuple(r) for r in self.plan.read("bounds").collect()), key=lambda r: r[0] or "")

    def run(self, frames: DataFrame, make_detector: Callable[[], Detector]) -> DataFrame:
        """Score the frames of all groups not yet committed; the boxes of all groups."""
        committed = {tuple(r) for r in self.done.read("range").collect()}
        for first, last in self._ranges(frames):
            if (first, last) in committed:
                continue
            inside = F.lit(True) if first is None else F.col("media_id") >= first
            inside &= F.lit(True) if last is None else F.col("media_id") < last
            if first is None:
                inside |= F.col("media_id").isNull()
            boxes = inference.detect_objects(frames.where(inside), make_detector)
            bounds = frames.sparkSession.createDataFrame([(first, last)], self.done.schemas["range"])
            self.done.commit(self.done.runs() | {self.done.write(boxes=boxes, range=bounds): 0})
        return self.done.read("boxes")


def find_media_violations(
    spark: SparkSession, data_dir: str, make_detector: Callable[[], Detector], out_dir: str
) -> DataFrame:
    """Run a detector over every decodable stored frame, keep its output,
    apply the violation rules and export them as CSV; returns the export.

    A job that stopped can be called again with the same ``out_dir``.  The rules and any
    later analysis read stored boxes instead of running the model again.
    """
    found = DetectionRun(spark, f"{out_dir}/frame_detections").run(video_frames(spark, data_dir), make_detector)
    return _write_and_export(D.detected_violations(found, class_names(spark, data_dir)), out_dir)


def detect_media_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations seen in the stored frames by the stored windows, written and exported."""
    out = new_run_dir(spark, "media_violations")
    return find_media_violations(spark, data_dir, stored_detector(spark, data_dir), out)


def filmed_object_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One violation per object filmed, however many frames show it."""
    boxes = new_run_dir(spark, "filmed_objects")
    write_table(detect_objects(spark, data_dir), boxes)
    stored = spark.read.schema(DETECTION_SCHEMA).parquet(boxes)
    return tracking.object_violations(stored, class_names(spark, data_dir))


def decode_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every image file under ``folder`` decoded to its pixels, for detection.

    ``path``, ``height``, ``width``, ``n_channels`` and ``data``, row by row, each pixel as
    blue, green, red.  Files that don't decode have -1 for all sizes and no data.
    """
    image = F.col("image")
    return read_images(spark, folder).select(
        F.col("media_id").alias("path"), image["height"].alias("height"), image["width"].alias("width"),
        image["nChannels"].alias("n_channels"), image["data"].alias("data"),
    )
