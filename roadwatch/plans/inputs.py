"""Loading the input tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadwatch.config import tune_for_jobs
from roadwatch.operators.cleaning import clean_violations
from roadwatch.operators.inference import Detector, window_detector
from roadwatch.schema import DETECTION_SCHEMA
from roadwatch.sources.feed import read_violation_feed, table_path


def raw_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored violation feed with its fixed schema."""
    tune_for_jobs(spark)
    return read_violation_feed(spark, table_path(data_dir, "violation_records"))


def cleaned_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the feed, computed in the scan stage (no shuffle)."""
    return clean_violations(raw_violations(spark, data_dir))


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    return spark.read.schema(DETECTION_SCHEMA).parquet(table_path(data_dir, "frame_detections"))


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    return spark.read.parquet(table_path(data_dir, "class_names"))


def camera_media(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    return spark.read.parquet(table_path(data_dir, "camera_media"))


def video_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    return spark.read.parquet(table_path(data_dir, "video_frames"))


def stored_detector(spark: SparkSession, data_dir: str) -> Callable[[], Detector]:
    """The detector whose windows are stored with the data."""
    tune_for_jobs(spark)
    return window_detector(spark.read.parquet(table_path(data_dir, "detector_weights")))
