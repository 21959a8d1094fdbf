"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import DETECTION_SCHEMA, RAW_SCHEMA


def table_glob(data_dir: str, name: str) -> str:
    """A path matching table ``name`` whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The violation feed as a stream of landed Parquet files, oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def detection_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Detector output as a stream of landed Parquet files, oldest first."""
    reader = spark.readStream.schema(DETECTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
