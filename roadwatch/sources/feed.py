"""Reading the violation feed and stored result tables."""

from __future__ import annotations

import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.schema import CSV_TIMESTAMP_FORMAT, FEED_SCHEMA, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_violation_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored violation feed, read with its fixed declared schema.

    The schema is given, not inferred, so every record comes through with its
    stored values: no trimming, parsing or case change.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landing CSV of the eight feed columns, with a header.

    Columns bind by position to the fixed schema; empty fields and unparsable
    numbers become NULL, short rows are padded and extra fields ignored.
    Text is not trimmed; quoted text may hold line breaks and doubled quotes.
    """
    read = (
        spark.read.schema(FEED_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    texts = [f.name for f in FEED_SCHEMA if f.dataType.simpleString() == "string"]
    return read.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned table written by the cleaning job; a missing path is an error."""
    return spark.read.parquet(path)


def new_report_dir(root: str) -> str:
    """A folder under ``root`` for the tables of one report run; later runs sort after it."""
    return f"{root.rstrip('/')}/report_run={time.time_ns():020d}"


def read_result(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """A stored result table, or ``None`` when it was never written.

    Of the report runs under ``root`` that wrote the table, the newest counts.
    With a ``schema`` a folder that a stopped write left without data reads as empty.
    """
    root = root.rstrip("/")
    reports = _read_if_written(spark, f"{root}/report_run=*/{name}", schema)
    runs = re.findall(r"/report_run=(\d+)/", "\n".join(reports.inputFiles())) if reports is not None else []
    return _read_if_written(spark, f"{root}/report_run={max(runs)}/{name}" if runs else f"{root}/{name}", schema)


def _read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def read_export_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV export written by :func:`roadwatch.sources.sinks.export_csv`."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )
