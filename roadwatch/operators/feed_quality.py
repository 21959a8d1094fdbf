"""Feed-quality reports over the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.cleaning import reject_reason


def feed_file_summary(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, rows that survive cleaning, first and last arrival.

    Survival is decided by the cleaning rules themselves, evaluated in the same
    scan, so the report needs a single grouping shuffle.
    """
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reject_reason().isNull()).alias("kept_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
