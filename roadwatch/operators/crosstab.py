"""Type-by-hour contingency tables.

Both tables aggregate (type, hour) pairs first with a partial aggregation and
pivot only those few rows; the pivot never sees fact rows one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.config import shared_dir
from roadwatch.operators.features import with_time_features


def pivot_pairs(pairs: DataFrame, key_name: str, hours: list[int] | None) -> DataFrame:
    """Pivot (ViolationType, Hour, n) rows into one zero-filled column per hour.

    ``hours=None`` uses the hours present in ``pairs``.
    """
    if hours is None:
        # Finding the observed hours (at most 24) needs a job of its own; the
        # grouped pairs are checkpointed first so the input is scanned once.
        shared_dir(pairs.sparkSession)
        pairs = pairs.checkpoint(eager=True)
        hours = sorted((r[0] for r in pairs.select("Hour").distinct().collect() if r[0] is not None), key=str)
    wide = pairs.groupBy("ViolationType").pivot("Hour", hours).agg(F.sum("n"))
    cells = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(str(h)) for h in hours]
    return wide.select(F.col("ViolationType").alias(key_name), *cells)


def _pivot_hours(cleaned: DataFrame, key_name: str, hours: list[int] | None) -> DataFrame:
    pairs = (
        cleaned.transform(with_time_features)
        .groupBy("ViolationType", "Hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pivot_pairs(pairs, key_name, hours)


def type_hour_crosstab(cleaned: DataFrame) -> DataFrame:
    """Stored cross-tab layout: key column ``ViolationType_Hour`` and one
    zero-filled bigint column per hour that occurs anywhere in the input, in the
    order of their names as text: 0, 1, 10, 11 and so on."""
    return _pivot_hours(cleaned, "ViolationType_Hour", None)


def type_hour_matrix(cleaned: DataFrame, hours=range(24)) -> DataFrame:
    """Heatmap matrix keyed by ``ViolationType`` with every hour 0-23 as a
    zero-filled column in numeric order (no value discovery job)."""
    return _pivot_hours(cleaned, "ViolationType", list(hours))
