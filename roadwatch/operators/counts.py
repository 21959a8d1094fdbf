"""Exact counts of cleaned violations by time, type and place.

Each count is a ``groupBy`` whose partial aggregation runs before the shuffle,
so a hot key (one location holding a large share of all rows) is reduced to
one row per task before it moves.  NULL keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.functions.time import delay_seconds, event_date
from roadwatch.operators.features import with_grid_cells, with_time_features


def _total(df: DataFrame, keys: list, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_hour(cleaned: DataFrame) -> DataFrame:
    """Total_Violations per hour of day, pooled over all dates."""
    return _total(cleaned.transform(with_time_features), ["Hour"], "Total_Violations")


def count_by_weekday(cleaned: DataFrame) -> DataFrame:
    """Total_Violations per weekday number (1 = Sunday)."""
    return _total(cleaned.transform(with_time_features), ["DayOfWeek"], "Total_Violations")


def count_by_type(cleaned: DataFrame) -> DataFrame:
    return _total(cleaned, ["ViolationType"], "Total_Violations")


def count_by_location(cleaned: DataFrame) -> DataFrame:
    """Total_Violations per LocationID exactly as stored (NULL is a group)."""
    return _total(cleaned, ["LocationID"], "Total_Violations")


def count_by_time_bucket(cleaned: DataFrame, hours: int = 3) -> DataFrame:
    """count per time-of-day bucket index (ThreeHourWindow)."""
    df = with_time_features(cleaned, bucket_hours=hours)
    return _total(df, ["ThreeHourWindow"], "count")


def count_by_type_and_bucket(cleaned: DataFrame, hours: int = 3) -> DataFrame:
    """count per (ViolationType, ThreeHourWindow); no coefficient is computed."""
    df = with_time_features(cleaned, bucket_hours=hours)
    return _total(df, ["ViolationType", "ThreeHourWindow"], "count")


def count_by_grid_cell(cleaned: DataFrame, decimals: int = 2) -> DataFrame:
    """count per occupied grid cell (LatGrid, LonGrid)."""
    return _total(with_grid_cells(cleaned, decimals), ["LatGrid", "LonGrid"], "count")


def daily_counts_by_type(cleaned: DataFrame) -> DataFrame:
    """count per calendar date and type: the series behind trend charts."""
    df = cleaned.withColumn("event_date", event_date("Timestamp_clean"))
    return _total(df, ["event_date", "ViolationType"], "count")


def severity_by_type(cleaned: DataFrame) -> DataFrame:
    """count per type and Severity text exactly as stored."""
    return _total(cleaned, ["ViolationType", "Severity"], "count")


def location_hour_profile(cleaned: DataFrame) -> DataFrame:
    """count per LocationID and hour of day."""
    return _total(cleaned.transform(with_time_features), ["LocationID", "Hour"], "count")


def weekend_share_by_type(cleaned: DataFrame) -> DataFrame:
    """Weekend and weekday counts per type and the weekend share."""
    df = cleaned.transform(with_time_features)
    counts = df.groupBy("ViolationType").agg(
        F.count_if(F.col("Weekend") == 1).alias("weekend_count"),
        F.count_if(F.col("Weekend") == 0).alias("weekday_count"),
    )
    return counts.withColumn(
        "weekend_share",
        F.col("weekend_count") / (F.col("weekend_count") + F.col("weekday_count")),
    )


def type_share_by_bucket(cleaned: DataFrame, hours: int = 3) -> DataFrame:
    """Each type's count and share within its time-of-day bucket.

    The window runs over the already grouped (bucket, type) rows, at most
    buckets x types of them, never over the fact rows.
    """
    counts = count_by_type_and_bucket(cleaned, hours)
    per_bucket = Window.partitionBy("ThreeHourWindow")
    return counts.select(
        "ThreeHourWindow",
        "ViolationType",
        "count",
        (F.col("count") / F.sum("count").over(per_bucket)).alias("share"),
    )


def approx_distinct_vehicles_per_location(cleaned: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL VehicleID per LocationID.

    A DataSketches HLL sketch per location: small sets are kept as compact
    coupon lists (effectively exact), large ones as 2^14 registers (about
    0.8% relative standard error, so 5% is over six standard errors).
    Sketches merge map-side and travel in compact serialized form, so a hot
    location costs one small sketch per task.  The sketch skips empty text, so
    every id gets a first character.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("VehicleID")), lg_config_k)
    return cleaned.groupBy("LocationID").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("vehicles")
    )


def with_arrival_delay(cleaned: DataFrame) -> DataFrame:
    """Add delay_seconds: received_at minus the event time, rounded down."""
    return cleaned.withColumn("delay_seconds", delay_seconds("received_at", "Timestamp_clean"))


def approx_arrival_delay_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay per type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    cost does not depend on how many rows a type has; its rank error is at
    most n / accuracy.
    """
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        with_arrival_delay(cleaned)
        .groupBy("ViolationType")
        .agg(q.alias("q"))
        .select(
            "ViolationType",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def late_arrival_summary(cleaned: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per event date: rows, rows that arrived more than a day late, max delay."""
    df = with_arrival_delay(cleaned).withColumn("event_date", event_date("Timestamp_clean"))
    return df.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_seconds") > late_after_seconds).alias("late_rows"),
        F.max("delay_seconds").cast("bigint").alias("max_delay_seconds"),
    )


def weekly_severity_trend(cleaned: DataFrame) -> DataFrame:
    """count per week (Monday start), type and severity: the severity trend.

    Severity text is taken as stored, so odd spellings stay visible.
    """
    week = F.date_trunc("week", F.col("Timestamp_clean")).cast("date")
    return _total(cleaned.withColumn("week_start", week), ["week_start", "ViolationType", "Severity"], "count")
