"""Filtering and summarising cleaned violations for exploration.

The filters are one conjunctive ``where`` on plain columns compared with
literals; on a table partitioned by ``event_date`` the date range is also
stated on that column so whole partitions are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.time import WEEKDAY_NAMES, hour_of_day, weekday_name


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp")


def date_predicate(start=None, end=None, whole_end_day: bool = False, ts: str = "Timestamp_clean") -> Column:
    """Times from midnight of ``start`` to midnight of ``end``, both inclusive.

    With ``whole_end_day`` the end day is kept entirely (``< end + 1 day``).
    A ``None`` bound is open.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= _midnight(_as_date(start)))
    if end is not None:
        end_day = _as_date(end)
        if whole_end_day:
            cond = cond & (F.col(ts) < _midnight(end_day + dt.timedelta(days=1)))
        else:
            cond = cond & (F.col(ts) <= _midnight(end_day))
    return cond


def _partition_predicate(start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(_as_date(start).isoformat()).cast("date"))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(_as_date(end).isoformat()).cast("date"))
    return cond


def filter_predicate(start=None, end=None, types=(), severities=(), whole_end_day=False) -> Column:
    """The exploration filter; an empty type or severity choice means no filter.

    Plain comparisons of stored columns with literals, so that on a stored
    cleaned table they reach the Parquet scan; NULL counts as not matching.
    """
    cond = date_predicate(start, end, whole_end_day)
    if types:
        cond = cond & F.col("ViolationType").isin(*types)
    if severities:
        cond = cond & F.col("Severity").isin(*severities)
    return cond


def filter_dates(df: DataFrame, start=None, end=None, whole_end_day: bool = False) -> DataFrame:
    return filter_violations(df, start, end, whole_end_day=whole_end_day)


def filter_types(df: DataFrame, types) -> DataFrame:
    return df.where(F.col("ViolationType").isin(*types)) if types else df


def filter_severities(df: DataFrame, severities) -> DataFrame:
    return df.where(F.col("Severity").isin(*severities)) if severities else df


def filter_violations(df: DataFrame, start=None, end=None, types=(), severities=(), whole_end_day=False) -> DataFrame:
    """Rows in the date range with a chosen type and severity."""
    out = df.where(filter_predicate(start, end, types, severities, whole_end_day))
    if "event_date" in df.columns:
        out = out.where(_partition_predicate(start, end))
    return out


def resolve_event_time(df: DataFrame) -> DataFrame:
    """``Timestamp`` as a timestamp: the parsed column when present, else the text cast."""
    if "Timestamp_clean" in df.columns:
        return df.withColumn("Timestamp", F.col("Timestamp_clean"))
    return df.withColumn("Timestamp", F.col("Timestamp").cast("timestamp"))


def exploration_rows(filtered: DataFrame) -> DataFrame:
    """The export rows: parsed Timestamp plus Hour and the weekday name."""
    df = resolve_event_time(filtered)
    return df.withColumns(
        {"Hour": hour_of_day("Timestamp"), "DayOfWeek": weekday_name("Timestamp")}
    )


def map_points(filtered: DataFrame) -> DataFrame:
    """lat, lon, type, severity and time of rows missing none of them."""
    df = resolve_event_time(filtered)
    return df.select(
        F.col("Latitude").alias("lat"),
        F.col("Longitude").alias("lon"),
        "ViolationType",
        "Severity",
        "Timestamp",
    ).dropna()


def hourly_profile(filtered: DataFrame) -> DataFrame:
    """Count per hour of day, by ascending hour."""
    df = resolve_event_time(filtered)
    return (
        df.groupBy(hour_of_day("Timestamp").alias("Hour"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy("Hour")
    )


def weekday_profile(filtered: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Seven rows, Monday first; Count is NULL (or 0) on a weekday with no rows.

    The counts are grouped first; the seven-row day list is a fixed-size
    broadcast side.
    """
    spark = filtered.sparkSession
    df = resolve_event_time(filtered)
    counts = df.groupBy(weekday_name("Timestamp").alias("DayOfWeek")).agg(
        F.count(F.lit(1)).alias("Count")
    )
    days = spark.createDataFrame(
        list(enumerate(WEEKDAY_NAMES, start=1)), "position int, DayOfWeek string"
    )
    out = days.join(F.broadcast(counts), on="DayOfWeek", how="left")
    count = F.coalesce(F.col("Count"), F.lit(0)) if fill_zero else F.col("Count")
    return out.select("position", "DayOfWeek", count.cast("bigint").alias("Count")).orderBy("position")


def type_distribution(filtered: DataFrame) -> DataFrame:
    """Count and Share of each non-NULL type, largest first, ties by type."""
    counts = (
        filtered.where(F.col("ViolationType").isNotNull())
        .groupBy("ViolationType")
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    total = counts.select(F.sum("Count")).scalar()
    return counts.withColumn("Share", F.col("Count") / total).orderBy(
        F.col("Count").desc(), F.col("ViolationType").asc()
    )


def date_bounds(cleaned: DataFrame) -> DataFrame:
    """Dates of the earliest and latest event time; NULLs when empty."""
    return cleaned.agg(
        F.to_date(F.min("Timestamp_clean")).alias("min_date"),
        F.to_date(F.max("Timestamp_clean")).alias("max_date"),
    )


def distinct_values(cleaned: DataFrame, columns=("ViolationType", "Severity")) -> DataFrame:
    """Distinct non-NULL values of each column, sorted by value within column.

    One scan: the columns are stacked into (column_name, value) pairs and
    de-duplicated together.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    return (
        cleaned.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("column_name", "value")
    )


def record_counts(cleaned: DataFrame, **filters) -> DataFrame:
    """total_records and filtered_records from one scan."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(filter_predicate(**filters)).alias("filtered_records"),
    )
