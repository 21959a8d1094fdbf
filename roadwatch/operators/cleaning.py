"""Cleaning the raw violation feed.

Every step is a projection or a filter, so the whole cleaning runs inside one
scan stage with no shuffle, and it needs no state across records (the same
code serves batch and streaming input).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.validity import (
    has_event_time_text,
    is_valid_coordinates,
    is_valid_type,
    parse_event_time,
)
from roadwatch.schema import CLEANED_COLUMNS, RAW_COLUMNS, VALID_VIOLATION_TYPES

# Reasons a record is rejected, in the order the rules are checked.
REJECT_REASONS = ("bad_time", "bad_type", "bad_coordinates")
OUTCOMES = ("kept",) + REJECT_REASONS


def fill_severity(df: DataFrame, default: str = "Unknown") -> DataFrame:
    """Replace a NULL Severity with ``default``; any other text passes."""
    return df.withColumn("Severity", F.coalesce(F.col("Severity"), F.lit(default)))


def blank_to_null(df: DataFrame, column: str = "Timestamp") -> DataFrame:
    """Turn the exact empty string into NULL."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit("")))


def add_event_time(df: DataFrame, column: str = "Timestamp") -> DataFrame:
    """Add ``Timestamp_clean``, the parsed event time; the text is kept."""
    return df.withColumn("Timestamp_clean", parse_event_time(column))


def drop_unparsed(df: DataFrame) -> DataFrame:
    return df.where(has_event_time_text("Timestamp") & F.col("Timestamp_clean").isNotNull())


def keep_valid_types(df: DataFrame, allowed=VALID_VIOLATION_TYPES) -> DataFrame:
    return df.where(is_valid_type("ViolationType", allowed))


def keep_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.where(is_valid_coordinates())


def clean_violations(raw: DataFrame) -> DataFrame:
    """Raw feed rows to cleaned rows.

    Fills missing severity, parses the event time and keeps rows whose time
    parsed, whose type is one of the nine valid names and whose coordinates
    are in range.  Repeated rows and repeated ids stay.  Cleaning a cleaned
    table changes nothing.
    """
    extra = [c for c in raw.columns if c not in CLEANED_COLUMNS]
    cleaned = (
        raw.transform(fill_severity)
        .transform(blank_to_null)
        .transform(add_event_time)
        .transform(drop_unparsed)
        .transform(keep_valid_types)
        .transform(keep_valid_coordinates)
    )
    keep = [c for c in CLEANED_COLUMNS if c in cleaned.columns] + extra
    return cleaned.select(*keep)


def reject_reason() -> Column:
    """First cleaning rule a raw row fails, or NULL when it passes all."""
    return (
        F.when(parse_event_time("Timestamp").isNull(), F.lit("bad_time"))
        .when(~F.coalesce(is_valid_type("ViolationType"), F.lit(False)), F.lit("bad_type"))
        .when(~F.coalesce(is_valid_coordinates(), F.lit(False)), F.lit("bad_coordinates"))
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning drops, unchanged, each with the first rule it failed.

    Together with :func:`clean_violations` this partitions the input: every
    row lands in exactly one of the two.
    """
    return (
        raw.select(*RAW_COLUMNS, reject_reason().alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def cleaning_rule_counts(raw: DataFrame) -> DataFrame:
    """Rows per outcome (kept or the first failed rule), zeros included.

    One scan with four conditional counts; the single result row is then
    unpivoted, so no per-outcome grouping shuffle is needed.
    """
    reason = reject_reason()
    counts = raw.agg(
        F.count_if(reason.isNull()).alias("kept"),
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS],
    )
    return counts.unpivot([], list(OUTCOMES), "outcome", "rows").select(
        "outcome", F.col("rows").cast("bigint").alias("rows")
    )
