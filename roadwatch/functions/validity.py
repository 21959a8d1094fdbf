"""Predicates and parsers that decide which feed records are usable."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from roadwatch.schema import EVENT_TIME_FORMAT, VALID_VIOLATION_TYPES

# Zero-padded ``yyyy-MM-dd HH:mm:ss`` and nothing else: no spaces, no zone.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """The wall-clock text as a timestamp, NULL unless it is a real time.

    The text must match the zero-padded layout exactly; the parser then rejects
    impossible dates and hours such as Feb 30 or 24:00:00.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(WALL_CLOCK_PATTERN), F.try_to_timestamp(c, F.lit(fmt)))


def is_valid_type(column: Column | str = "ViolationType", allowed=VALID_VIOLATION_TYPES) -> Column:
    """Exact, case-sensitive membership; NULL for a NULL type, which a
    filter drops.  Plain ``IN`` so the scan can skip row groups with it."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isin(*allowed)


def is_valid_coordinates(lat: str = "Latitude", lon: str = "Longitude") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NaN fails and NULL
    gives NULL, which a filter drops.  Plain range tests push down to Parquet."""
    return F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0)


def has_event_time_text(column: Column | str = "Timestamp") -> Column:
    """Cheap pre-check implied by a parsable time; pushes down as IS NOT NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull()
