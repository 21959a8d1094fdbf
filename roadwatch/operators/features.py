"""Derived columns: calendar features and grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.functions.spatial import grid_coordinate
from roadwatch.functions.time import (
    day_of_week,
    hour_of_day,
    month_of,
    time_bucket,
    weekend_flag,
    year_of,
)

TIME_FEATURES = ("Hour", "DayOfWeek", "Month", "Year", "ThreeHourWindow", "Weekend")


def with_time_features(df: DataFrame, ts: str = "Timestamp_clean", bucket_hours: int = 3) -> DataFrame:
    """Add Hour, DayOfWeek, Month, Year, ThreeHourWindow and Weekend in one projection."""
    return df.withColumns(
        {
            "Hour": hour_of_day(ts),
            "DayOfWeek": day_of_week(ts),
            "Month": month_of(ts),
            "Year": year_of(ts),
            "ThreeHourWindow": time_bucket(ts, bucket_hours),
            "Weekend": weekend_flag(ts),
        }
    )


def with_grid_cells(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Add LatGrid and LonGrid, the centre of the 0.01-degree cell of each row."""
    return df.withColumns(
        {
            "LatGrid": grid_coordinate("Latitude", decimals),
            "LonGrid": grid_coordinate("Longitude", decimals),
        }
    )


def has_coordinates(df: DataFrame) -> bool:
    return "Latitude" in df.columns and "Longitude" in df.columns
