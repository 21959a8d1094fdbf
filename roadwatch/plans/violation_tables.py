"""Jobs over the cleaned violations: features, counts, rankings and hotspots.

Each job cleans the feed inside its scan stage and aggregates with map-side
combine, so one pass over the feed and one small shuffle produce its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.config import new_run_dir
from roadwatch.operators import counts, crosstab, hotspots, ranking
from roadwatch.operators.features import with_grid_cells, with_time_features
from roadwatch.plans.inputs import cleaned_violations
from roadwatch.sources.sinks import write_table


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every cleaned violation."""
    df = with_time_features(cleaned_violations(spark, data_dir))
    return df.select(
        "ViolationID", "Timestamp_clean", "Hour", "DayOfWeek", "Month", "Year", "ThreeHourWindow", "Weekend"
    )


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.01-degree grid cell centre of every cleaned violation."""
    df = with_grid_cells(cleaned_violations(spark, data_dir))
    return df.select("ViolationID", "Latitude", "Longitude", "LatGrid", "LonGrid")


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_hour(cleaned_violations(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_weekday(cleaned_violations(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_type(cleaned_violations(spark, data_dir))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_location(cleaned_violations(spark, data_dir))


def count_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_time_bucket(cleaned_violations(spark, data_dir))


def count_by_type_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_type_and_bucket(cleaned_violations(spark, data_dir))


def count_by_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_grid_cell(cleaned_violations(spark, data_dir))


def daily_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.daily_counts_by_type(cleaned_violations(spark, data_dir))


def severity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.severity_by_type(cleaned_violations(spark, data_dir))


def location_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.location_hour_profile(cleaned_violations(spark, data_dir))


def weekend_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.weekend_share_by_type(cleaned_violations(spark, data_dir))


def type_share_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_share_by_bucket(cleaned_violations(spark, data_dir))


def approx_distinct_vehicles_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_distinct_vehicles_per_location(cleaned_violations(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_arrival_delay_quantiles(cleaned_violations(spark, data_dir))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.late_arrival_summary(cleaned_violations(spark, data_dir))


def type_hour_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab.type_hour_crosstab(cleaned_violations(spark, data_dir))


def type_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab.type_hour_matrix(cleaned_violations(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_locations(cleaned_violations(spark, data_dir), 5)


def top_n_locations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Store the per-location counts as a result table, then rank the stored
    table: the dashboard's top-n view reads stored counts, not the feed."""
    stored = f"{new_run_dir(spark, 'location_counts')}/violations_per_location"
    write_table(counts.count_by_location(cleaned_violations(spark, data_dir)), stored)
    return ranking.ranked_top_locations(spark.read.parquet(stored), n)


def top_repeat_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_repeat_vehicles(cleaned_violations(spark, data_dir), 20)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A handful of cleaned rows for a quick look; the schema comes along."""
    return ranking.preview(cleaned_violations(spark, data_dir), 5)


def grid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.grid_stats(counts.count_by_grid_cell(cleaned_violations(spark, data_dir)))


def zscore_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.zscore_hotspots(counts.count_by_grid_cell(cleaned_violations(spark, data_dir)))


def hotspot_cells_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.hotspot_cells_by_type(cleaned_violations(spark, data_dir))


def monthly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.monthly_hotspots(cleaned_violations(spark, data_dir))


def hotspot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = f"{new_run_dir(spark, 'hotspot_locations')}/cell_locations"
    write_table(hotspots.count_by_cell_and_location(cleaned_violations(spark, data_dir)), counted)
    return hotspots.hotspot_locations(spark.read.parquet(counted))


def weekly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.weekly_severity_trend(cleaned_violations(spark, data_dir))


def repeat_offender_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.repeat_offender_locations(cleaned_violations(spark, data_dir), 20)
