"""Exploration: filter cleaned violations, summarise and export them.

The filtered frame stays lazy; each summary is a small aggregate over it and
the exports are parallel part-file writes.  Dashboards call these jobs with
their own filter values; the defaults below are the standard views.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.operators import explore as X
from roadwatch.plans.inputs import cleaned_violations
from roadwatch.sources.sinks import export_csv, export_json, write_table

log = logging.getLogger(__name__)

# Standard exploration view: February and March, three offence types, any severity.
EXPLORE_FILTER = dict(
    start="2024-02-01",
    end="2024-03-31",
    types=("Overspeeding", "Signal Jump", "No Helmet"),
    severities=(),
)
# Spring enforcement view: March and April red-light and speeding cases of
# high or unknown severity.
ENFORCEMENT_FILTER = dict(
    start="2024-03-01",
    end="2024-04-30",
    types=("Red Light", "Speeding"),
    severities=("High", "Unknown"),
)
# June, with the whole last day included.
JUNE_FILTER = dict(start="2024-06-01", end="2024-06-30", whole_end_day=True)


@dataclass
class Exploration:
    """The lazy frames behind one exploration view."""

    rows: DataFrame
    hourly: DataFrame
    weekday: DataFrame
    types: DataFrame
    points: DataFrame
    counts: DataFrame
    bounds: DataFrame
    choices: DataFrame


def explore(cleaned: DataFrame, **filters) -> Exploration:
    """Filter ``cleaned`` and build every summary of the view.

    Date bounds, filter choices and the total count take the unfiltered rows.
    """
    filtered = X.filter_violations(cleaned, **filters)
    return Exploration(
        rows=X.exploration_rows(filtered),
        hourly=X.hourly_profile(filtered),
        weekday=X.weekday_profile(filtered),
        types=X.type_distribution(filtered),
        points=X.map_points(filtered),
        counts=X.record_counts(cleaned, **filters),
        bounds=X.date_bounds(cleaned),
        choices=X.distinct_values(cleaned),
    )


def export_exploration(spark: SparkSession, cleaned: DataFrame, out_root: str, **filters) -> Exploration:
    """Write one exploration view under ``out_root`` and return it, read back.

    The feed is scanned once: the filtered rows are written as Parquet while
    an observation counts all cleaned rows in the same pass.  The CSV and JSON
    exports and the summaries then read the filtered table, not the feed.
    """
    seen = Observation("cleaned_rows")
    observed = cleaned.observe(seen, F.count(F.lit(1)).alias("total_records"))
    write_table(X.filter_violations(observed, **filters), f"{out_root}/filtered")
    filtered = spark.read.parquet(f"{out_root}/filtered")
    total = seen.get["total_records"]
    view = explore(filtered, **filters)
    view.bounds = X.date_bounds(cleaned)
    view.choices = X.distinct_values(cleaned)
    view.counts = spark.createDataFrame(
        [(int(total), filtered.count())], "total_records bigint, filtered_records bigint"
    )
    export_csv(view.rows, f"{out_root}/filtered_csv")
    export_json(view.rows, f"{out_root}/filtered_json")
    write_table(view.hourly, f"{out_root}/hourly_profile")
    write_table(view.weekday, f"{out_root}/weekday_profile")
    write_table(view.types, f"{out_root}/type_distribution")
    log.info("records: %d total, %d after filters", total, view.counts.first()["filtered_records"])
    return view


def explore_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard view: export it and return the filtered rows."""
    view = export_exploration(
        spark, cleaned_violations(spark, data_dir), new_run_dir(spark, "explore"), **EXPLORE_FILTER
    )
    return view.rows


def filter_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.filter_violations(cleaned_violations(spark, data_dir), **ENFORCEMENT_FILTER)


def filter_dates_whole_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.filter_violations(cleaned_violations(spark, data_dir), **JUNE_FILTER)


def _standard_view(spark: SparkSession, data_dir: str) -> Exploration:
    return explore(cleaned_violations(spark, data_dir), **EXPLORE_FILTER)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standard_view(spark, data_dir).points


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standard_view(spark, data_dir).hourly


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standard_view(spark, data_dir).weekday


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standard_view(spark, data_dir).types


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standard_view(spark, data_dir).counts


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.date_bounds(cleaned_violations(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.distinct_values(cleaned_violations(spark, data_dir))
