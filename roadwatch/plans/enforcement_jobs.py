"""Jobs that follow up violations, over the current record of each violation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadwatch.config import new_run_dir
from roadwatch.operators import cleaning, enforcement, history, offences, recovery
from roadwatch.plans.cleaning_jobs import upsert_cleaned_violations
from roadwatch.plans.inputs import camera_media, cleaned_violations, raw_violations
from roadwatch.schema import RAW_COLUMNS
from roadwatch.sources.sinks import write_table

TRAIN_FROM, TRAIN_TO = dt.date(2024, 1, 1), dt.date(2024, 6, 2)


def recover_rejected_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined records; write those that then pass cleaning and, beside
    them, those that still fail."""
    run = new_run_dir(spark, "recovered")
    rejects = cleaning.cleaning_rejects(raw_violations(spark, data_dir)).drop("reject_reason")
    repaired = recovery.repair_records(rejects)
    write_table(cleaning.clean_violations(repaired).select(*RAW_COLUMNS, "Timestamp_clean"), f"{run}/recovered")
    write_table(cleaning.cleaning_rejects(repaired), f"{run}/still_rejected")
    return spark.read.parquet(f"{run}/recovered")


def match_violation_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The camera footage nearest in time to each violation, at its site."""
    return enforcement.nearest_footage(upsert_cleaned_violations(spark, data_dir), camera_media(spark, data_dir))


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles recorded at two places too far apart for the time between."""
    return enforcement.implausible_journeys(upsert_cleaned_violations(spark, data_dir))


def forecast_site_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per site and day expected in the four weeks after the training period."""
    return enforcement.forecast_by_site(upsert_cleaned_violations(spark, data_dir), TRAIN_FROM, TRAIN_TO)


def violation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each violation with the period in which it was current."""
    return history.version_periods(cleaned_violations(spark, data_dir))


def offence_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offences the same vehicles tend to commit, as rules with confidence and lift."""
    return offences.offence_rules(upsert_cleaned_violations(spark, data_dir))
