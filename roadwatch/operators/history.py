"""Every version of a violation with the period in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.dedup import latest_versions
from roadwatch.operators.ordering import successive
from roadwatch.schema import CLEANED_COLUMNS
from roadwatch.sources.sinks import stored

#: What a version states about its violation.
STATE = ("VehicleID", "ViolationType", "Severity", "Timestamp_clean", "LocationID", "Latitude", "Longitude")


def version_periods(cleaned: DataFrame) -> DataFrame:
    """One row per violation and unbroken period in which nothing about it changed.

    ``valid_from`` is the arrival that began the period and ``valid_to`` the one that began
    the next, NULL for the last.  Of versions that arrive at one instant the one that
    becomes current counts.  An id that was sent very often takes several tasks.
    Violations sent once have a single period and aren't put in order.
    """
    sent = cleaned.groupBy("ViolationID").agg(F.count("*").alias("times")).where("times > 1")
    sent = sent.withColumnRenamed("ViolationID", "repeated_id")
    records = cleaned.select(*CLEANED_COLUMNS).join(sent, F.col("ViolationID").eqNullSafe(F.col("repeated_id")), "left")
    records = stored(records.drop("repeated_id"), "violation_versions")
    once = records.where("times IS NULL").select(
        "ViolationID", *STATE, F.col("received_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    versions = latest_versions(records.where("times > 1"), per=("ViolationID", "received_at"))
    arrived = versions.select("ViolationID", F.struct("received_at", F.struct(*STATE).alias("state")).alias("version"))
    begun = successive(arrived, "ViolationID", "version", with_first=True).where("NOT first.state <=> second.state")
    # counted backwards, the period before a period is the one that ends it
    backwards = F.struct((-F.unix_micros("second.received_at")).alias("place"), "second.received_at", "second.state")
    periods = successive(begun.select("ViolationID", backwards.alias("period")), "ViolationID", "period", with_first=True)
    ordered = periods.select(
        "ViolationID", "second.state.*",
        F.col("second.received_at").alias("valid_from"), F.col("first.received_at").alias("valid_to"),
    )
    return once.unionByName(ordered)
