"""Rankings and previews.

``orderBy(...).limit(n)`` plans as a per-task top-n merged once
(TakeOrderedAndProject), so ranking never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.operators.counts import count_by_location


def _with_rank(top: DataFrame, order) -> DataFrame:
    # The window runs over at most n rows, after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_from_counts(location_counts: DataFrame, n: int = 10) -> DataFrame:
    """The n locations with the largest Total_Violations; ties by id, NULL last."""
    order = [F.col("Total_Violations").desc(), F.col("LocationID").asc_nulls_last()]
    return location_counts.orderBy(*order).limit(n)


def top_locations(cleaned: DataFrame, n: int = 5) -> DataFrame:
    return top_from_counts(count_by_location(cleaned), n)


def ranked_top_locations(location_counts: DataFrame, n: int = 10) -> DataFrame:
    """Like :func:`top_from_counts` with a 1-based ``rank`` column first."""
    order = [F.col("Total_Violations").desc(), F.col("LocationID").asc_nulls_last()]
    top = location_counts.orderBy(*order).limit(n)
    return _with_rank(top, order).select("rank", "LocationID", "Total_Violations")


def top_repeat_vehicles(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """The n vehicles with the most cleaned violations, with distinct ids.

    Vehicles are ranked by their counts; ids are told apart for the n winners only.
    """
    per_vehicle = cleaned.where(F.col("VehicleID").isNotNull()).groupBy("VehicleID")
    order = [F.col("violations").desc(), F.col("VehicleID").asc()]
    top = per_vehicle.agg(F.count(F.lit(1)).alias("violations")).orderBy(*order).limit(n)
    ids = (
        cleaned.select("VehicleID", "ViolationID")
        .join(F.broadcast(top.select("VehicleID")), on="VehicleID", how="left_semi")
        .groupBy("VehicleID")
        .agg(F.countDistinct("ViolationID").alias("distinct_ids"))
    )
    ranked = top.join(ids, on="VehicleID").orderBy(*order)
    return _with_rank(ranked, order).select("rank", "VehicleID", "violations", "distinct_ids")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows (fewer if fewer exist); the schema travels with the frame."""
    return df.limit(n)


def repeat_offender_locations(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """Where and when the n most frequent vehicles recur: violations per
    (vehicle, location, hour) for the vehicles of :func:`top_repeat_vehicles`.

    The ranked vehicles are at most n rows, a bounded broadcast side.
    """
    top = top_repeat_vehicles(cleaned, n).select("rank", "VehicleID")
    rows = cleaned.join(F.broadcast(top), on="VehicleID", how="inner")
    return rows.groupBy("rank", "VehicleID", "LocationID", F.hour("Timestamp_clean").alias("Hour")).agg(
        F.count(F.lit(1)).alias("count")
    )
