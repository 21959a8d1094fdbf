"""Following up violations: footage, implausible journeys and patrol forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.operators.ordering import successive

EARTH_RADIUS_KM = 6371.0


def nearest_footage(violations: DataFrame, media: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Each violation with the footage of its site that starts nearest in time.

    Both sides are cut into time slots as long as the tolerance, and footage is
    offered to its own slot and the two beside it, so the join is on equal keys
    and a busy site spreads over its slots.  Ties go to the earlier start, then the
    smallest media id.
    """
    reach = within_minutes * 60_000_000
    slot = lambda time: F.floor(F.unix_micros(time) / reach)
    near = F.explode(F.array(*(slot("started_at") + k for k in (-1, 0, 1)))).alias("slot")
    offered = media.select("LocationID", "media_id", "camera_id", "started_at", "uri", near)
    apart = F.abs(F.unix_micros("started_at") - F.unix_micros("Timestamp_clean"))
    own = ["ViolationID", "ViolationType", "LocationID", "Timestamp_clean"]
    return (
        violations.select(*own, slot("Timestamp_clean").alias("slot"))
        .join(offered, ["LocationID", "slot"])
        .where(apart <= reach)
        .groupBy(*own)
        .agg(F.min(F.struct(apart.alias("apart"), "started_at", "media_id", "camera_id", "uri")).alias("best"))
        .select(*own, "best.media_id", "best.camera_id", "best.started_at", "best.uri")
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two structs with ``Latitude`` and ``Longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["Latitude"]), F.radians(b["Latitude"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["Longitude"] - a["Longitude"]) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def implausible_journeys(violations: DataFrame, max_kmh: float = 200.0, slack_km: float = 1.0) -> DataFrame:
    """Successive records of a vehicle too far apart for the time between them."""
    record = F.struct("Timestamp_clean", "ViolationID", "Latitude", "Longitude")
    seen = violations.where("VehicleID IS NOT NULL").select("VehicleID", record.alias("record"))
    first, second = F.col("first"), F.col("second")
    hours = (F.unix_micros(second["Timestamp_clean"]) - F.unix_micros(first["Timestamp_clean"])) / 3.6e9
    return (
        successive(seen, "VehicleID", "record")
        .withColumn("distance_km", great_circle_km(first, second))
        .where(F.col("distance_km") > slack_km + max_kmh * hours)
        .select(
            "VehicleID",
            first["ViolationID"].alias("first_id"), second["ViolationID"].alias("second_id"),
            first["Timestamp_clean"].alias("first_time"), second["Timestamp_clean"].alias("second_time"),
            "distance_km",
        )
    )


def forecast_by_site(violations: DataFrame, train_from: dt.date, train_to: dt.date, days: int = 28) -> DataFrame:
    """Expected and actual violations per site for each of the ``days`` after training.

    The forecast is the mean of two: the site's own average for the weekday, and its
    daily average times the weekday's weight over all sites, which is less noisy
    for sites with few records.
    """
    n_days = (train_to - train_from).days + 1
    weekdays = [(train_from + dt.timedelta(k)).weekday() for k in range(n_days)]
    daily = (
        violations.where("LocationID IS NOT NULL")
        .groupBy("LocationID", F.to_date("Timestamp_clean").alias("event_date"))
        .agg(F.count("*").alias("actual"))
    )
    trained = (
        daily.where(F.col("event_date").between(F.lit(train_from), F.lit(train_to)))
        .groupBy("LocationID", F.weekday("event_date").alias("weekday"))
        .agg(F.sum("actual").alias("n"))
    )
    on = lambda day: F.sum(F.when(F.col("weekday") == day, F.col("n")).otherwise(0))
    per_weekday = F.array(*(on(day) / max(1, weekdays.count(day)) for day in range(7)))
    sites = trained.groupBy("LocationID").agg(per_weekday.alias("own"), (F.sum("n") / n_days).alias("mean"))
    overall = trained.agg(per_weekday.alias("all"), (F.sum("n") / n_days).alias("all_mean"))
    dates = F.sequence(F.lit(train_to + dt.timedelta(1)), F.lit(train_to + dt.timedelta(days)))
    day = F.weekday("event_date")
    predicted = (F.get("own", day) + F.col("mean") * F.get("all", day) / F.col("all_mean")) / 2
    return (
        sites.join(F.broadcast(overall))  # one row
        .withColumn("event_date", F.explode(dates))
        .join(daily, ["LocationID", "event_date"], "left")
        .select("LocationID", "event_date", predicted.alias("predicted"), F.coalesce("actual", F.lit(0)).alias("actual"))
    )
