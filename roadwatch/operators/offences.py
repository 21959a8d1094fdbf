"""Offences that the same vehicles tend to commit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _subsets(items: Column) -> Column:
    """All subsets of an array, the empty one included, each in the order of the array."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, none, lambda found, item: F.concat(found, F.transform(found, lambda s: F.array_append(s, item))))


def offence_rules(violations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Rules "vehicles with these offences also commit that one".

    A rule needs ``min_share`` of all vehicles to have all its offences.  Vehicles are first
    counted per exact set of offences, and the subsets are taken of those few sets, so
    only the first two groupings grow with the data.
    """
    per_vehicle = violations.where("VehicleID IS NOT NULL").groupBy("VehicleID").agg(
        F.array_sort(F.collect_set("ViolationType")).alias("types")
    )
    per_set = per_vehicle.groupBy("types").agg(F.count("*").alias("vehicles"))
    shared = per_set.select(F.explode(_subsets(F.col("types"))).alias("types"), "vehicles")
    shared = shared.groupBy("types").agg(F.sum("vehicles").alias("vehicles"))
    name = lambda types: F.array_join(types, ", ")
    # one row; its size depends on the number of offence names only
    known = shared.agg(
        F.collect_list(F.struct("types", "vehicles")).alias("sets"),
        F.map_from_entries(F.collect_list(F.struct(name("types"), "vehicles"))).alias("having"),
    )
    rules = (
        known.select("having", F.inline("sets"))
        .where((F.size("types") > 1) & (F.col("vehicles") >= min_share * F.col("having")[""]))
        .select("*", F.explode("types").alias("also_commits"))
        .withColumn("offences", name(F.array_remove("types", F.col("also_commits"))))
        .withColumn("confidence", F.col("vehicles") / F.col("having")[F.col("offences")])
    )
    expected = F.col("having")[F.col("also_commits")] / F.col("having")[""]
    return rules.select("offences", "also_commits", "vehicles", "confidence", (F.col("confidence") / expected).alias("lift"))
