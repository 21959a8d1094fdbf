"""Approximate distinct counts and quantiles against exact brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadwatch.operators import counts
from roadwatch.plans.inputs import cleaned_violations


def test_distinct_vehicles_within_five_percent(spark, data_root):
    cleaned = cleaned_violations(spark, f"{data_root}/sf0.01")
    approx = {r["LocationID"]: r["vehicles"] for r in counts.approx_distinct_vehicles_per_location(cleaned).collect()}
    exact = {
        r["LocationID"]: r["n"]
        for r in cleaned.groupBy("LocationID").agg(F.countDistinct("VehicleID").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for loc, n in exact.items():
        assert abs(approx[loc] - n) <= 0.05 * n, (loc, approx[loc], n)


def test_delay_quantiles_within_rank_error(spark, data_root):
    cleaned = counts.with_arrival_delay(cleaned_violations(spark, f"{data_root}/sf0.01"))
    got = {r["ViolationType"]: r for r in counts.approx_arrival_delay_quantiles(cleaned).collect()}
    delays = cleaned.select("ViolationType", "delay_seconds").toPandas()
    for vtype, group in delays.groupby("ViolationType"):
        d = np.sort(group.delay_seconds.to_numpy())
        n = len(d)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[vtype][col]
            assert v in set(d)
            below, at_most = np.searchsorted(d, v, "left"), np.searchsorted(d, v, "right")
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_an_empty_vehicle_id_counts(spark):
    from roadwatch.operators.counts import approx_distinct_vehicles_per_location

    df = spark.createDataFrame([("L1", ""), ("L1", "VH1"), ("L1", None)], "LocationID string, VehicleID string")
    assert approx_distinct_vehicles_per_location(df).first()["vehicles"] == 2
