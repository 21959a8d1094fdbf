"""Follow-up jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from roadwatch.operators.recovery import repair_records
from roadwatch.plans import cleaning_jobs, enforcement_jobs
from roadwatch.sources.sinks import write_table


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return cleaning_jobs.upsert_cleaned_violations(spark, small_dir).collect()


def test_footage_is_the_nearest_of_the_site(spark, small_dir, current):
    of_site = defaultdict(list)
    for m in spark.read.parquet(f"{small_dir}/camera_media.parquet").collect():
        of_site[m["LocationID"]].append(m)
    expected = {}
    for v in current:
        apart = lambda m: abs(m["started_at"] - v["Timestamp_clean"])
        near = [m for m in of_site[v["LocationID"]] if v["LocationID"] and apart(m) <= dt.timedelta(minutes=30)]
        if near:
            expected[v["ViolationID"]] = min((apart(m), m["started_at"], m["media_id"]) for m in near)[2]
    found = enforcement_jobs.match_violation_footage(spark, small_dir).collect()
    assert {r["ViolationID"]: r["media_id"] for r in found} == expected and len(found) == len(expected)


def test_suspects_are_successive_records_too_far_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    of_vehicle = defaultdict(list)
    for v in cleaning_jobs.upsert_cleaned_violations(spark, folder).collect():
        if v["VehicleID"] is not None:
            of_vehicle[v["VehicleID"]].append((v["Timestamp_clean"], v["ViolationID"], v["Latitude"], v["Longitude"]))
    expected = set()
    for rows in of_vehicle.values():
        rows.sort()
        for (t1, id1, *a), (t2, id2, *b) in zip(rows, rows[1:]):
            (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
            h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
            if 2 * 6371 * math.asin(math.sqrt(h)) > 1 + 200 * (t2 - t1).total_seconds() / 3600:
                expected.add((id1, id2))
    found = enforcement_jobs.cloned_plate_suspects(spark, folder).collect()
    assert expected and {(r["first_id"], r["second_id"]) for r in found} == expected and len(found) == len(expected)


def test_forecast_is_no_worse_than_the_weekday_mean(spark, small_dir, current):
    counts, sites = Counter(), set()
    for v in current:
        day = v["Timestamp_clean"].date()
        if v["LocationID"] is not None and day <= enforcement_jobs.TRAIN_TO:
            counts[v["LocationID"], day.weekday()] += 1
            sites.add(v["LocationID"])
    rows = enforcement_jobs.forecast_site_violations(spark, small_dir).collect()
    assert len(rows) == 28 * len(sites) and all(r["predicted"] >= 0 for r in rows)
    error = sum((r["predicted"] - r["actual"]) ** 2 for r in rows)
    plain = sum((counts[r["LocationID"], r["event_date"].weekday()] / 22 - r["actual"]) ** 2 for r in rows)
    assert error <= 1.05 * plain


def test_recovered_and_still_rejected_records_are_all_rejects(spark, odd_dir, monkeypatch):
    written = {}

    def counted(df, path):
        written[path] = df.count()
        write_table(df, path)

    monkeypatch.setattr(enforcement_jobs, "write_table", counted)
    found = enforcement_jobs.recover_rejected_violations(spark, odd_dir)
    rejects = cleaning_jobs.cleaning_rejects(spark, odd_dir)
    assert found.count() and sum(written.values()) == rejects.count()


def test_repairs(spark):
    rows = [
        ("Wrong-Parking", " 2024-3-5T7:08:9.25 ", "Wrong Parking", "2024-03-05 07:08:09"),
        ("Över Speeding", "5/3/2024 17:08:09", "Över Speeding", "2024-03-05 17:08:09"),
        (None, "not-a-date", None, "not-a-date"),
        ("SEATBELT violation", None, "Seat Belt Violation", None),
    ]
    df = spark.createDataFrame(rows, "ViolationType string, Timestamp string, type string, time string")
    for r in repair_records(df).collect():
        assert (r["ViolationType"], r["Timestamp"]) == (r["type"], r["time"])


def test_only_repeated_violations_are_put_in_order(spark, small_dir, monkeypatch):
    from roadwatch.operators import history
    from roadwatch.plans.inputs import cleaned_violations

    put_in_order, successive = [], history.successive

    def watched(rows, *args, **kwargs):
        put_in_order.append({r[0] for r in rows.select("ViolationID").collect()})
        return successive(rows, *args, **kwargs)

    monkeypatch.setattr(history, "successive", watched)
    cleaned = cleaned_violations(spark, small_dir)
    periods = history.version_periods(cleaned)
    times = {r[0]: r[1] for r in cleaned.groupBy("ViolationID").count().collect()}
    assert put_in_order[0] == {v for v, n in times.items() if n > 1} != set()
    assert {r[0] for r in periods.select("ViolationID").collect()} == set(times)
