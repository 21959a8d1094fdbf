"""Cleaning rules on hand-written edge rows, and the laws that tie cleaning,
rejects and rule counts together."""

from __future__ import annotations

import datetime as dt

import pytest

from roadwatch.operators import cleaning, counts, explore, ranking
from roadwatch.operators.features import with_grid_cells, with_time_features
from roadwatch.plans.inputs import raw_violations
from roadwatch.sources.feed import read_violations_csv

# Made-up feed rows, one per cleaning rule and boundary.
EDGE_CSV = """ViolationID,VehicleID,ViolationType,Severity,Timestamp,LocationID,Latitude,Longitude
V1,VH1001,Overspeeding,High,2024-01-01 00:00:00,L1,17.381,78.481
V1,VH1001,Overspeeding,High,2024-01-01 00:00:00,L1,17.381,78.481
V2,VH1002,Signal Jump,,2024-01-06 02:59:59,L1,17.384,78.484
V3,VH1003,Red Light,Critical,2024-01-07 03:00:00,L2,17.385,78.445
V4,VH1004,Parking,Low,2024-02-29 23:59:59,,90,-180
V5,VH1005,Wrong Lane,Medium,2024-02-29 00:00:00,L10,17.39,78.49,extra
V6,VH1006,Speeding,Low,,L1,17.38,78.48
V7,VH1007,Speeding,Low,not-a-date,L1,17.38,78.48
V8,VH1008,Speeding,Low,2024-02-30 10:00:00,L1,17.38,78.48
V9,VH1009,Speeding,Low,2024-1-5 3:04:05,L1,17.38,78.48
V10,VH1010,Speeding,Low,2024-01-05T03:04:05,L1,17.38,78.48
V11,VH1011,speeding,Low,2024-01-05 03:04:05,L1,17.38,78.48
V12,VH1012,Jaywalking,Low,2024-01-05 03:04:05,L1,17.38,78.48
V13,VH1013,,Low,2024-01-05 03:04:05,L1,17.38,78.48
V14,VH1014,Speeding,Low,2024-01-05 03:04:05,L1,90.0001,78.48
V15,VH1015,Speeding,Low,2024-01-05 03:04:05,L1,17.38,-180.5
V16,VH1016,Speeding,Low,2024-01-05 03:04:05,L1,abc,78.48
V17,VH1017,Speeding,Low,2024-01-05 03:04:05,L1,NaN,78.48
V18,VH1018,Speeding,Low,2024-01-05 03:04:05,L1
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "feed.csv"
    path.write_text(EDGE_CSV)
    return read_violations_csv(spark, str(path))


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean_violations(raw).cache()


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_csv_reads_every_row_with_fixed_schema(raw):
    assert raw.count() == 19
    assert [f.name for f in raw.schema.fields][:2] == ["ViolationID", "VehicleID"]
    v16 = raw.where("ViolationID = 'V16'").first()
    assert v16["Latitude"] is None and v16["Longitude"] == 78.48


def test_cleaning_keeps_exactly_the_valid_rows(cleaned):
    ids = sorted(r["ViolationID"] for r in cleaned.collect())
    assert ids == ["V1", "V1", "V2", "V3", "V4", "V5"]
    sev = _as_dict(cleaned, "ViolationID", "Severity")
    assert sev["V2"] == "Unknown" and sev["V3"] == "Critical"
    assert cleaned.where("ViolationID = 'V4'").first()["Timestamp_clean"] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_first_failed_rule(raw):
    reasons = {
        r["ViolationID"]: r["r"]
        for r in raw.select("ViolationID", cleaning.reject_reason().alias("r")).collect()
    }
    assert all(reasons[f"V{i}"] == "bad_time" for i in range(6, 11))
    assert all(reasons[f"V{i}"] == "bad_type" for i in range(11, 14))
    assert all(reasons[f"V{i}"] == "bad_coordinates" for i in range(14, 19))
    assert reasons["V1"] is None


def test_rule_counts_cover_every_outcome(raw):
    got = _as_dict(cleaning.cleaning_rule_counts(raw), "outcome", "rows")
    assert got == {"kept": 6, "bad_time": 5, "bad_type": 3, "bad_coordinates": 5}


def test_counts_over_the_edge_rows(cleaned):
    assert _as_dict(counts.count_by_hour(cleaned), "Hour", "Total_Violations") == {0: 3, 2: 1, 3: 1, 23: 1}
    assert _as_dict(counts.count_by_weekday(cleaned), "DayOfWeek", "Total_Violations") == {2: 2, 5: 2, 1: 1, 7: 1}
    assert _as_dict(counts.count_by_time_bucket(cleaned), "ThreeHourWindow", "count") == {0: 4, 1: 1, 7: 1}
    cells = {(r["LatGrid"], r["LonGrid"]): r["count"] for r in counts.count_by_grid_cell(cleaned).collect()}
    assert cells == {(17.38, 78.48): 3, (17.39, 78.45): 1, (17.39, 78.49): 1, (90.0, -180.0): 1}
    weekend = _as_dict(with_time_features(cleaned), "ViolationID", "Weekend")
    assert {k for k, v in weekend.items() if v == 1} == {"V2", "V3"}


def test_rankings_break_ties_by_id_nulls_last(cleaned):
    top = [r["LocationID"] for r in ranking.top_locations(cleaned, 5).collect()]
    assert top == ["L1", "L10", "L2", None]


def test_weekday_profile_has_seven_rows_with_nulls(cleaned):
    rows = explore.weekday_profile(cleaned).collect()
    assert [r["DayOfWeek"] for r in rows][0] == "Monday" and len(rows) == 7
    assert [r["Count"] for r in rows] == [2, None, None, 2, None, 1, 1]
    zero = explore.weekday_profile(cleaned, fill_zero=True).collect()
    assert [r["Count"] for r in zero] == [2, 0, 0, 2, 0, 1, 1]


def test_date_filter_loses_the_end_day_unless_asked(cleaned):
    assert explore.filter_dates(cleaned, "2024-01-01", "2024-02-29").count() == 5
    assert explore.filter_dates(cleaned, "2024-01-01", "2024-02-29", whole_end_day=True).count() == 6


def test_empty_choice_means_no_filter(cleaned):
    assert explore.filter_violations(cleaned, types=(), severities=()).count() == 6
    assert explore.filter_violations(cleaned, types=("Parking",)).count() == 1


def test_grid_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(78.445, -0.005), (17.385, 0.015)], "Latitude double, Longitude double")
    got = [(r["LatGrid"], r["LonGrid"]) for r in with_grid_cells(df).collect()]
    assert got == [(78.45, -0.01), (17.39, 0.02)]


def test_cleaning_twice_changes_nothing_and_partitions_the_input(spark, odd_dir):
    raw = raw_violations(spark, odd_dir)
    once = cleaning.clean_violations(raw)
    twice = cleaning.clean_violations(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    rejects = cleaning.cleaning_rejects(raw)
    assert once.count() + rejects.count() == raw.count()
    outcome = _as_dict(cleaning.cleaning_rule_counts(raw), "outcome", "rows")
    assert sum(outcome.values()) == raw.count() and outcome["kept"] == once.count()
