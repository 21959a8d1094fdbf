"""Properties over generated feeds (made-up rows, odd values included):
cleaning splits the input, count tables sum to it, cross-tab margins equal
the one-way counts, and repartitioning changes no result."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from roadwatch.operators import cleaning, counts, crosstab, dedup
from roadwatch.schema import RAW_SCHEMA

TYPES = st.sampled_from(["Speeding", "Red Light", "Parking", "speeding", " Parking", "No Helmet", "", None])
SEVERITY = st.sampled_from(["Low", "High", "", " high", None])
TIMES = st.one_of(
    st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 6, 30)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.sampled_from(["", "not-a-date", "2024-02-30 10:00:00", "2024-1-5 3:04:05", None, "2024-01-05 24:00:00"]),
)
COORD = st.one_of(st.floats(min_value=-200, max_value=200), st.just(float("nan")), st.none())
ROW = st.tuples(
    st.sampled_from(["V1", "V2", "V3", "V4"]),
    st.sampled_from(["VH1", "VH2", None]),
    TYPES,
    SEVERITY,
    TIMES,
    st.sampled_from(["L1", "l1", " L1", None]),
    COORD,
    COORD,
    st.just(dt.datetime(2024, 7, 1)),
    st.sampled_from(["f1", "f2"]),
)
FEEDS = st.lists(ROW, min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(FEEDS)
def test_cleaning_splits_the_feed_and_is_idempotent(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = cleaning.clean_violations(raw)
    assert kept.count() + cleaning.cleaning_rejects(raw).count() == len(rows)
    assert _same(cleaning.clean_violations(kept), kept)


@SETTINGS
@given(FEEDS)
def test_counts_sum_to_the_cleaned_rows_and_margins_agree(spark, rows):
    kept = cleaning.clean_violations(spark.createDataFrame(rows, RAW_SCHEMA))
    n = kept.count()
    for table, col in (
        (counts.count_by_hour(kept), "Total_Violations"),
        (counts.count_by_location(kept), "Total_Violations"),
        (counts.count_by_time_bucket(kept), "count"),
        (counts.count_by_grid_cell(kept), "count"),
    ):
        assert (table.agg(F.sum(col)).first()[0] or 0) == n
    hourly = {r["Hour"]: r["Total_Violations"] for r in counts.count_by_hour(kept).collect()}
    buckets = {r["ThreeHourWindow"]: r["count"] for r in counts.count_by_time_bucket(kept).collect()}
    regrouped = {}
    for h, c in hourly.items():
        regrouped[h // 3] = regrouped.get(h // 3, 0) + c
    assert regrouped == buckets
    if n:
        wide = crosstab.type_hour_crosstab(kept).toPandas().set_index("ViolationType_Hour")
        by_type = {r[0]: r[1] for r in counts.count_by_type(kept).collect()}
        assert wide.sum(axis=1).to_dict() == by_type
        assert {int(h): v for h, v in wide.sum(axis=0).to_dict().items()} == hourly


@SETTINGS
@given(FEEDS, st.integers(min_value=1, max_value=5))
def test_repartitioning_changes_nothing(spark, rows, parts):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    spread = raw.repartition(parts)
    kept, kept_spread = cleaning.clean_violations(raw), cleaning.clean_violations(spread)
    assert _same(counts.count_by_location(kept), counts.count_by_location(kept_spread))
    assert _same(dedup.latest_versions(kept), dedup.latest_versions(kept_spread))
    assert _same(dedup.duplicate_violation_ids(raw), dedup.duplicate_violation_ids(spread))
