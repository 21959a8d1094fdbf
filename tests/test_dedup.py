"""Repeated deliveries: distinct versions, the current record per id and
merge order independence, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import itertools

from roadwatch.operators import dedup
from roadwatch.plans.cleaning_jobs import merge_into
from roadwatch.schema import CLEANED_SCHEMA, RAW_SCHEMA

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _row(vid, received_min, source="f1", vtype="Speeding", severity="Low", loc="L1", lat=1.0, lon=2.0, veh="VH1"):
    ts = T0
    return (vid, veh, vtype, severity, ts.strftime("%Y-%m-%d %H:%M:%S"), loc, lat, lon,
            T0 + dt.timedelta(minutes=received_min), source, ts)


ROWS = [
    _row("V1", 1),
    _row("V1", 1),                       # exact copy
    _row("V1", 5, severity="High"),      # later correction wins
    _row("V2", 3, source="a"),
    _row("V2", 3, source="b"),           # same arrival, greater file wins
    _row("V3", 2, vtype="Speeding"),
    _row("V3", 2, vtype="Parking"),      # same key fields: smallest type wins
    _row("V4", 2, severity=None),
    _row("V4", 2, severity="Low"),       # NULL loses to a value
    _row("V5", 9, lat=None),
    _row("V5", 9, lat=3.0),
]


def _brute(rows):
    best = {}
    def key(r):
        tie = tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in (2, 3, 5, 1, 6, 7))
        return (-r[8].timestamp(), [-ord(c) for c in r[9]], -r[10].timestamp(), tie)
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


def test_latest_versions_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, CLEANED_SCHEMA)
    got = sorted((tuple(r) for r in dedup.latest_versions(df).collect()), key=lambda r: r[0])
    assert got == _brute(ROWS)


def test_merge_order_does_not_matter(spark, scratch):
    batches = [ROWS[0:4], ROWS[4:8], ROWS[8:]]
    results = []
    for n, order in enumerate(itertools.permutations(batches)):
        current = None
        for i, batch in enumerate(order):
            out = f"{scratch}/order{n}/v{i}"
            merge_into(spark, current, spark.createDataFrame(batch, CLEANED_SCHEMA), out)
            current = out
        results.append(sorted(tuple(r) for r in spark.read.parquet(current).collect()))
    assert all(r == results[0] for r in results)
    assert results[0] == sorted(_brute(ROWS))
    again = merge_into(spark, current, spark.createDataFrame(ROWS, CLEANED_SCHEMA), f"{scratch}/again")
    assert sorted(tuple(r) for r in again.collect()) == results[0]


def test_duplicate_ids_count_versions_with_nan_and_null_equal(spark):
    nan = float("nan")
    raw = [
        ("V1", None, "Speeding", None, "x", "L1", nan, 1.0, T0, "f"),
        ("V1", None, "Speeding", None, "x", "L1", nan, 1.0, T0, "f"),
        ("V1", None, "Speeding", None, "x", "L1", 2.0, 1.0, T0 + dt.timedelta(hours=1), "g"),
        ("V2", None, "Speeding", None, "x", "L1", 2.0, 1.0, T0, "f"),
    ]
    got = dedup.duplicate_violation_ids(spark.createDataFrame(raw, RAW_SCHEMA)).collect()
    assert [(r["ViolationID"], r["rows"], r["versions"]) for r in got] == [("V1", 3, 2)]
    assert got[0]["first_received"] == T0 and got[0]["last_received"] == T0 + dt.timedelta(hours=1)


def test_distinct_rows_keeps_corrections(spark):
    df = spark.createDataFrame(ROWS, CLEANED_SCHEMA)
    assert dedup.distinct_rows(df).count() == len(set(ROWS))


def _current(spark, path):
    from roadwatch.plans.cleaning_jobs import CurrentTable

    return CurrentTable(spark, path)


def test_a_small_merge_does_not_rewrite_the_current_table(spark, scratch):
    many = [_row(f"W{i}", 1) for i in range(100)]
    table = _current(spark, f"{scratch}/current")
    table.merge(spark.createDataFrame([*ROWS[:6], *many], CLEANED_SCHEMA))
    (before,) = table.versions.runs()
    table.merge(spark.createDataFrame(ROWS[6:], CLEANED_SCHEMA))
    assert next(iter(table.versions.runs())) == before and len(table.versions.runs()) == 2
    got = sorted(tuple(r) for r in table.table().collect())
    assert got == sorted(_brute([*ROWS, *many]))
    for _ in range(2):  # merging again changes nothing, and small runs are put together
        table.merge(spark.createDataFrame(ROWS, CLEANED_SCHEMA))
        assert len(table.versions.runs()) <= 3
    assert sorted(tuple(r) for r in table.table().collect()) == got


def test_batches_merged_in_any_order_give_the_same_current_table(spark, scratch):
    for n, order in enumerate(itertools.islice(itertools.permutations([ROWS[0:4], ROWS[4:8], ROWS[8:]]), 1, 6, 4)):
        table = _current(spark, f"{scratch}/current{n}")
        for batch in order:
            table.merge(spark.createDataFrame(batch, CLEANED_SCHEMA))
        assert sorted(tuple(r) for r in table.table().collect()) == sorted(_brute(ROWS))


def test_a_merge_that_stopped_leaves_the_current_table_as_it_was(spark, scratch):
    from pathlib import Path

    # what writes that stopped in their first task leave behind
    for folder in ("data/run_id=a/rows/_temporary", "versions/version=000000000000-a/_temporary", "versions/_temporary"):
        Path(f"{scratch}/current/{folder}").mkdir(parents=True)
    table = _current(spark, f"{scratch}/current")
    assert table.table().count() == 0
    table.merge(spark.createDataFrame(ROWS[:6], CLEANED_SCHEMA))
    table.versions.write(rows=spark.createDataFrame(ROWS, CLEANED_SCHEMA))  # a merge that never committed
    assert sorted(tuple(r) for r in table.table().collect()) == sorted(_brute(ROWS[:6]))
    table.merge(spark.createDataFrame(ROWS, CLEANED_SCHEMA))
    assert sorted(tuple(r) for r in table.table().collect()) == sorted(_brute(ROWS))
