"""Streams and incremental runs over landed files: restarts neither lose nor
repeat rows, running counts equal the batch counts, late rows are dropped
only by the watermark job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import cleaning, counts
from roadwatch.plans.cleaning_jobs import IncrementalCleaner
from roadwatch.plans.inputs import raw_violations
from roadwatch.schema import CLEANED_COLUMNS, RAW_SCHEMA
from roadwatch.streaming import jobs
from roadwatch.streaming.sources import feed_stream


def _land(raw, folder, parts):
    """Split the feed by landing file into ``parts`` Parquet files, oldest first."""
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    size = -(-len(files) // parts)
    groups = [files[i:i + size] for i in range(0, len(files), size)]
    paths = []
    for i, group in enumerate(groups):
        path = f"{folder}/part{i}"
        raw.where(F.col("source_file").isin(group)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return raw_violations(spark, small_dir).cache()


def _landing_files(path):
    return [f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet")]


def test_clean_stream_resumes_without_loss_or_repeats(spark, raw, scratch):
    parts = _land(raw, f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, part in enumerate(parts[:2]):
        for j, f in enumerate(_landing_files(part)):
            os.link(f, f"{landing}/p{i}-{j}.parquet")
            os.utime(f"{landing}/p{i}-{j}.parquet", (1_000 + i, 1_000 + i))
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    jobs.start_clean_stream(feed_stream(spark, landing, 1), sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).count()
    for j, f in enumerate(_landing_files(parts[2])):
        os.link(f, f"{landing}/p2-{j}.parquet")
    jobs.start_clean_stream(feed_stream(spark, landing, 1), sink, ckpt).awaitTermination()
    jobs.start_clean_stream(feed_stream(spark, landing, 1), sink, ckpt).awaitTermination()
    result = spark.read.parquet(sink).select(*CLEANED_COLUMNS)
    assert 0 < first < result.count()
    assert _same_multiset(result, cleaning.clean_violations(raw))


def test_running_counts_equal_batch_counts(spark, raw, scratch):
    parts = _land(raw, f"{scratch}/staged", 2)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for j, f in enumerate(_landing_files(parts[0])):
        os.link(f, f"{landing}/a{j}.parquet")
    table, ckpt = f"{scratch}/hourly", f"{scratch}/ckpt"
    counted = jobs.hourly_counts(feed_stream(spark, landing, 1))
    jobs.start_running_counts(counted, table, ckpt).awaitTermination()
    first = jobs.running_counts(spark, table, counted.schema).read("counts")
    expected = first.collect()
    for j, f in enumerate(_landing_files(parts[1])):
        os.link(f, f"{landing}/b{j}.parquet")
    jobs.start_running_counts(jobs.hourly_counts(feed_stream(spark, landing, 1)), table, ckpt).awaitTermination()
    running = jobs.running_counts(spark, table, counted.schema)
    assert _same_multiset(running.read("counts"), counts.count_by_hour(cleaning.clean_violations(raw)))
    assert sorted(first.collect()) == sorted(expected)  # who reads an older version still can
    # a batch that stopped while writing, before its commit
    running.write(counts=first.limit(1))
    os.makedirs(f"{table}/versions/version=000000000099-stopped/_temporary")
    assert _same_multiset(running.read("counts"), counts.count_by_hour(cleaning.clean_violations(raw)))


def test_window_counts_leave_out_late_records_however_the_feed_is_split(spark, raw, scratch):
    events = [  # (event, received)
        ("2024-01-10 10:05:00", dt.datetime(2024, 1, 10, 10, 6)),
        ("2024-01-10 10:45:00", dt.datetime(2024, 1, 11, 10, 45)),  # a day, not more
        ("2024-01-01 10:30:00", dt.datetime(2024, 1, 10, 11, 0)),  # nine days late
        ("2025-01-10 12:15:00", dt.datetime(2024, 1, 10, 12, 0)),  # dated ahead
        ("2024-01-09 12:30:00", dt.datetime(2024, 1, 9, 12, 31)),
    ]
    rows = [(f"V{i}", "VH1", "Speeding", "Low", at, "L1", 17.0, 78.0, got, "f") for i, (at, got) in enumerate(events)]
    expected = {("2024-01-10 10:00:00", 2), ("2025-01-10 12:00:00", 1), ("2024-01-09 12:00:00", 1)}
    for files in (1, 5):
        landing, out = f"{scratch}/landing{files}", f"{scratch}/windows{files}"
        spark.createDataFrame(rows, RAW_SCHEMA).repartition(files, "ViolationID").write.parquet(landing)
        counts = jobs.windowed_counts(feed_stream(spark, landing, 1 if files > 1 else None))
        jobs.start_running_counts(counts, out, f"{scratch}/ckpt{files}").awaitTermination()
        got = jobs.running_counts(spark, out, counts.schema).read("counts").selectExpr("CAST(window_start AS string)", "count").collect()
        assert set(map(tuple, got)) == expected


def test_incremental_cleaning_ignores_what_a_first_stopped_run_left(spark, raw, scratch):
    for folder in ("versions/_temporary", "versions/version=000000000000-a/_temporary", "data/run_id=a/rows/_temporary"):
        os.makedirs(f"{scratch}/fresh/{folder}")
    cleaner = IncrementalCleaner(spark, f"{scratch}/fresh")
    assert cleaner.table().count() == 0
    assert cleaner.run(raw) and cleaner.run(raw) is None
    assert _same_multiset(cleaner.table(), cleaning.clean_violations(raw))


def test_incremental_cleaning_survives_a_stopped_run(spark, raw, scratch):
    parts = _land(raw, f"{scratch}/staged", 3)
    a, b, c = (spark.read.parquet(p) for p in parts)
    cleaner = IncrementalCleaner(spark, f"{scratch}/table")
    cleaner.run(a)
    cleaner.run(a.unionByName(b))  # a is already committed: only b is added
    # A run that stopped after writing rows but before committing them.
    stopped = f"{scratch}/table/data/run_id=stopped/rows"
    cleaning.clean_violations(c).write.parquet(stopped)
    assert _same_multiset(cleaner.table(), cleaning.clean_violations(a.unionByName(b)))
    cleaner.run(a.unionByName(b).unionByName(c))
    cleaner.run(c)
    assert _same_multiset(cleaner.table(), cleaning.clean_violations(raw))


def test_a_table_built_in_many_runs_is_read_from_few_folders(spark, raw, scratch):
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    cleaner = IncrementalCleaner(spark, f"{scratch}/table")
    raw = raw.where(F.col("source_file").isin(files[:6])).cache()
    for n in range(1, 7):
        assert cleaner.run(raw.where(F.col("source_file").isin(files[:n])))
    assert len(cleaner.versions.runs()) <= 3
    assert _same_multiset(cleaner.table(), cleaning.clean_violations(raw)) and cleaner.run(raw) is None
    assert cleaner.committed_files().count() == 6
