"""Physical-plan checks: cleaning fuses with the scan, scans read only the
columns a job needs, and no job evaluates Python row by row."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import cleaning_jobs, detection_jobs, exploration, violation_tables
from roadwatch.plans.inputs import cleaned_violations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_needs_no_shuffle(spark, small_dir):
    plan = _plan(cleaned_violations(spark, small_dir))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_counts_read_only_their_columns(spark, small_dir):
    plan = _plan(violation_tables.count_by_location(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "LocationID" in read and "VehicleID" not in read and "source_file" not in read


def test_frame_keys_are_read_without_pixels(spark, small_dir):
    plan = _plan(detection_jobs.frames_without_boxes(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "video_frames" in line]
    assert scans and all("data:binary" not in s and "image" not in s.split("ReadSchema: ")[1] for s in scans)


@pytest.mark.parametrize(
    "job",
    [
        cleaning_jobs.cleaning_rule_counts,
        cleaning_jobs.duplicate_violation_ids,
        violation_tables.hotspot_locations,
        violation_tables.approx_distinct_vehicles_per_location,
        exploration.type_distribution,
        detection_jobs.box_annotations,
        detection_jobs.detections_per_location,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_current_versions_take_one_shuffle_of_trimmed_groups(spark, small_dir):
    plan = _plan(cleaning_jobs.dedup.latest_versions(cleaned_violations(spark, small_dir)))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "WindowGroupLimit" in plan.split("Exchange ")[1]  # hot ids are cut down before it


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    plan = _plan(cleaned_violations(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0].split("PushedFilters: ")[1]
    for column in ("Timestamp", "ViolationType", "Latitude", "Longitude"):
        assert column in pushed


def test_date_filters_prune_partitions_of_the_dated_table(spark, small_dir, scratch):
    from roadwatch.operators import explore

    cleaning_jobs.write_by_date(cleaned_violations(spark, small_dir), f"{scratch}/by_date")
    stored = spark.read.parquet(f"{scratch}/by_date")
    june = explore.filter_violations(stored, start="2024-06-01", end="2024-06-30", whole_end_day=True)
    plan = _plan(june)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: []" not in scan and "event_date" in scan.split("PartitionFilters: ")[1]
    direct = explore.filter_violations(cleaned_violations(spark, small_dir), start="2024-06-01", end="2024-06-30",
                                       whole_end_day=True)
    assert june.count() == direct.count()
    files = {row[0] for row in stored.select(F.input_file_name()).distinct().collect()}
    assert all("event_date=" in f for f in files)


def test_written_timestamps_are_micros(spark, small_dir):
    import glob

    import pyarrow.parquet as pq

    out = cleaning_jobs.clean_violations(spark, small_dir)
    path = out.inputFiles()[0].removeprefix("file://").removeprefix("file:")
    schema = pq.read_schema(path if path.endswith(".parquet") else glob.glob(f"{path}/*.parquet")[0])
    assert str(schema.field("Timestamp_clean").type) in ("timestamp[us, tz=UTC]", "timestamp[us]")
