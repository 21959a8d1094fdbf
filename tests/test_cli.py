"""The command-line runner finds every job and writes results."""

from __future__ import annotations

from roadwatch.__main__ import available_jobs, main


def test_every_job_module_is_reachable():
    jobs = available_jobs()
    for name in ("clean_violations", "count_by_hour", "pattern_report", "hotspot_report",
                 "explore_violations", "detected_violations", "stream_clean_violations"):
        assert name in jobs


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    assert main(["count_by_type", small_dir, "--out", f"{scratch}/types"]) == 0
    assert 0 < spark.read.parquet(f"{scratch}/types").count() <= 9
