"""Report jobs: tables written, what they sum to, and the no-coordinates branch."""

from __future__ import annotations

from roadwatch.plans import reports
from roadwatch.plans.inputs import cleaned_violations
from roadwatch.sources.feed import read_result


def test_hotspot_report_without_coordinates_writes_only_time_tables(spark, small_dir, scratch):
    cleaned = cleaned_violations(spark, small_dir).drop("Latitude", "Longitude")
    written = reports.hotspot_report(spark, cleaned, scratch)
    summary = {r["table_name"]: r for r in written.summary(spark).collect()}
    assert set(summary) == {"violations_by_3hour", "type_vs_time"}
    assert read_result(spark, scratch, "spatial_grid_counts") is None
    assert summary["type_vs_time"]["total_count"] == cleaned.count()


def test_pattern_report_tables_can_be_read_back(spark, small_dir, scratch):
    cleaned = cleaned_violations(spark, small_dir)
    reports.pattern_report(spark, cleaned, scratch)
    reports.pattern_report(spark, cleaned, scratch)  # a second run replaces the first
    n = cleaned.count()
    for name in reports.PATTERN_TABLES:
        table = read_result(spark, scratch, name)
        assert table is not None
    hours = read_result(spark, scratch, "violations_per_hour")
    assert hours.groupBy().sum("Total_Violations").first()[0] == n
    top = read_result(spark, scratch, "top_locations").collect()
    assert len(top) <= 5
    wide = read_result(spark, scratch, "cross_tab_type_hour")
    assert wide.columns[0] == "ViolationType_Hour"
    assert wide.columns[1:] == sorted(wide.columns[1:])
    assert sum(sum(r[1:]) for r in wide.collect()) == n
