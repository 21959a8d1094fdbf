"""Each job with an exact answer equals its reference SQL run in DuckDB,
on the small folder and on the folder of odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from compare import diff
from roadwatch.plans import cleaning_jobs, detection_jobs, enforcement_jobs, exploration, reports, site_counts, violation_tables
from roadwatch.plans.reference_sql import reference_sql
from roadwatch.streaming import jobs as streaming_jobs

CASES = [
    (cleaning_jobs.clean_violations, "cleaned_rows"),
    (cleaning_jobs.cleaning_rejects, "cleaning_reject_rows"),
    (cleaning_jobs.cleaning_rule_counts, "cleaning_outcome_counts"),
    (cleaning_jobs.feed_file_summary, "landing_file_quality"),
    (cleaning_jobs.duplicate_violation_ids, "repeated_violation_ids"),
    (cleaning_jobs.distinct_cleaned_rows, "distinct_cleaned"),
    (cleaning_jobs.write_cleaned_by_date, "cleaned_rows_by_date"),
    (cleaning_jobs.upsert_cleaned_violations, "current_violation_versions"),
    (cleaning_jobs.incremental_clean_violations, "cleaned_rows"),
    (site_counts.refresh_violation_counts, "current_site_day_counts"),
    (enforcement_jobs.violation_history, "violation_version_periods"),
    (enforcement_jobs.offence_combinations, "offence_rules"),
    (violation_tables.time_features, "violation_time_features"),
    (violation_tables.grid_cells, "violation_grid_cells"),
    (violation_tables.count_by_hour, "hourly_violation_counts"),
    (violation_tables.count_by_weekday, "weekday_violation_counts"),
    (violation_tables.count_by_type, "type_violation_counts"),
    (violation_tables.count_by_location, "location_violation_counts"),
    (violation_tables.count_by_time_bucket, "time_bucket_counts"),
    (violation_tables.count_by_type_and_bucket, "type_bucket_counts"),
    (violation_tables.count_by_grid_cell, "grid_cell_counts"),
    (violation_tables.daily_counts_by_type, "daily_type_counts"),
    (violation_tables.severity_by_type, "type_severity_counts"),
    (violation_tables.location_hour_profile, "location_hour_counts"),
    (violation_tables.weekend_share_by_type, "weekend_type_shares"),
    (violation_tables.type_share_by_bucket, "bucket_type_shares"),
    (violation_tables.late_arrival_summary, "late_arrivals_by_date"),
    (violation_tables.type_hour_matrix, "type_hour_heatmap"),
    (violation_tables.top_locations, "busiest_locations"),
    (violation_tables.top_n_locations, "ranked_busiest_locations"),
    (violation_tables.top_repeat_vehicles, "repeat_offender_vehicles"),
    (violation_tables.weekly_severity_trend, "weekly_type_severity_counts"),
    (violation_tables.repeat_offender_locations, "repeat_offender_sites"),
    (violation_tables.grid_stats, "grid_count_stats"),
    (violation_tables.zscore_hotspots, "zscore_hotspot_cells"),
    (violation_tables.hotspot_cells_by_type, "type_hotspot_cells"),
    (violation_tables.monthly_hotspots, "monthly_hotspot_cells"),
    (violation_tables.hotspot_locations, "hotspot_cell_locations"),
    (exploration.explore_violations, "exploration_view_rows"),
    (exploration.filter_violations, "enforcement_view_rows"),
    (exploration.filter_dates_whole_end_day, "june_rows"),
    (exploration.map_points, "exploration_map_points"),
    (exploration.record_counts, "exploration_record_counts"),
    (exploration.date_bounds, "event_date_bounds"),
    (detection_jobs.flatten_detections, "flattened_boxes"),
    (detection_jobs.detected_violations, "detection_violation_rows"),
    (detection_jobs.detection_violation_export, "detection_violation_rows"),
    (detection_jobs.box_annotations, "box_drawing_instructions"),
    (detection_jobs.class_confidence_histogram, "confidence_histogram"),
    (detection_jobs.detections_per_media, "media_violation_counts"),
    (detection_jobs.detections_per_location, "site_violation_counts"),
    (detection_jobs.frames_without_boxes, "frames_lacking_boxes"),
    (detection_jobs.frame_inventory, "frame_decode_inventory"),
    (detection_jobs.latest_detection_run_per_frame, "latest_frame_runs"),
    (streaming_jobs.stream_clean_violations, "cleaned_rows"),
    (streaming_jobs.stream_hourly_counts, "hourly_violation_counts"),
    (streaming_jobs.stream_grid_counts, "grid_cell_counts"),
    (streaming_jobs.stream_detected_violations, "detection_violation_rows"),
]

# Jobs whose rows come in a promised order.
ORDERED = [
    (exploration.hourly_profile, "exploration_hourly_counts"),
    (exploration.weekday_profile, "exploration_weekday_counts"),
    (exploration.type_distribution, "exploration_type_shares"),
    (exploration.distinct_values, "filter_choices"),
    (violation_tables.top_n_locations, "ranked_busiest_locations"),
    (violation_tables.top_repeat_vehicles, "repeat_offender_vehicles"),
]


def _ids(cases):
    return [f"{job.__name__}-{sql}" for job, sql in cases]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=_ids(CASES))
def test_job_equals_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert diff(job(spark, data_dir), reference_sql(sql), data_dir) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=_ids(ORDERED))
def test_ordered_job_equals_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert diff(job(spark, data_dir), reference_sql(sql), data_dir, ordered=True) is None


def test_reports_cover_the_cleaned_rows(spark, small_dir):
    n = violation_tables.count_by_hour(spark, small_dir).groupBy().sum("Total_Violations").first()[0]
    pattern = {r["table_name"]: r for r in reports.run_pattern_report(spark, small_dir).collect()}
    assert set(pattern) == set(reports.PATTERN_TABLES)
    for name in reports.PATTERN_TABLES[:5]:
        assert pattern[name]["total_count"] == n
    assert pattern["top_locations"]["row_count"] <= 5
    hot = {r["table_name"]: r for r in reports.run_hotspot_report(spark, small_dir).collect()}
    assert set(hot) == set(reports.HOTSPOT_TABLES)
    assert hot["kmeans_clusters"]["row_count"] == n
    assert hot["kmeans_clusters"]["total_count"] is None
    assert hot["violations_by_3hour"]["total_count"] == n
    assert hot["spatial_grid_counts"]["total_count"] == n
