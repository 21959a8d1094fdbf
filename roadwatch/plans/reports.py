"""The two report jobs: time/type/location tables and hotspot tables.

Both scan the cleaned rows once into a compact base aggregate (one row per
combination of the report's keys), write it to cut the lineage, and derive
every report table from it.  The base is bounded by the key cardinalities
(hours x weekdays x types x locations, or types x buckets x cells), not by
the number of violations, so one scan of the fact table serves every
aggregate table.  Only the per-row k-means table scans the rows again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.operators import clustering, crosstab, dense_areas, hotspots, ranking
from roadwatch.operators.features import has_coordinates, with_grid_cells, with_time_features
from roadwatch.plans.cleaning_jobs import upsert_cleaned_violations
from roadwatch.plans.inputs import cleaned_violations
from roadwatch.sources.feed import new_report_dir
from roadwatch.sources.sinks import write_table

log = logging.getLogger(__name__)

PATTERN_TABLES = (
    "violations_per_hour",
    "violations_per_day",
    "violations_by_type",
    "cross_tab_type_hour",
    "violations_per_location",
    "top_locations",
)
HOTSPOT_TABLES = (
    "violations_by_3hour",
    "type_vs_time",
    "spatial_grid_counts",
    "statistical_hotspots",
    "kmeans_clusters",
)


@dataclass
class Written:
    """Tables a report wrote: name -> (path, count columns or None)."""

    root: str
    tables: dict = field(default_factory=dict)

    def add(self, name: str, df: DataFrame, count_cols) -> None:
        path = f"{self.root}/{name}"
        write_table(df, path)
        self.tables[name] = (path, count_cols)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per written table: table_name, row_count, total_count."""
        parts = []
        for name, (path, count_cols) in self.tables.items():
            df = spark.read.parquet(path)
            if count_cols:
                total = F.coalesce(F.sum(reduce(lambda a, b: a + b, [F.col(c) for c in count_cols])), F.lit(0))
            else:
                total = F.lit(None)
            parts.append(
                df.agg(
                    F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    total.cast("bigint").alias("total_count"),
                )
            )
        return reduce(DataFrame.unionByName, parts)


def _base(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    write_table(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), path)
    return df.sparkSession.read.parquet(path)


def _regroup(base: DataFrame, keys: list[str], name: str) -> DataFrame:
    return base.groupBy(*keys).agg(F.sum("n").cast("bigint").alias(name))


def pattern_report(spark: SparkSession, cleaned: DataFrame, out_root: str) -> Written:
    """Write the six pattern tables under ``out_root``, in a folder of their own.

    ``read_result`` gives those of the last run; earlier ones stay as they are.
    """
    written = Written(new_report_dir(out_root))
    base = _base(
        cleaned.transform(with_time_features),
        ["Hour", "DayOfWeek", "ViolationType", "LocationID"],
        f"{written.root}/_base",
    )
    per_location = _regroup(base, ["LocationID"], "Total_Violations")
    pairs = _regroup(base, ["ViolationType", "Hour"], "n")
    wide = crosstab.pivot_pairs(pairs, "ViolationType_Hour", None)
    written.add("violations_per_hour", _regroup(base, ["Hour"], "Total_Violations"), ["Total_Violations"])
    written.add("violations_per_day", _regroup(base, ["DayOfWeek"], "Total_Violations"), ["Total_Violations"])
    written.add("violations_by_type", _regroup(base, ["ViolationType"], "Total_Violations"), ["Total_Violations"])
    written.add("cross_tab_type_hour", wide, [c for c in wide.columns if c != "ViolationType_Hour"])
    written.add("violations_per_location", per_location, ["Total_Violations"])
    written.add("top_locations", ranking.top_from_counts(per_location, 5), ["Total_Violations"])
    return written


def run_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pattern tables for the feed in ``data_dir`` and report them."""
    written = pattern_report(spark, cleaned_violations(spark, data_dir), new_run_dir(spark, "pattern_report"))
    return written.summary(spark)


def kmeans_labelled(cleaned: DataFrame, k: int = 4, seed: int = 1):
    """Fit k-means on the coordinates and label every row.

    Returns (labelled rows with features, centres sorted by latitude then
    longitude).  Rows without coordinates are dropped.
    """
    df = with_grid_cells(with_time_features(cleaned))
    points = clustering.coordinate_points(df)
    centers = clustering.fit_clusters(points, k=k, seed=seed)
    labelled = clustering.assign_clusters(points, centers).select(
        "ViolationID", "ViolationType", "Severity", "LocationID", "Latitude", "Longitude",
        "Timestamp_clean", "Hour", "DayOfWeek", "ThreeHourWindow", "Weekend", "LatGrid", "LonGrid",
        "prediction",
    )
    return labelled, centers


def hotspot_report(spark: SparkSession, cleaned: DataFrame, out_root: str, k: int = 4, seed: int = 1) -> Written:
    """Write the bucket, grid, hotspot and cluster tables under ``out_root``, as ``pattern_report`` does.

    Without coordinate columns only the two time-bucket tables are written.
    """
    written = Written(new_report_dir(out_root))
    df = cleaned.transform(with_time_features)
    spatial = has_coordinates(cleaned)
    keys = ["ViolationType", "ThreeHourWindow"] + (["LatGrid", "LonGrid"] if spatial else [])
    base = _base(with_grid_cells(df) if spatial else df, keys, f"{written.root}/_base")
    written.add("violations_by_3hour", _regroup(base, ["ThreeHourWindow"], "count"), ["count"])
    written.add("type_vs_time", _regroup(base, ["ViolationType", "ThreeHourWindow"], "count"), ["count"])
    if not spatial:
        log.info("no coordinate columns: spatial tables skipped")
        return written
    cells = _regroup(base, ["LatGrid", "LonGrid"], "count")
    written.add("spatial_grid_counts", cells, ["count"])
    written.add("statistical_hotspots", hotspots.zscore_hotspots(cells), ["count"])
    labelled, centers = kmeans_labelled(cleaned, k, seed)
    written.add("kmeans_clusters", labelled, None)
    for i, (lat, lon) in enumerate(centers):
        log.info("cluster %d centre: (%.6f, %.6f)", i, lat, lon)
    return written


def run_hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    written = hotspot_report(spark, cleaned_violations(spark, data_dir), new_run_dir(spark, "hotspot_report"))
    return written.summary(spark)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every cleaned violation with its k-means cluster (k = 4), write
    the labelled rows and return them as written."""
    labelled, centers = kmeans_labelled(cleaned_violations(spark, data_dir))
    for i, (lat, lon) in enumerate(centers):
        log.info("cluster %d centre: (%.6f, %.6f)", i, lat, lon)
    out = f"{new_run_dir(spark, 'kmeans')}/kmeans_clusters"
    write_table(labelled, out)
    return spark.read.parquet(out)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k = 4 centres with the number of rows assigned to each."""
    labelled, centers = kmeans_labelled(cleaned_violations(spark, data_dir))
    return clustering.cluster_centers(spark, centers, labelled)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster cost for k = 2..8, to choose the number of clusters."""
    points = clustering.coordinate_points(cleaned_violations(spark, data_dir)).select(*clustering.POINT)
    return clustering.cost_by_k(points, range(2, 9))


def dense_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where at least 0.3 % of the current violations lie within 300 m, and the
    violations in and around them."""
    return dense_areas.dense_hotspots(upsert_cleaned_violations(spark, data_dir))
