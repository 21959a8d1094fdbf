"""Grid hotspots by z-score.

A cell is a hotspot when its count lies more than ``threshold`` sample
standard deviations above the mean count of occupied cells.  The mean and
deviation are a one-row aggregate used as a scalar subquery, so no join is
needed; per-group variants join the grouped cells to one stats row per group.
Zero or undefined deviation gives no hotspots and no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.features import with_grid_cells, with_time_features

CELL = ["LatGrid", "LonGrid"]


def grid_stats(cells: DataFrame, count_col: str = "count") -> DataFrame:
    """One row: mean and sample standard deviation of the cell counts."""
    return cells.agg(
        F.avg(count_col).cast("double").alias("mean"),
        F.stddev_samp(count_col).cast("double").alias("std"),
    )


def zscore_hotspots(cells: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Cells whose count is strictly more than ``threshold`` deviations above the mean."""
    stats = grid_stats(cells)
    mean = stats.select("mean").scalar()
    std = stats.select("std").scalar()
    z = F.try_divide(F.col("count") - mean, F.when(std != 0, std))
    return (
        cells.select(*CELL, "count", z.alias("ZScore"))
        .where(F.col("ZScore") > threshold)
    )


def grouped_hotspots(
    cleaned: DataFrame, group_cols: list[str], threshold: float = 2.0, decimals: int = 2
) -> DataFrame:
    """Z-score hotspots computed separately within each group (a type, a month).

    Cells are counted per (group, cell) with map-side combine, stats come from
    those grouped rows, and the stats table (one row per group) is joined back.
    """
    cells = (
        with_grid_cells(cleaned, decimals)
        .groupBy(*group_cols, *CELL)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    stats = cells.groupBy(*group_cols).agg(
        F.avg("count").alias("_mean"), F.stddev_samp("count").alias("_std")
    )
    z = F.try_divide(F.col("count") - F.col("_mean"), F.when(F.col("_std") != 0, F.col("_std")))
    return (
        cells.join(stats, on=group_cols, how="inner")
        .select(*group_cols, *CELL, "count", z.alias("ZScore"))
        .where(F.col("ZScore") > threshold)
    )


def hotspot_cells_by_type(cleaned: DataFrame, threshold: float = 2.0) -> DataFrame:
    return grouped_hotspots(cleaned, ["ViolationType"], threshold)


def monthly_hotspots(cleaned: DataFrame, threshold: float = 2.0) -> DataFrame:
    df = cleaned.transform(with_time_features)
    return grouped_hotspots(df, ["Year", "Month"], threshold)


def count_by_cell_and_location(cleaned: DataFrame, decimals: int = 2) -> DataFrame:
    """Violations per grid cell and LocationID."""
    cells = with_grid_cells(cleaned, decimals).groupBy(*CELL, "LocationID")
    return cells.agg(F.count(F.lit(1)).alias("count"))


def hotspot_locations(per_location: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per hotspot cell, the LocationIDs its violations carry and their counts,
    from the counts of :func:`count_by_cell_and_location`."""
    per_cell = per_location.groupBy(*CELL).agg(F.sum("count").alias("count"))
    hot = zscore_hotspots(per_cell, threshold)
    return per_location.join(hot.select(*CELL), on=CELL, how="left_semi")
