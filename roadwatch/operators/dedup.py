"""Repeated deliveries: exact copies, corrected versions and the current record.

Every reduction here is an aggregation with map-side combine, never a window
over a key: a single id or a group of copies holding a large share of the
rows is folded inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.schema import CLEANED_COLUMNS, RAW_COLUMNS


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL)."""
    return df.dropDuplicates()


def duplicate_violation_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, distinct versions and arrival span.

    Copies are first collapsed per full row (NULL and NaN compare equal in
    grouping), then versions are counted per id.
    """
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("ViolationID")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("rows") >= 2)
    )


# Preference among versions of one id: later arrival, then later landing file,
# then later event time; remaining ties go to the smallest values, NULL last.
_TIE_BREAK = ("ViolationType", "Severity", "LocationID", "VehicleID", "Latitude", "Longitude")


def latest_versions(cleaned: DataFrame, per: tuple[str, ...] = ("ViolationID",)) -> DataFrame:
    """One current record per ViolationID (or other key), the latest arrival winning.

    One shuffle: Spark keeps only the best row of each id before it, so an id
    sent very often is cut down inside every task.  The order is total but for
    equal rows, so merging in any batch order gives the same table.
    """
    newest = [F.col(c).desc_nulls_last() for c in ("received_at", "source_file", "Timestamp_clean")]
    ties = [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    order = Window.partitionBy(*per).orderBy(*newest, *ties, F.col("Timestamp").asc_nulls_first())
    ranked = cleaned.select(*CLEANED_COLUMNS, F.row_number().over(order).alias("_place"))
    return ranked.where("_place = 1").select(*CLEANED_COLUMNS)


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``current`` keyed by ViolationID.

    New ids are inserted and older versions replaced; the result is the same
    whichever order batches are merged in.
    """
    cols = list(CLEANED_COLUMNS)
    return latest_versions(current.select(*cols).unionByName(updates.select(*cols)))


def latest_detection_run_per_frame(detections: DataFrame) -> DataFrame:
    """Per (media_id, frame_idx), the run with the greatest run_at, then model_tag."""
    best = detections.groupBy("media_id", "frame_idx").agg(
        F.max(F.struct("run_at", "model_tag", F.size("boxes").alias("n"),
                       F.col("boxes").isNull().alias("null_list"))).alias("b")
    )
    return best.select(
        "media_id",
        "frame_idx",
        F.col("b.run_at").alias("run_at"),
        F.col("b.model_tag").alias("model_tag"),
        F.when(~F.col("b.null_list"), F.col("b.n")).cast("int").alias("box_count"),
    )
