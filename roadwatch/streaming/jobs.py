"""Streaming jobs.

``start_*`` functions take a streaming DataFrame and start a query with its
checkpoint; the ``(spark, data_dir)`` jobs run one over a data folder until
everything landed so far is processed (``availableNow``) and return the
sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.config import new_run_dir, tune_for_jobs
from roadwatch.operators.cleaning import clean_violations
from roadwatch.operators.detections import detected_violations
from roadwatch.operators.features import with_grid_cells, with_time_features
from roadwatch.plans.inputs import class_names
from roadwatch.sources.versions import VersionedTable
from roadwatch.streaming.sources import detection_stream, feed_stream, table_glob


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def start_append(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append rows to a Parquet sink; the file sink's log makes each batch land once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once).start(sink)


def start_clean_stream(raw_stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean each arriving record (no state needed) and append it to ``sink``."""
    return start_append(clean_violations(raw_stream), sink, checkpoint, once)


def start_detection_stream(
    detections: DataFrame, labels: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Apply the violation rules to arriving detector rows, joined to the static labels."""
    return start_append(detected_violations(detections, labels), sink, checkpoint, once)


def running_counts(spark: SparkSession, path: str, schema) -> VersionedTable:
    """The table that :func:`start_running_counts` keeps at ``path``."""
    return VersionedTable(spark, path, {"counts": schema})


def start_running_counts(
    counts: DataFrame, path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the table at ``path`` equal to the running aggregate ``counts``.

    The aggregation state lives in the checkpoint.  Every batch emits the complete
    result, which becomes the table's version of the batch's number once it is written:
    readers see the counts of the last finished batch at any moment, and replaying a
    batch after a failure commits the same counts again.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        table = running_counts(batch.sparkSession, path, counts.schema)
        table.commit({table.write(counts=batch): 0}, version=batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    return _trigger(writer, once).start()


def hourly_counts(raw_stream: DataFrame) -> DataFrame:
    """Running violations per hour of day; late records always count."""
    cleaned = with_time_features(clean_violations(raw_stream))
    return cleaned.groupBy("Hour").agg(F.count(F.lit(1)).alias("Total_Violations"))


def grid_counts(raw_stream: DataFrame) -> DataFrame:
    """Running violations per grid cell; late records always count."""
    cleaned = with_grid_cells(clean_violations(raw_stream))
    return cleaned.groupBy("LatGrid", "LonGrid").agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(raw_stream: DataFrame, window: str = "1 hour", lateness: str = "1 day") -> DataFrame:
    """Running violations per event-time window, without records that came too late.

    A record is late if it was received more than ``lateness`` after the event.
    Each record is judged by its own two times, so neither the split of the feed
    into files and batches nor events dated ahead of their arrival change the
    result.  The state is one row per window, which needs no release.
    """
    on_time = F.col("Timestamp_clean") >= F.col("received_at") - F.expr(f"INTERVAL {lateness}")
    return (
        clean_violations(raw_stream)
        .where(on_time)
        .groupBy(F.window("Timestamp_clean", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    run = new_run_dir(spark, "stream_clean")
    _run(start_clean_stream(feed_stream(spark, table_glob(data_dir, "violation_records")),
                            f"{run}/cleaned", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/cleaned")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    run = new_run_dir(spark, "stream_hourly")
    counts = hourly_counts(feed_stream(spark, table_glob(data_dir, "violation_records")))
    _run(start_running_counts(counts, f"{run}/hourly", f"{run}/_checkpoint"))
    return running_counts(spark, f"{run}/hourly", counts.schema).read("counts")


def stream_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    run = new_run_dir(spark, "stream_grid")
    counts = grid_counts(feed_stream(spark, table_glob(data_dir, "violation_records")))
    _run(start_running_counts(counts, f"{run}/grid", f"{run}/_checkpoint"))
    return running_counts(spark, f"{run}/grid", counts.schema).read("counts")


def stream_window_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    run = new_run_dir(spark, "stream_windows")
    counts = windowed_counts(feed_stream(spark, table_glob(data_dir, "violation_records")))
    _run(start_running_counts(counts, f"{run}/windows", f"{run}/_checkpoint"))
    return running_counts(spark, f"{run}/windows", counts.schema).read("counts")


def stream_detected_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_jobs(spark)
    run = new_run_dir(spark, "stream_detections")
    stream = detection_stream(spark, table_glob(data_dir, "frame_detections"))
    _run(start_detection_stream(stream, class_names(spark, data_dir), f"{run}/violations", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/violations")
