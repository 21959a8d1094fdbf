"""Jobs that read the raw feed and write the cleaned table and its companions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.functions.time import event_date
from roadwatch.operators import cleaning, dedup, feed_quality
from roadwatch.plans.inputs import cleaned_violations, raw_violations
from roadwatch.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, FEED_SCHEMA
from roadwatch.sources.feed import read_violations_csv
from roadwatch.sources.sinks import export_csv, write_table
from roadwatch.sources.versions import VersionedTable

log = logging.getLogger(__name__)

#: Landing files of a run, with the first and last arrival in each.
FILES_SCHEMA = "source_file string, first timestamp, last timestamp"


def describe_feed(raw: DataFrame, n: int = 5) -> DataFrame:
    """Log the declared schema and a preview of ``n`` records; return the feed unchanged."""
    log.info("violation feed schema:\n%s", raw.schema.treeString())
    for row in raw.limit(n).collect():
        log.info("preview: %s", row.asDict())
    return raw


def ingest_violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored record with its stored values, under the fixed schema."""
    return describe_feed(raw_violations(spark, data_dir))


def write_cleaned(raw: DataFrame, path: str) -> None:
    """Clean ``raw`` and write the cleaned Parquet table to ``path``.

    A single scan stage: parse, validate and write, with no shuffle.
    """
    write_table(cleaning.clean_violations(raw), path)


def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, write the cleaned table and return it as written."""
    out = f"{new_run_dir(spark, 'cleaned')}/traffic_cleaned"
    write_cleaned(raw_violations(spark, data_dir), out)
    return spark.read.parquet(out)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and, beside it, the quarantine of dropped records."""
    run = new_run_dir(spark, "cleaned")
    raw = raw_violations(spark, data_dir)
    write_cleaned(raw, f"{run}/traffic_cleaned")
    write_table(cleaning.cleaning_rejects(raw), f"{run}/traffic_rejects")
    return spark.read.parquet(f"{run}/traffic_rejects")


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_rule_counts(raw_violations(spark, data_dir))


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.feed_file_summary(raw_violations(spark, data_dir))


def duplicate_violation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_violation_ids(raw_violations(spark, data_dir))


def distinct_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.distinct_rows(cleaned_violations(spark, data_dir))


def with_event_date(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("event_date", event_date("Timestamp_clean"))


def write_by_date(cleaned: DataFrame, path: str) -> None:
    """Write a dataset to ``path``, partitioned by event date.

    Rows are range-partitioned on (event_date, received_at) first: each task
    then writes a contiguous run of dates, and a date holding a large share
    of the rows is split across several tasks instead of landing on one.
    """
    df = with_event_date(cleaned)
    df = df.repartitionByRange("event_date", "received_at").sortWithinPartitions("event_date")
    write_table(df, path, partition_by=("event_date",))


def write_cleaned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{new_run_dir(spark, 'cleaned_by_date')}/traffic_cleaned"
    write_by_date(cleaned_violations(spark, data_dir), out)
    return spark.read.parquet(out).select(*CLEANED_COLUMNS, "event_date")


def merge_into(spark: SparkSession, current_path: str | None, updates: DataFrame, out_path: str) -> DataFrame:
    """Merge cleaned ``updates`` into the table at ``current_path`` (or an empty
    one) keyed by ViolationID, latest arrival winning, and write the result to
    ``out_path``.  Re-merging the same rows changes nothing."""
    if current_path is None:
        merged = dedup.latest_versions(updates)
    else:
        merged = dedup.merge_latest(spark.read.parquet(current_path), updates)
    write_table(merged, out_path)
    return spark.read.parquet(out_path)


class CurrentTable:
    """One current cleaned record per ViolationID, kept as Parquet.

    A merge writes only its own batch.  Readers merge the batches that came since the last
    large rewrite: of the large run only rows with ids of newer ones are compared with
    them.  When newer batches have grown to a good share of an older run, they are
    written as one with it.  A merge that stops anywhere can simply be run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, path, {"rows": CLEANED_SCHEMA})

    def merge(self, updates: DataFrame) -> None:
        run = self.versions.write(rows=dedup.latest_versions(updates))
        size = self.versions.read("rows", [run]).count()
        if not size:
            return
        runs = self.versions.runs() | {run: size}
        self.versions.commit(runs)
        due = self.versions.due_for_merging(runs)
        if due:
            merged = self.versions.write(rows=self._merged(due))
            self.versions.replace_runs(due, merged, self.versions.read("rows", [merged]).count())

    def _merged(self, runs: list[str]) -> DataFrame:
        """One record per id of some runs, the first of them much the largest."""
        if len(runs) < 2:
            return self.versions.read("rows", runs)
        first, newer = self.versions.read("rows", runs[:1]), self.versions.read("rows", runs[1:])
        ids = newer.select("ViolationID").distinct()
        changed = dedup.merge_latest(first.join(ids, "ViolationID", "left_semi"), newer)
        return first.join(ids, "ViolationID", "left_anti").select(*CLEANED_COLUMNS).unionByName(changed)

    def table(self) -> DataFrame:
        return self._merged(list(self.versions.runs()))


def upsert_cleaned_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into a new current table and return it."""
    table = CurrentTable(spark, f"{new_run_dir(spark, 'current')}/traffic_current")
    table.merge(cleaned_violations(spark, data_dir))
    return table.table()


def take_new_files(versions: VersionedTable, raw: DataFrame) -> tuple[str, int, DataFrame] | None:
    """Begin a run over the files that no committed run took: its id, the number of files
    and their raw rows; None when nothing is new."""
    arrivals = raw.groupBy("source_file").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    run = versions.write(files=arrivals.join(versions.read("files").select("source_file"), "source_file", "left_anti"))
    files = versions.read("files", [run])
    n, first, last = files.agg(F.count("*"), F.min("first"), F.max("last")).first()
    if not n:
        return None
    # as literals the bounds let the scan skip what arrived before
    arrived = raw.where(F.col("received_at").between(F.lit(first), F.lit(last)))
    return run, n, arrived.join(files.select("source_file"), "source_file", "left_semi").select(raw.columns)


class IncrementalCleaner:
    """Appends the cleaned rows of newly landed feed files, exactly once per file.

    A run cleans the rows of the files that no committed run took, then commits them
    together with the names of the files.  Readers see committed runs only, so a run
    that stops midway leaves nothing visible and the next one takes its files again.
    Small runs are written anew as larger ones, so that a table built in very many runs
    is still read from a few folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedTable(spark, root, {"rows": CLEANED_SCHEMA, "files": FILES_SCHEMA})

    def committed_files(self) -> DataFrame:
        return self.versions.read("files").select("source_file")

    def run(self, raw: DataFrame) -> str | None:
        """Clean and append the rows of uncommitted files; returns the run id, or
        None when nothing is new."""
        taken = take_new_files(self.versions, raw)
        if taken is None:
            return None
        run, n, rows = taken
        self.versions.write(run, rows=cleaning.clean_violations(rows))
        runs = self.versions.runs() | {run: n + self.versions.read("rows", [run]).count()}
        self.versions.commit(runs)
        due = self.versions.due_for_merging(runs)
        if due:
            merged = self.versions.write(rows=self.versions.read("rows", due), files=self.versions.read("files", due))
            self.versions.replace_runs(due, merged, sum(runs[old] for old in due))
        return run

    def table(self) -> DataFrame:
        """The cleaned rows of committed runs."""
        return self.versions.read("rows")


def incremental_clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental cleaner over the feed (a second run finds nothing
    new) and return the cleaned table it built."""
    cleaner = IncrementalCleaner(spark, new_run_dir(spark, "incremental"))
    raw = raw_violations(spark, data_dir)
    cleaner.run(raw)
    cleaner.run(raw)
    return cleaner.table()


def clean_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's own columns as CSV, read the files back with the fixed
    schema, clean them and write the cleaned table.

    CSV has no sign for empty text, which comes back as NULL.
    """
    run = new_run_dir(spark, "csv_feed")
    export_csv(raw_violations(spark, data_dir).select(*FEED_SCHEMA.names), f"{run}/landing")
    feed = read_violations_csv(spark, f"{run}/landing")
    write_table(cleaning.clean_violations(feed), f"{run}/traffic_cleaned")
    return spark.read.parquet(f"{run}/traffic_cleaned")
