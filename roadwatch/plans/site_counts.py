"""Daily violation counts per site and type that follow the feed and its corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.functions.time import event_date
from roadwatch.operators import cleaning, dedup
from roadwatch.plans.cleaning_jobs import FILES_SCHEMA, take_new_files
from roadwatch.plans.inputs import raw_violations
from roadwatch.schema import CLEANED_SCHEMA
from roadwatch.sources.versions import VersionedTable

GROUP = ("event_date", "LocationID", "ViolationType")
COUNTS_SCHEMA = "event_date date, LocationID string, ViolationType string, violations long"


def _counted(current: DataFrame, each: int) -> DataFrame:
    return current.select(event_date("Timestamp_clean").alias("event_date"), *GROUP[1:], F.lit(each).alias("violations"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("violations").alias("violations")).where("violations <> 0")


class SiteCounts:
    """Current violations per day, site and type, kept as the changes each run made.

    A run takes the files that no committed run took and looks up the stored versions of the
    violations in them.  A replaced version takes one from its old group, the new one adds
    one to its own.  Rows, file names and changes are committed together: a run that stops
    leaves nothing visible, and the next one takes its files again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, path, {"rows": CLEANED_SCHEMA, "files": FILES_SCHEMA, "changes": COUNTS_SCHEMA})

    def refresh(self, raw: DataFrame) -> None:
        """Bring the counts up to date with the files of ``raw``."""
        taken = take_new_files(self.versions, raw)
        if taken is None:
            return
        run, n, rows = taken
        self.versions.write(run, rows=dedup.latest_versions(cleaning.clean_violations(rows)))
        arrived, runs = self.versions.read("rows", [run]), self.versions.runs()
        stored = self.versions.read("rows", list(runs)).join(arrived.select("ViolationID"), "ViolationID", "left_semi")
        before, after = dedup.latest_versions(stored), dedup.merge_latest(stored, arrived)
        self.versions.write(run, changes=_summed(_counted(before, -1).unionByName(_counted(after, 1))))
        runs[run] = n + arrived.count()
        self.versions.commit(runs)
        due = self.versions.due_for_merging(runs)
        if due:
            merged = self.versions.write(
                rows=dedup.latest_versions(self.versions.read("rows", due)),
                files=self.versions.read("files", due),
                changes=_summed(self.versions.read("changes", due)),
            )
            self.versions.replace_runs(due, merged, sum(runs[old] for old in due))

    def table(self) -> DataFrame:
        """The counts of all committed runs."""
        return _summed(self.versions.read("changes"))


def refresh_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed into a new table (a second run finds nothing new) and return it."""
    counts = SiteCounts(spark, new_run_dir(spark, "site_counts"))
    raw = raw_violations(spark, data_dir)
    counts.refresh(raw)
    counts.refresh(raw)
    return counts.table()
