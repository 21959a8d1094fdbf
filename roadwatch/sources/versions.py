"""Tables that change without their readers noticing: all of a version or nothing.

Every run writes its rows to a folder of its own.  A version names the runs that make
up the table; it is one small file, written last, so it appears whole or not at all::

    data/run_id=<id>/<name>/      rows written by one run, a folder for each kind
    versions/version=<n>-<id>/    the runs of version n

A run that stops anywhere leaves the table as it was.  Nothing is deleted or written
twice; old data can be removed once no reader uses it.  One writer may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from roadwatch.sources.feed import read_result
from roadwatch.sources.sinks import write_table

#: A run is merged with newer ones when they hold at least this share of its rows.
MERGE_SHARE = 0.25


class VersionedTable:
    """The table at ``path``; ``schemas`` gives the schema of each kind of rows."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, T.StructType | str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def _latest(self) -> tuple[int, dict[str, int]]:
        """Number and runs of the latest version, oldest run first, with their sizes."""
        entries = read_result(self.spark, self.path, "versions", "place int, run_id string, size long, version string")
        last = None if entries is None else entries.agg(F.max("version")).first()[0]
        if last is None:
            return -1, {}
        found = entries.where(F.col("version") == last).orderBy("place").collect()
        return int(last.split("-")[0]), {r["run_id"]: r["size"] for r in found}

    def runs(self) -> dict[str, int]:
        """The runs that make up the table, oldest first, with their numbers of rows."""
        return self._latest()[1]

    def read(self, kind: str, runs: list[str] | None = None) -> DataFrame:
        """The rows of one kind, of all runs or some."""
        paths = [f"{self.path}/data/run_id={run}/{kind}" for run in (self.runs() if runs is None else runs)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[kind])
        return self.spark.read.schema(self.schemas[kind]).parquet(*paths)

    def write(self, run: str | None = None, **rows: DataFrame) -> str:
        """Write rows of a new run, or more of one begun before; no reader sees them yet.
        Returns its id."""
        run = run or uuid.uuid4().hex
        for kind, df in rows.items():
            write_table(df, f"{self.path}/data/run_id={run}/{kind}")
        return run

    def commit(self, runs: dict[str, int], version: int | None = None) -> None:
        """Make ``runs`` the table.  A ``version`` may be committed again."""
        number = self._latest()[0] + 1 if version is None else version
        rows = [(place, run, size) for place, (run, size) in enumerate(runs.items())]
        entries = self.spark.createDataFrame(rows, "place int, run_id string, size long").coalesce(1)
        write_table(entries, f"{self.path}/versions/version={number:012d}-{uuid.uuid4().hex}")

    @staticmethod
    def due_for_merging(runs: dict[str, int]) -> list[str]:
        """The newest of ``runs`` that are worth writing anew as one, if any.

        Each run left alone is several times as large as all newer ones together, so
        there are few runs and a row is rewritten few times, however many come.
        """
        newer, due = 0, []
        for run, size in reversed(runs.items()):
            if due and newer < MERGE_SHARE * size:
                break
            newer += size
            due.insert(0, run)
        return due if len(due) > 1 else []

    def replace_runs(self, old: list[str], new: str, size: int) -> None:
        """Put one run in the place of the newest ones, whose rows it holds."""
        kept = {run: n for run, n in self.runs().items() if run not in old}
        self.commit(kept | {new: size})
