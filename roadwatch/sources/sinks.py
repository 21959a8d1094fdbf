"""Writing result tables and exports.

Exports are written as part files by every task in parallel; a single file
would funnel all rows through one task.  Nothing here replaces what is already at a
path: writing there fails and leaves it untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from roadwatch.config import new_run_dir
from roadwatch.schema import CSV_TIMESTAMP_FORMAT


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new Parquet dataset at ``path``."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder for jobs called ``name``, and read from there."""
    path = new_run_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; quotes inside text are doubled and spaces kept.

    Read it back with :func:`roadwatch.sources.feed.read_export_csv`.

    An empty result still gets a header and the full column list.
    """
    (
        df.write
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines records with explicit nulls and unescaped non-ASCII text.

    Timestamps become epoch milliseconds, the usual JSON record convention.
    """
    cols = [
        F.unix_millis(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .json(path)
    )
