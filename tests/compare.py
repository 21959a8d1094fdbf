"""Helpers that compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("violation_records", "camera_media", "video_frames", "frame_detections", "class_names")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    # pandas turns NULL into NaN in numeric columns, so NaN and NULL compare equal.
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _scalar_null(x) -> bool:
    return x is None or x is pd.NaT or x is pd.NA or (isinstance(x, float) and math.isnan(x))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if _scalar_null(x) else _norm_value(x) for x in rec)
        for rec in pdf.astype(object).itertuples(index=False, name=None)
    ]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_df, sql: str, data_dir: str, ordered: bool = False) -> str | None:
    """None when the Spark rows equal the SQL rows (as multisets unless ordered)."""
    got_pdf = spark_df.toPandas()
    want_pdf = duckdb_for(data_dir).execute(sql).df()
    if list(got_pdf.columns) != list(want_pdf.columns):
        return f"columns differ: {list(got_pdf.columns)} vs {list(want_pdf.columns)}"
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        if a != b:
            return f"row {i} differs: {a} vs {b}"
    return None
