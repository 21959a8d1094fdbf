"""CSV, JSON and Parquet round trips, each in a fresh folder."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.errors import AnalysisException

from roadwatch.sources.feed import read_export_csv, read_result
from roadwatch.sources.sinks import export_csv, export_json, write_table

SCHEMA = "name string, note string, score double, at timestamp"
# Made-up rows with quotes, commas, outer spaces, non-ASCII text and NULLs.
ROWS = [
    ("a", 'say "hi", then leave', 0.5, dt.datetime(2024, 1, 1, 8, 30, 0, 123456)),
    ("b", "  padded  ", None, None),
    ("c", "Ünïcödé ✓", 1e-7, dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("d", None, -0.0, dt.datetime(2024, 3, 1)),
]


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    export_csv(df, f"{scratch}/csv")
    back = read_export_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/csv/*.csv"))
    assert '"say ""hi"", then leave"' in text and "Ünïcödé ✓" in text


def test_csv_of_nothing_keeps_its_header(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    export_csv(df, f"{scratch}/empty")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/empty/*.csv"))
    assert text.splitlines()[0] == "name,note,score,at"


def test_json_records_with_explicit_nulls_and_millis(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    export_json(df, f"{scratch}/json")
    lines = [json.loads(x) for f in glob.glob(f"{scratch}/json/*.json") for x in open(f, encoding="utf-8")]
    by_name = {r["name"]: r for r in lines}
    assert by_name["b"] == {"name": "b", "note": "  padded  ", "score": None, "at": None}
    assert by_name["c"]["note"] == "Ünïcödé ✓"
    assert by_name["a"]["at"] == 1704097800123
    raw = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/json/*.json"))
    assert "\\u" not in raw


def test_parquet_round_trip_and_missing_results(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_table(df, f"{scratch}/tables/t")
    with pytest.raises(AnalysisException):  # what is there stays
        write_table(df.limit(1), f"{scratch}/tables/t")
    assert read_result(spark, f"{scratch}/tables", "t").count() == len(ROWS)
    assert read_result(spark, f"{scratch}/tables", "never_written") is None


def test_csv_feed_comes_back_as_written_but_for_empty_text(spark, scratch):
    from roadwatch.plans.cleaning_jobs import clean_csv_feed
    from roadwatch.schema import RAW_SCHEMA

    # made-up records with text that CSV has to quote
    odd = ['a,b "c"', " x ", "back\\slash", "two\nlines", "crlf\r\nline", "\u00e9", "", None]
    rows = [
        (f"V{i}", text, "Speeding", "", "2024-01-10 10:05:00", text, 17.1 + i / 7, 78.0, None, "f")
        for i, text in enumerate(odd)
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{scratch}/violation_records.parquet")
    got = {r["ViolationID"]: r for r in clean_csv_feed(spark, scratch).collect()}
    assert [got[f"V{i}"]["VehicleID"] for i in range(len(odd))] == [text or None for text in odd]
    assert [got[f"V{i}"]["Latitude"] for i in range(len(odd))] == [r[6] for r in rows]
    assert {r["Severity"] for r in got.values()} == {"Unknown"}


def test_detection_export_returns_exact_rows(spark, scratch):
    from roadwatch.plans.detection_jobs import _write_and_export

    df = spark.createDataFrame([("a\nb", ""), ('"q"', None)], "x string, y string")
    assert sorted(map(str, _write_and_export(df, scratch).collect())) == sorted(map(str, df.collect()))


def test_preview_returns_a_few_rows_with_the_schema(spark):
    from roadwatch.operators.ranking import preview

    df = spark.range(9)
    assert preview(df, 5).count() == 5 and preview(df, 50).count() == 9 and preview(df).schema == df.schema
