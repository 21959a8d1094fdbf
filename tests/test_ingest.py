"""The feed is handed on exactly as stored: same rows, same values."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from roadwatch.plans.cleaning_jobs import ingest_violation_feed
from roadwatch.schema import RAW_COLUMNS


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else ("<null>" if v is None else str(v)) for v in row)


def test_every_stored_value_comes_through(spark, odd_dir):
    got = ingest_violation_feed(spark, odd_dir)
    assert tuple(got.columns) == RAW_COLUMNS
    table = pq.read_table(f"{odd_dir}/violation_records.parquet").to_pylist()
    text = [c for c in RAW_COLUMNS if c not in ("Latitude", "Longitude", "received_at")]
    want = sorted(_key([r[c] for c in text] + [r["Latitude"], r["Longitude"]]) for r in table)
    rows = got.select(*text, "Latitude", "Longitude").collect()
    assert sorted(_key(tuple(r)) for r in rows) == want
