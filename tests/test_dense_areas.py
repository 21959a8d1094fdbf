"""Dense hotspots equal a comparison of all records with all."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from roadwatch.operators import dense_areas
from roadwatch.plans.cleaning_jobs import upsert_cleaned_violations
from roadwatch.plans.reports import dense_hotspots


def _all_with_all(rows, share, reach):
    """Great-circle distances of all pairs, and hotspots grown from them."""
    ids = [r[0] for r in rows]
    lat, lon = (np.radians([r[i] for r in rows]) for i in (1, 2))
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    away = 2 * 6_371_000 * np.arcsin(np.sqrt(half))
    near = away <= reach
    dense = near.sum(axis=1) >= share * len(rows) - 1e-9
    hotspot: dict[int, str] = {}
    for start in sorted(np.flatnonzero(dense), key=lambda i: ids[i]):
        todo = [start] if start not in hotspot else []
        while todo:
            i = todo.pop()
            if i not in hotspot:
                hotspot[i] = ids[start]
                todo += np.flatnonzero(near[i] & dense).tolist()
    found = {(ids[i], h, True) for i, h in hotspot.items()}
    for i in np.flatnonzero(~dense & (near & dense).any(axis=1)):
        _, h = min((round(away[i, j], 6), hotspot[j]) for j in np.flatnonzero(near[i] & dense))
        found.add((ids[i], h, False))
    return found


def _streets(seed, lat, lon):
    """Winding streets, scattered records and one spot with many records."""
    rng = random.Random(seed)
    metre = 1 / 111_195
    places = []
    for street in range(4):
        north, east, way = rng.uniform(-1500, 1500), rng.uniform(-1500, 1500), rng.uniform(0, 6)
        for _ in range(150):
            way += rng.uniform(-0.3, 0.3)
            north, east = north + 12 * math.sin(way), east + 12 * math.cos(way)
            places.append((north + rng.gauss(0, 40), east + rng.gauss(0, 40)))
    places += [(rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for _ in range(300)] + [(900.0, 900.0)] * 60
    rng.shuffle(places)
    stretch = math.cos(math.radians(lat))
    turned = [(lat + n * metre, (lon + e * metre / stretch + 180) % 360 - 180) for n, e in places]
    return [(f"V{i}", *place) for i, place in enumerate(turned)]


@pytest.mark.parametrize("place_pairs", [20_000, 5_000_000])
@pytest.mark.parametrize("lat,lon,share", [(21.1, 79.0, 0.03), (-64.0, 180.0, 0.05)])
def test_hotspots_match_all_pairs(spark, monkeypatch, place_pairs, lat, lon, share):
    monkeypatch.setattr(dense_areas, "PLACE_PAIRS", place_pairs)
    rows = _streets(7, lat, lon)
    df = spark.createDataFrame(rows, "ViolationID string, Latitude double, Longitude double")
    found = [tuple(r) for r in dense_areas.dense_hotspots(df, share).collect()]
    expected = _all_with_all(rows, share, 300)
    assert len({h for _, h, _ in expected}) > 1 and len({d for *_, d in expected}) == 2
    assert len(found) == len(set(found)) and set(found) == expected


def test_hotspots_of_the_current_violations(spark, small_dir):
    current = upsert_cleaned_violations(spark, small_dir)
    rows = [tuple(r) for r in current.select("ViolationID", "Latitude", "Longitude").collect()]
    found = {tuple(r) for r in dense_hotspots(spark, small_dir).collect()}
    assert found == _all_with_all(rows, 0.003, 300)


def test_no_records_and_no_coordinates(spark):
    schema = "ViolationID string, Latitude double, Longitude double, label string"
    for rows in ([], [("V1", None, 1.0, "x"), ("V2", float("nan"), 1.0, "x")]):
        assert dense_areas.dense_hotspots(spark.createDataFrame(rows, schema)).collect() == []
    one = spark.createDataFrame([("V1", 1.0, 1.0, "x")], schema)
    assert [tuple(r) for r in dense_areas.dense_hotspots(one).collect()] == [("V1", "V1", True)]


def test_cells_are_not_cut_into_more_pairs_than_places(spark, monkeypatch):
    monkeypatch.setattr(dense_areas, "PLACE_PAIRS", 20_000)
    monkeypatch.setattr(dense_areas, "PLACES_AT_LEAST", 5, raising=False)
    stored, pairs = dense_areas.stored, []

    def counted(df, name):
        kept = stored(df, name)
        pairs.append(kept.count())
        return kept

    rng = np.random.default_rng(3)
    lat, lon = 21.1 + rng.normal(0, 0.003, 4_000), 79.0 + rng.normal(0, 0.003, 4_000)
    records = [(f"V{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))]
    df = spark.createDataFrame(records, "ViolationID string, Latitude double, Longitude double")
    monkeypatch.setattr(dense_areas, "stored", counted)
    found = dense_areas._dense_places(dense_areas._places(df, 300), 400)
    expected = {i for i, _, d in _all_with_all(records, 0.1, 300) if d}
    assert {r["least_id"] for r in found.select("least_id").collect()} == expected and 0 < len(expected) < 4_000
    assert sum(pairs) < 4_000
