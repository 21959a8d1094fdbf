"""Detection rules, box annotations and frame handling on hand-built boxes."""

from __future__ import annotations

import datetime as dt
import random
import struct
import sys
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from roadwatch.operators import dedup, detections as D
from roadwatch.operators.inference import detect_objects, image_to_array, window_detector
from roadwatch.operators.ordering import successive
from roadwatch.operators.tracking import object_violations
from roadwatch.schema import DETECTION_SCHEMA
from roadwatch.sources.media import read_images

RUN = dt.datetime(2024, 1, 1, 12, 0, 0)
CLASSES = [(0, "person"), (2, "car"), (3, "motorcycle"), (5, "bus"), (7, "truck")]


def _detections(spark, frames):
    rows = [
        ("cam1", idx, RUN, "test-tag", None if boxes is None else [
            (cls, float(np.float32(conf)), 10.7, 20.2, 50.9, 80.1) for cls, conf in boxes
        ])
        for idx, boxes in frames
    ]
    return spark.createDataFrame(rows, DETECTION_SCHEMA)


def _labels(spark):
    return spark.createDataFrame(CLASSES, "class_id int, label string")


def _violations(spark, frames):
    return D.detected_violations(_detections(spark, frames), _labels(spark)).collect()


def test_rules(spark):
    rows = _violations(spark, [
        (0, [(0, 0.41)]),          # confident person
        (1, [(0, 0.4)]),           # float 0.4 widens to just above 0.4
        (2, [(0, 0.39999998)]),    # just below
        (3, [(2, 0.9), (3, 0.9), (5, 0.9)]),
        (4, [(7, 0.99)]),          # trucks never match
        (5, [(99, 0.99)]),         # unnamed class
    ])
    got = sorted((r["frame_idx"], r["violation_type"], r["object"]) for r in rows)
    assert got == [
        (0, "no_helmet", "person"),
        (1, "no_helmet", "person"),
        (3, "vehicle_detected", "bus"),
        (3, "vehicle_detected", "car"),
        (3, "vehicle_detected", "motorcycle"),
    ]


def test_repeats_and_empty_frames(spark):
    rows = _violations(spark, [(0, [(2, 0.8)]), (1, [(2, 0.8)]), (2, [(2, 0.8)]), (3, []), (4, None)])
    assert len(rows) == 3
    empty = D.detected_violations(_detections(spark, [(3, []), (4, None)]), _labels(spark))
    assert empty.count() == 0
    assert empty.columns == ["media_id", "frame_idx", "run_at", "model_tag", "box_idx",
                             "violation_type", "object", "confidence"]


def test_annotations_cover_every_box(spark):
    flat = D.flatten_detections(_detections(spark, [(0, [(7, 0.99), (0, 0.1), (42, 0.5)])]), _labels(spark))
    notes = D.box_annotations(flat).orderBy("box_idx").collect()
    assert [n["caption"] for n in notes] == ["truck 0.99", "person 0.10", None]
    assert (notes[0]["ix1"], notes[0]["iy1"], notes[0]["ix2"], notes[0]["iy2"]) == (10, 20, 50, 80)
    assert (notes[0]["anchor_x"], notes[0]["anchor_y"]) == (10, 10)


def test_caption_matches_correct_rounding(spark):
    rng = random.Random(7)
    scores = [float(np.float32(rng.random())) for _ in range(3000)]
    scores += [0.125, 0.375, 0.625, 0.875, 0.005, 0.015, 0.995, 1.0, 0.0, 1.005, 2.675, 1234.565]
    scores += [rng.random() for _ in range(3000)]
    scores += [float(np.float32(i / 1000)) for i in range(1001)]
    df = spark.createDataFrame([("x", s) for s in scores], "label string, confidence double")
    got = [r[0] for r in df.select(D.caption(df.label, df.confidence)).collect()]
    assert got == [f"x {s:.2f}" for s in scores]


def test_histogram_buckets(spark):
    flat = D.flatten_detections(_detections(spark, [(0, [(0, 0.05), (0, 0.95), (0, 1.0), (0, 0.55)])]), _labels(spark))
    got = {(r["label"], r["bucket"]): r["boxes"] for r in D.class_confidence_histogram(flat).collect()}
    assert got == {("person", 0): 1, ("person", 9): 2, ("person", 5): 1}


def test_latest_run_per_frame(spark):
    later = RUN + dt.timedelta(hours=1)
    rows = [
        ("m", 0, RUN, "a", [(0, 0.5, 1.0, 1.0, 2.0, 2.0)]),
        ("m", 0, later, "a", None),
        ("m", 0, later, "a", None),
        ("m", 1, RUN, "a", []),
        ("m", 1, RUN, "b", [(0, 0.5, 1.0, 1.0, 2.0, 2.0)]),
    ]
    got = dedup.latest_detection_run_per_frame(spark.createDataFrame(rows, DETECTION_SCHEMA))
    got = {r["frame_idx"]: (r["model_tag"], r["box_count"]) for r in got.collect()}
    assert got == {0: ("a", None), 1: ("b", 1)}


def _png(width, height, rgb_rows):
    """A minimal RGB PNG built with zlib and struct."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    raw = b"".join(b"\x00" + bytes(row) for row in rgb_rows)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


class _StubDetector:
    """Made-up detector for the test: one 'car' box per frame whose
    confidence is the share of green in the first pixel."""

    tag = "stub"

    def __call__(self, frames):
        return [[(2, float(f[0, 0, 1]) / 255.0, 0.0, 0.0, float(f.shape[1]), float(f.shape[0]))] for f in frames]


def test_images_decode_to_bgr_and_detection_skips_broken_frames(spark, tmp_path):
    # Python workers cannot import this test module; ship the stub by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    (tmp_path / "red_green.png").write_bytes(_png(2, 1, [[255, 0, 0, 0, 255, 0]]))
    (tmp_path / "green.png").write_bytes(_png(1, 1, [[0, 255, 0]]))
    (tmp_path / "broken.png").write_bytes(b"\x89PNG\r\n\x1a\n not an image")
    frames = read_images(spark, str(tmp_path))
    inventory = {r["media_id"].rsplit("/", 1)[-1]: r for r in D.frame_inventory(frames).collect()}
    assert inventory["broken.png"]["height"] == -1 and not inventory["broken.png"]["is_valid"]
    assert inventory["red_green.png"]["is_valid"]
    pixels = frames.where(frames.media_id.endswith("red_green.png")).first()["image"]
    assert bytes(pixels["data"]) == bytes([0, 0, 255, 0, 255, 0])
    assert image_to_array(pixels.asDict()).shape == (1, 2, 3)

    found = detect_objects(frames, _StubDetector)
    rows = {r["media_id"].rsplit("/", 1)[-1]: r for r in found.collect()}
    assert set(rows) == {"red_green.png", "green.png"}
    assert rows["green.png"]["boxes"][0]["confidence"] == 1.0
    violations = D.detected_violations(found, _labels(spark)).collect()
    assert [r["media_id"].rsplit("/", 1)[-1] for r in violations] == ["green.png"]


def test_media_violations_go_on_after_a_stop(spark, small_dir, scratch):
    from roadwatch.plans.detection_jobs import DetectionRun, find_media_violations, frame_inventory
    from roadwatch.plans.inputs import video_frames

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = find_media_violations(spark, small_dir, _StubDetector, f"{scratch}/whole")
    frames = video_frames(spark, small_dir).cache()
    whole = DetectionRun(spark, f"{scratch}/whole/frame_detections").done.read("boxes")
    # The stub finds one car per frame; cars above 0.4 green share become violations.
    assert whole.count() == frame_inventory(spark, small_dir).where("is_valid").count()
    assert out.count() == whole.where("boxes[0].confidence > 0.4").count() > 0
    assert set(r["violation_type"] for r in out.collect()) <= {"vehicle_detected"}

    run = DetectionRun(spark, f"{scratch}/parts", group_size=frames.count() // 3)
    commit, commits = run.done.commit, []

    def stop_at_second(runs):
        commits.append(runs)
        if len(commits) == 2:
            raise KeyboardInterrupt
        commit(runs)

    run.done.commit = stop_at_second
    with pytest.raises(KeyboardInterrupt):
        run.run(frames, _StubDetector)
    first = run.done.read("boxes").select("media_id", "frame_idx", "run_at").collect()
    parts = DetectionRun(spark, f"{scratch}/parts", group_size=1).run(frames, _StubDetector)
    kept = parts.select("media_id", "frame_idx", "run_at").collect()
    assert 0 < len(first) < len(kept) and set(first) <= set(kept)  # not scored again
    rows = lambda df: sorted(df.select("media_id", "frame_idx", "boxes").collect())
    assert rows(parts) == rows(whole)
    frames.unpersist()


def test_windows_are_found_where_a_plain_loop_finds_them(spark):
    rng = np.random.default_rng(3)
    windows = [(2, 3, 2, -500), (7, 1, 4, 0), (0, 4, 4, 900), (1, 9, 9, 0)]  # the last fits no frame
    rows = [(c, h, w, b, rng.integers(-127, 128, h * w * 3).tolist()) for c, h, w, b in windows]
    weights = spark.createDataFrame(rows, "class_id long, window_height int, window_width int, bias int, weights array<int>")
    sizes = [(6, 7), (5, 5), (6, 7), (1, 1), (8, 4)]
    frames = [rng.integers(0, 256, (*size, 3)).astype(np.uint8) for size in sizes] + [np.full((6, 6, 3), 9, np.uint8)]
    table = spark.createDataFrame(
        [("m", i, ("", f.shape[0], f.shape[1], 3, 16, f.tobytes())) for i, f in enumerate(frames)] + [("m", 9, ("", -1, -1, -1, -1, b""))],
        "media_id string, frame_idx long, image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>",
    )
    found = {r["frame_idx"]: r["boxes"] for r in detect_objects(table, window_detector(weights, scale=2000.0)).collect()}
    assert found.keys() == set(range(len(frames)))
    for i, frame in enumerate(frames):
        expected = []
        for class_id, h, w, bias, values in rows:
            hits = []
            for y in range(frame.shape[0] - h + 1):
                for x in range(frame.shape[1] - w + 1):
                    score = bias + sum(int(a) * b for a, b in zip(frame[y : y + h, x : x + w].ravel(), values))
                    if 1 / (1 + np.exp(-score / 2000)) >= 0.25:
                        hits.append((-score, y, x))
            kept = []
            for less, y, x in sorted(hits):
                if all(2 * max(h - abs(y - b), 0) * max(w - abs(x - c), 0) <= h * w for _, b, c in kept):
                    kept.append((less, y, x))
            expected += [(less, class_id, y, x, h, w) for less, y, x in kept]
        expected = [(c, 1 / (1 + np.exp(s / 2000)), x, y, x + w, y + h) for s, c, y, x, h, w in sorted(expected)]
        assert [tuple(box) for box in found[i]] == [pytest.approx(box, rel=1e-6) for box in expected]
    assert sum(map(len, found.values())) > 10


def test_objects_are_followed_through_frames(spark):
    rng = random.Random(8)
    size = {0: (4, 4), 2: (6, 3), 7: (4, 4), 99: (4, 4)}
    frames = {}
    for media in ("a", "b"):
        for idx in sorted(rng.sample(range(100), 40)):
            boxes = [(c, float(np.float32(rng.random())), float(rng.randint(0, 8)), float(rng.randint(0, 5))) for c in rng.choices(list(size), k=rng.randint(0, 7))]
            frames[media, idx] = [(c, p, x, y, x + size[c][0], y + size[c][1]) for c, p, x, y in boxes]
    names, objects = dict(CLASSES), []
    for media in ("a", "b"):
        before, tracks = [], []
        for idx in sorted(i for m, i in frames if m == media):
            boxes, pairs = frames[media, idx], []
            for i, a in enumerate(before):
                for j, b in enumerate(boxes):
                    shared = max(min(a[4], b[4]) - max(a[2], b[2]), 0) * max(min(a[5], b[5]) - max(a[3], b[3]), 0)
                    if a[0] == b[0] and 2 * shared > size[a[0]][0] * size[a[0]][1]:
                        pairs.append((-shared, i, j))
            chosen = {}
            for _, i, j in sorted(pairs):
                if i not in chosen.values() and j not in chosen:
                    chosen[j] = i
            now = [tracks[chosen[j]] if j in chosen else [] for j in range(len(boxes))]
            for track, box in zip(now, boxes):
                if not track:
                    objects.append((media, track))
                track.append((idx, *box))
            before, tracks = boxes, now
    expected = []
    for media, track in objects:
        label, best = names.get(track[0][1]), max(t[2] for t in track)
        kind = {"person": "no_helmet", "car": "vehicle_detected"}.get(label)
        if kind and best > 0.4:
            expected.append((media, kind, label, best, track[0][0], track[-1][0], len(track)))
    table = spark.createDataFrame([(m, i, RUN, "t", boxes) for (m, i), boxes in frames.items()], DETECTION_SCHEMA)
    found = object_violations(table.repartition(6), _labels(spark)).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and max(r["frames"] for r in found) > 2


def test_successive_records_of_one_very_frequent_key(spark):
    rng = random.Random(9)
    rows = [(None if rng.random() < 0.1 else "busy" if rng.random() < 0.6 else f"k{rng.randint(0, 50)}", (rng.randint(0, 500), i)) for i in range(2000)]
    table = spark.createDataFrame(rows, "key string, record struct<at: int, id: int>").repartition(7)
    expected, last = [], {}
    for key, record in sorted(rows, key=lambda r: r[1]):
        if key in last:
            expected.append((key, last[key], record))
        last[key] = record
    order = lambda rows: sorted(rows, key=lambda r: (r[0] or "", r[2]))
    found = [(r["key"], tuple(r["first"]), tuple(r["second"])) for r in successive(table, "key", "record").collect()]
    assert order(found) == order(expected)


def test_a_detector_gets_few_frames_at_once():
    import pyarrow as pa

    from roadwatch.operators import inference

    def batch(sizes):
        return pa.RecordBatch.from_pylist([{"image": {"data": bytes(n)}} for n in sizes])

    rows = lambda sizes: [p.num_rows for p in inference._portions(batch(sizes))]
    assert rows([9] * 600) == [256, 256, 88]
    assert rows([5_000_000, 3_000_000, 1, 9_000_000, 1]) == [2, 1, 1, 1]


def test_window_scores_take_little_memory():
    import tracemalloc

    import numpy as np

    from roadwatch.operators.inference import Window

    rng = np.random.default_rng(3)
    window = Window(1, 5, rng.integers(-127, 127, (6, 7, 3)).astype(float))
    frames = rng.integers(0, 255, (20, 60, 80, 3)).astype(float)
    tracemalloc.start()
    scores = window.scores(frames)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.shape == (20, 55, 74)
    assert scores[3, 10, 20] == (frames[3, 10:16, 20:27] * window.weights).sum() + 5
    assert peak < 3 * frames.nbytes


def test_boxes_are_matched_in_batches_of_frames(spark):
    from pyspark.sql import functions as F

    from roadwatch.operators.tracking import continued_boxes

    box = lambda kind, x: (kind, 0.9, float(x), 0.0, float(x + 10), 10.0)
    rows = [([box(1, 0), box(1, 2), box(2, 0)], [box(1, 1), box(2, 4), box(1, 3)]), ([], [box(1, 0)])]
    boxes = "array<struct<class_id: int, confidence: float, x1: float, y1: float, x2: float, y2: float>>"
    pairs = spark.createDataFrame(rows, f"a {boxes}, b {boxes}").select(continued_boxes(F.col("a"), F.col("b")).alias("p"))
    assert "ArrowEvalPython" in pairs._jdf.queryExecution().executedPlan().toString()
    assert [[tuple(p) for p in r["p"]] for r in pairs.collect()] == [[(0, 0), (1, 2), (2, 1)], []]
