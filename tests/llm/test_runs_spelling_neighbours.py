"""Runs of words, spelling variants and nearest neighbours against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import neighbours, spelling, word_runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            if j > i and len(run) >= max(6, 4 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words, letters = [], "abcdefghij"[: rng.choice([1, 2, 3, 10])]
    for _ in range(rng.randint(0, 8)):
        part = rng.choices(letters, k=rng.randint(1, 7))
        words += [part[i % len(part)] for i in range(rng.randint(1, 7 * len(part)))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_word_runs(spark, odd_docs):
    rng = random.Random(21)
    rows = [(i, repetitive_text(rng)) for i in range(600)] + [(600, "x " * 50_000), (601, "\x1c a\xa0 \x85" * 9)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = docs.select("text", word_runs.word_runs(F.col("text")).alias("found")).select("text", "found.*").collect()
    assert len(found) == docs.count() and sum(len(r["runs"]) for r in found) > 300
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert docs.limit(0).select(word_runs.word_runs(F.col("text"))).collect() == []


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and (long[i + 1 :] == short[i:] or long[i + 1 :] == short[i + 1 :] and len(a) == len(b))


@pytest.mark.parametrize("at_once", [spelling.WORDS_AT_ONCE, 8])
def test_spelling_variants(spark, odd_docs, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)  # groups of more words are cut into parts
    rng = random.Random(22)
    words = {"".join(rng.choices("aÀé", k=7)) for _ in range(150)} | {"prefixes" + "".join(rng.choices("ab", k=4)) for _ in range(20)}
    rows = [(i, " ".join([w, w.upper()] * int(10 ** rng.uniform(0, 2.5)))) for i, w in enumerate(sorted(words))]
    rows += [(500, "chainaaa " * 2 + "chainaab " * 30 + "chainabb " * 400)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = (run.translate(upper) for _, text in docs.collect() for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if counts[x] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    found = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(root(w) != x for w, x in form.items())  # some forms lead on
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 50)
    monkeypatch.setattr(neighbours, "TASK_SIZE", 40)
    rng = random.Random(23)
    centres = [[rng.gauss(0, 3) for _ in range(12)] for _ in range(10)]
    rows = [(i, [x + rng.gauss(0, 1) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 960)]  # equal vectors
    odd = [(1000, None), (1010, []), (1020, [0.0] * 12), (1030, [math.nan] * 12), (1040, [None] * 12), (1050, [math.inf] * 12), (1060, [1.0]), (None, rows[1][1])]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd, rows[5]]], "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(table.repartition(5), F.col("vec_id") % 10 == 0, k=7).collect()
    distance = lambda a, b: math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))
    vectors, hits = dict(rows), 0
    by_query = {}
    for row in got:
        by_query.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert by_query.keys() == {i for i in vectors if i % 10 == 0}
    for query, found in by_query.items():
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, 8))
        assert all(score == pytest.approx(distance(vectors[query], vectors[i]), abs=1e-12) for _, i, score in found)
        assert sorted((score, i) for _, i, score in found) == [(score, i) for _, i, score in found]
        best = sorted((distance(vectors[query], v), i) for i, v in rows if i != query)[:7]
        hits += len({i for _, i in best} & {i for _, i, _ in found})
        if query == 900:
            assert [i for _, i, _ in found] == [0, *range(901, 907)]
    assert hits >= 0.95 * len(got)
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.lit(True), k=7).collect()
    assert len(few) == 6 and neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
