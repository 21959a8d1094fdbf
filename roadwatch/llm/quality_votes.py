"""Quality of texts by the votes of their nearest labelled neighbours.

Texts become vectors of hashed byte trigrams, and of words said twice running,
weighted by rarity.  A truncated
singular value decomposition of labelled texts gives a space of few dimensions in
which texts of one make lie close together.  The labelled vectors are sent to every
executor, which multiplies them with blocks of documents; the nearest neighbours
of each document vote with their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import id_remainder

#: Labelled documents learnt from, at most.  Bounds what the driver works on and
#: what is sent to every executor (4000 x 64 floats: 1 MB).
MAX_LABELLED = 4_000
TRIGRAMS = 2_048
FEATURES = TRIGRAMS + 1
DIMENSIONS = 64
NEIGHBOURS = 15
#: Texts whose feature vectors are held at a time.
BLOCK = 512
#: Bytes hashed at a time, which bounds memory for very long texts.
BYTES_AT_ONCE = 1 << 22
#: A document whose score is at least this is predicted to be good.
GOOD_SCORE = 0.3


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the share of each hashed byte trigram in a text and, last, of
    words equal to the one before; zeros for a text of under three bytes."""
    counts = np.zeros(TRIGRAMS)
    text = text or b""
    for start in range(0, len(text) - 2, BYTES_AT_ONCE):
        codes = np.frombuffer(text[start : start + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(32 - TRIGRAMS.bit_length() + 1), minlength=TRIGRAMS)
    words = text.split()
    again = sum(map(eq, words, islice(words, 1, None))) / max(1, len(words))
    return np.sqrt([*(counts / max(1.0, counts.sum())), again], dtype=np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVotes:
    weights: np.ndarray  # of the features, by rarity
    axes: np.ndarray  # FEATURES x DIMENSIONS
    vectors: np.ndarray  # labelled documents, unit length
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> NeighbourVotes:
        weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 1
        weighted = _unit(rows * weights)
        values, axes = np.linalg.eigh(weighted.T @ weighted)
        axes = axes[:, np.argsort(values)[::-1][:DIMENSIONS]].astype(np.float32)
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float32))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Weighted share of good neighbours; the share of good labels where no
        neighbour is similar."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        prior = float(self.labels.mean())
        similar = _unit(_unit(rows * self.weights) @ self.axes) @ self.vectors.T
        near = np.argpartition(-similar, min(NEIGHBOURS, similar.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(similar, near, axis=1), 0) ** 4
        return ((votes * self.labels[near]).sum(axis=1) + 1e-3 * prior) / (votes.sum(axis=1) + 1e-3)


def fit_votes(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> NeighbourVotes:
    """Learn from at most ``MAX_LABELLED`` labelled documents, those whose ids
    have the smallest hashes."""

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array((features(t.as_py()).tobytes() for t in texts), pa.binary())

    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    ids = docs.select(F.col(id_col).alias("id")).join(known, "id")
    drawn = ids.orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(drawn), "id").select("label", vectors(F.col("text")).alias("vector"))
    found = rows.toPandas()
    matrix = np.frombuffer(b"".join(found["vector"]), np.float32).reshape(-1, FEATURES)
    return NeighbourVotes.fit(matrix, found["label"].to_numpy(np.float32))


def vote_scores(text: Column, votes: NeighbourVotes, spark) -> Column:
    """Score of each text from 0 to 1; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(votes)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for start in range(0, len(texts), BLOCK):
            rows = np.array([features(t.as_py()) for t in texts[start : start + BLOCK]])
            found.append(shared.value.score(rows))
        return pa.array(np.clip(np.concatenate(found).astype(np.float64), 0, 1))

    return scores(text.cast("binary"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    folds: int = 5,
    held_out: int = 0,
) -> DataFrame:
    """(id, held_out, score, predicted), one row per row of ``docs``.

    Labels of documents whose id's CRC-32 modulo ``folds`` is ``held_out`` are not
    learnt from.  Without any labels every score is one half.
    """
    aside = id_remainder(id_col, folds) == held_out
    votes = fit_votes(docs.filter(~aside), labels, id_col, text_col, label_col)
    scored = docs.select(
        F.col(id_col).alias("id"), aside.alias("aside"),
        vote_scores(F.col(text_col), votes, docs.sparkSession).alias("score"),
    )
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select(F.col("id").alias(id_col), F.col("aside").alias("held_out"), "score", good.alias("predicted"))
