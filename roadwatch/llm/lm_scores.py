"""Stupid-backoff language-model scores, counted over the corpus itself.

A word that follows the words before it also in other texts scores the share of their
places there that it follows in.  If it follows them in no other text, it scores what it
does behind one word less, times a penalty; behind none, that is its share of all words of
the other texts, where a word seen in no other text counts as seen once.  A text's own
n-grams don't count for itself, or no text would ever back off.  Every text begins with a
start mark, which its first word follows.

Almost every n-gram of a corpus is rare, so a row for each would cost many times
the text.  The documents are therefore packed in blocks.  Each block's distinct
n-grams go, with their numbers, to the part of the count table that their hash
names; that part adds them up, joins the sums to the n-grams asked for and returns
them to the block, which sums the logarithms per document.

An n-gram's key is the number of its part and 48 more bits of its hash.  As parts
grow in number with the corpus, about one n-gram in a hundred million shares its key,
whatever the size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import stored

#: Words in the longest n-grams.  Each further word adds about half as much again to what
#: is exchanged and stored.
ORDER = 2
PENALTY = 0.4
#: Words in a block of documents; a longer text has a block of its own.
BLOCK_WORDS = 1 << 19
#: N-grams that a part of the count table takes on average, at most, and the least
#: number of parts.
PART_NGRAMS = 1 << 22
LEAST_PARTS = 256
KEY_BYTES = 6
#: Number of the start mark in every block's vocabulary.
START = 0


def _to_bytes(values: np.ndarray, width: int) -> bytes:
    """Whole numbers as ``width`` bytes each, compressed: all lowest bytes, then all
    second ones and so on, since high bytes are much alike."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _from_bytes(data: pa.Scalar, width: int) -> np.ndarray:
    plain = zstandard.ZstdDecompressor().decompress(data.as_py())
    planes = np.frombuffer(plain, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.reshape(-1).view("<i8")


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _pack(block_words: int):
    """Blocks (ids, vocabulary, words, n_words) of documents (id, text).

    ``vocabulary`` has the hashes of the distinct words, and ``words`` the place in it
    of every word, each text behind a start mark.
    """

    def block(ids: pa.Array, numbers: _Numbers, parts: list) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        return pa.record_batch({
            "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "vocabulary": pa.array([hashes.view(np.int64)]),
            "words": [_to_bytes(np.concatenate(parts), 4)],
            "n_words": pa.array([sum(map(len, parts)) - len(ids)], pa.int64()),
        })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            first, numbers, parts, size = 0, _Numbers({b"": START}), [], 0
            for at, text in enumerate(texts, 1):
                words = (text.as_py() or b"").split()
                parts += [[START], np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))]
                size += len(words)
                if size >= block_words or at == len(texts):
                    yield block(ids[first:at], numbers, parts)
                    first, numbers, parts, size = at, _Numbers({b"": START}), [], 0

    return pack


def _ngram_hashes(vocabulary: np.ndarray, words: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order`` the places where n-grams end, and their hashes.

    Single words include the start marks; longer n-grams may begin with one.
    """
    single = vocabulary.view(np.uint64)[words]
    place = np.arange(len(words))
    offset = place - np.maximum.accumulate(np.where(words == START, place, 0))
    found, hashes = [(place, single)], single
    for n in range(2, order + 1):
        longer = np.zeros_like(single)
        longer[1:] = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
        hashes = (longer ^ longer >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
        ends = np.flatnonzero(offset >= n - 1)
        found.append((ends, hashes[ends]))
    return found


def _block_ngrams(parts: int, order: int):
    """Rows (block, part, keys, times): a block's distinct n-grams in order of their
    hashes, cut where the leading bits name another part.  A key is given as the
    difference from the one before."""
    part_bits = parts.bit_length() - 1
    borders = np.arange(1, parts, dtype=np.uint64) << np.uint64(64 - part_bits)

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, vocabulary, words in zip(*batch.columns, strict=True):
                found = _ngram_hashes(vocabulary.values.to_numpy(), _from_bytes(words, 4), order)
                hashes, times = np.unique(np.concatenate([h for _, h in found]), return_counts=True)
                cuts = np.searchsorted(hashes, borders)
                keys = hashes << np.uint64(part_bits) >> np.uint64(64 - 8 * KEY_BYTES)
                yield pa.record_batch({
                    "block": pa.array(np.full(parts, block.as_py())),
                    "part": pa.array(np.arange(parts, dtype=np.int32)),
                    "keys": [_to_bytes(np.diff(k, prepend=k[:1] * 0), KEY_BYTES) for k in np.split(keys, cuts)],
                    "times": [_to_bytes(t, 4) for t in np.split(times, cuts)],
                })

    return ngrams


def _count_part(asked: pa.Table) -> pa.Table:
    """(block, part, counts): how often the corpus has each n-gram of each block."""
    keys = [np.cumsum(_from_bytes(k, KEY_BYTES)) for k in asked["keys"]]
    times = np.concatenate([_from_bytes(t, 4) for t in asked["times"]])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(which, times)[which]
    answers = np.split(counts, np.cumsum([len(k) for k in keys])[:-1])
    answers = pa.array([_to_bytes(a, 8) for a in answers], pa.binary())
    return pa.table({"block": asked["block"], "part": asked["part"], "counts": answers})


def _score_block(total: int, order: int):
    def scores(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, vocabulary = (block[c].combine_chunks().flatten() for c in ("ids", "vocabulary"))
        words = _from_bytes(block["words"][0], 4)
        found = _ngram_hashes(vocabulary.to_numpy(), words, order)
        text = np.cumsum(words == START) - 1
        n_words = np.bincount(text, minlength=len(ids)) - 1
        hashes, which = np.unique(np.concatenate([h for _, h in found]), return_inverse=True)
        counts = np.concatenate([_from_bytes(c, 8) for c in answers.sort_by("part")["counts"]])
        # without those in the text itself
        of_text = np.concatenate([text[ends] for ends, _ in found]) * len(hashes) + which
        _, own, times = np.unique(of_text, return_inverse=True, return_counts=True)
        elsewhere = np.split(counts[which] - times[own], np.cumsum([len(ends) for ends, _ in found])[:-1])
        before = elsewhere[0]
        share = np.maximum(before, 1) / np.maximum(total - n_words[text], 1)
        for (ends, _), together in zip(found[1:], elsewhere[1:]):
            follows = together > 0
            share[ends] *= PENALTY
            share[ends[follows]] = together[follows] / before[ends[follows] - 1]
            before = np.zeros(len(words), np.int64)
            before[ends] = together
        logs = np.bincount(text, np.where(words == START, 0.0, np.log10(share)), minlength=len(ids))
        mean = pa.array(logs / np.maximum(1, n_words), mask=n_words == 0)
        return pa.table({"id": ids, "n_words": pa.array(n_words, pa.int64()), "score": mean})

    return scores


def score_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """(id, n_words, score), one row per row of ``docs``: the mean base-10 logarithm
    of the backoff scores of its words, in lower case.

    Texts that are null or hold no word have no words and a null score.  Every row
    counts as a text of the corpus, also if it repeats another.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).cast("binary").alias("text"))
    packed = texts.mapInArrow(_pack(block_words), f"ids array<{id_type}>, vocabulary array<long>, words binary, n_words long")
    blocks = stored(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "lm-blocks")

    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = max(LEAST_PARTS, 1 << (order * total // PART_NGRAMS).bit_length())
    asked = blocks.select("block", "vocabulary", "words").mapInArrow(
        _block_ngrams(parts, order), "block long, part int, keys binary, times binary"
    )
    counted = asked.groupBy("part").applyInArrow(_count_part, "block long, part int, counts binary")
    scored = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _score_block(total, order), f"id {id_type}, n_words long, score double"
    )
    return scored.withColumnRenamed("id", id_col)
