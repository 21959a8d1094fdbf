"""Near-duplicate groups by SimHash fingerprints and anchor points.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it set.  Two fingerprints link when they differ in at most
``max_distance`` bits.

Links are found without comparing all pairs.  The 64 bits are cut into blocks,
each covered by a perfect code: the binary Golay code (23 bits, radius 3) twice
and the Hamming code (15 bits, radius 1) once; three bits stay uncovered.  In
each block every bit pattern has exactly one code word within the radius, so a
fingerprint has one *home* anchor, the triple of its nearest code words.  A
fingerprint within ``max_distance`` of another lies, over all blocks together,
at most that much beyond the radius from the other's home.  Every fingerprint
is therefore also copied to all anchors within radius plus threshold, and each
anchor compares the fingerprints at home there with the copies it got.
There are 2**35 anchors, so the number compared at one anchor stays small for
billions of distinct fingerprints; exact copies share one fingerprint and are
compared once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import stored
from roadwatch.llm.components import connected_components

HASH_SEED = 42
#: Shingles hashed at a time, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16

#: (first bit, length, generator polynomial, covering radius) of each block.
BLOCKS = (
    (0, 23, 0b110001110101, 3),
    (23, 23, 0b110001110101, 3),
    (46, 15, 0b10011, 1),
)


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, lower-cased in A-Z only.

    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a long holding the 64 bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text.cast("binary"))


def _remainders(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Each word, as a binary polynomial, modulo the code's generator."""
    degree, left = generator.bit_length() - 1, words.copy()
    for bit in range(length - 1, degree - 1, -1):
        left ^= np.where(left >> bit & 1, generator << (bit - degree), 0)
    return left


@lru_cache(maxsize=8)
def _patterns(length: int, generator: int, radius: int, excess: int) -> tuple[np.ndarray, ...]:
    """Bit patterns that lead to a code word, at ``excess`` beyond the radius
    (0: up to the radius), sorted by remainder; start and number of each."""
    weights = range(radius + 1) if excess == 0 else (radius + excess,)
    chosen = [bits for w in weights for bits in combinations(range(length), w)]
    found = np.fromiter((sum(map((1).__lshift__, bits)) for bits in chosen), np.int64, len(chosen))
    keys = _remainders(found, length, generator)
    counts = np.bincount(keys, minlength=1 << (generator.bit_length() - 1))
    return found[np.argsort(keys, kind="stable")], np.cumsum(counts) - counts, counts


def _anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, anchor) for all anchors within the radius plus
    ``beyond``; of each position, that of its home comes first."""
    reached = [(0, np.arange(len(prints)), np.zeros(len(prints), np.int64))]
    for first, length, generator, radius in BLOCKS:
        words = prints >> first & ((1 << length) - 1)
        keys = _remainders(words, length, generator)
        grown = []
        for spent, owner, partial in reached:
            for excess in range(beyond + 1 - spent):
                patterns, starts, counts = _patterns(length, generator, radius, excess)
                many = counts[keys[owner]]
                from_ = np.repeat(np.arange(len(owner)), many)
                nth = np.arange(len(from_)) - np.repeat(np.cumsum(many) - many, many)
                owners = owner[from_]
                word = patterns[starts[keys[owners]] + nth] ^ words[owners]
                grown.append((spent + excess, owners, partial[from_] | word << first))
        reached = sorted(grown, key=lambda part: part[0])
    owner = np.concatenate([part[1] for part in reached])
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate([part[2] for part in reached])[order]


def _anchor_column(beyond: int) -> Callable[[str], Column]:
    @F.arrow_udf("array<long>")
    def anchors(prints: pa.Array) -> pa.Array:
        owner, found = _anchors(prints.to_numpy(zero_copy_only=False), beyond)
        ends = np.searchsorted(owner, np.arange(len(prints) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found))

    return anchors


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at most ``max_distance``
    bits apart, each once.  ``prints`` has one row per fingerprint."""
    covered = stored(
        prints.select("fingerprint", _anchor_column(max_distance)("fingerprint").alias("anchors")),
        "simhash-anchors",
    )
    homes = covered.select(F.col("fingerprint").alias("a"), F.col("anchors")[0].alias("anchor"))
    copies = covered.select(F.col("fingerprint").alias("b"), F.explode("anchors").alias("anchor"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    close = (F.col("a") < F.col("b")) & (apart <= max_distance)
    return homes.join(copies, "anchor").filter(close).select("a", "b")


def _groups(marked: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Groups of near copies among rows (id, key, fingerprint).

    The first table has the ``root`` of each fingerprint's group, the second the
    ``first`` row of each root: that with the smallest id, then key; null ids last.
    """
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(first).alias("first")), "simhash-distinct")
    links = fingerprint_links(distinct.select("fingerprint"), max_distance)
    groups = connected_components(links)
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = stored(
        grouped.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")),
        "simhash-groups",
    )
    firsts = stored(grouped.groupBy("root").agg(F.min("first").alias("first")), "simhash-components")
    return grouped.select("fingerprint", "root"), firsts


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Null and empty texts, like all without words, have fingerprint
    zero and so form one group.  Null ids never name a group unless all of its
    ids are null.  Rows that repeat an id each get their row; other columns
    of ``docs`` are not read.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(
        own.select("id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "simhash-fingerprints",
    )
    grouped, firsts = _groups(marked.withColumn("key", F.lit(0)), max_distance)
    named = grouped.join(firsts, "root").select("fingerprint", F.col("first.id").alias("component_id"))
    named = stored(named, "simhash-names")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one row with the
    smallest id stays, with all its columns.

    Every row counts by itself, also if it repeats an id or has none; a row without
    an id stays only if its whole group has none.
    """
    # the rows are written with their keys, since reading ``docs`` again may number them anew
    rows = stored(
        docs.select(
            F.struct(*(F.col(c) for c in docs.columns)).alias("row"), F.monotonically_increasing_id().alias("key")
        ),
        "simhash-rows",
    )
    row = F.col("row")
    marked = stored(
        rows.select(row[id_col].alias("id"), "key", fingerprint(row[text_col], shingle_words).alias("fingerprint")),
        "simhash-fingerprints",
    )
    _, firsts = _groups(marked, max_distance)
    copies = stored(marked.join(firsts.select("first.key"), "key", "left_anti").select("key"), "simhash-copies")
    return rows.join(copies, "key", "left_anti").select("row.*")
