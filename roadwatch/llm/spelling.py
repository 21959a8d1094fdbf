"""Groups words of a corpus that differ by one letter under their commonest spelling.

Words that are one edit apart share their beginning, their end or some of both, so each
word is dealt to four groups by such parts, and every near pair meets in one of them.
A group is a sorted list.  Every word runs down the list after itself, row by row of
the edit matrix between the two words; of a row only the three cells around the
diagonal can hold a distance of one.  The next word of the list keeps the rows of the
letters it shares with the one before.  Where a row holds no cell below two, all words
that share the letters so far are passed over.  The words of many groups run at once,
as numpy arrays.

Groups of very many words are cut into parts, and every two parts are compared in a task
of their own.  The largest number of hops from a word to its root grows with the
logarithm of the counts, as each hop goes to a word many times as frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import stored

#: A word is a run of these letters; shorter words are left out.  The parts by which
#: words are grouped need this length.
LETTERS, MIN_LETTERS = r"A-Za-zÀ-ÿ", 7
#: How much more frequent a word's usual form is.
TIMES_AS_FREQUENT = 10
#: Words compared in one task, about.
WORDS_AT_ONCE = 20_000
FAR = 9


def count_words(docs: DataFrame, text_col: str = "text", min_count: int = 2) -> DataFrame:
    """Words of all texts, A to Z in lower case, that occur ``min_count`` times or more:
    ``word`` and its number ``n``.  Null texts have none."""
    found = F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0)))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        docs.select(found.alias("word")).groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    )


def _groups(word: Column) -> Column:
    """The four groups of a word.

    The first difference between two words, counted in letters from their start, decides
    where they meet: ``earlier`` is what words share that have met in a group before.
    """
    start, end = lambda n: F.left(word, F.lit(n)), lambda n: F.right(word, F.lit(n))
    group = lambda kind, key, spelled, earlier: F.struct(
        F.concat(F.lit(kind), *key).alias("key"), spelled.alias("spelled"), earlier.alias("earlier")
    )
    return F.array(
        group("from 5: ", [start(5)], word, F.lit("")),
        group("from 3: ", [start(3), end(2)], word, start(5)),
        group("from 1: ", [start(1), end(4)], F.reverse(word), start(3)),
        group("from 0: ", [end(6)], F.reverse(word), start(1)),
    )


def _dealt(counts: DataFrame) -> DataFrame:
    """Every word in each of its groups, the groups dealt to tasks by ``task``.

    A group beyond the size of a task is cut into parts; each pair of parts is a ``block``.
    Two words of one part meet in all its blocks, and count in the one where they are at
    ``home``.
    """
    tasks = 1 + 4 * counts.count() // WORDS_AT_ONCE
    grouped = counts.select("word", "n", F.explode(_groups(F.col("word"))).alias("g")).select("word", "n", "g.*")
    parts = F.ceil(F.col("size") * 2 / WORDS_AT_ONCE).cast("int").alias("parts")
    large = grouped.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > WORDS_AT_ONCE).select("key", parts)
    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    others = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    )
    home = F.col("parts").isNull() | (F.col("other") == (F.col("part") + 1) % F.col("parts"))
    block = F.struct("key", F.least("part", "other"), F.greatest("part", "other"))
    return (
        grouped.join(large, "key", "left")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select(
            F.pmod(F.xxhash64(block), F.lit(tasks)).alias("task"), F.xxhash64(block).alias("block"),
            "word", "n", "spelled", "earlier", "part", F.coalesce(home, F.lit(True)).alias("home"),
        )
    )


class SortedWords:
    """Words in sorted groups, with what adjacent words share."""

    def __init__(self, words: pa.Array, group: np.ndarray):
        self.size = np.asarray(pc.utf8_length(words)).astype(np.int64)
        self.at = np.cumsum(self.size + 2) - self.size - 1  # each word between two blanks
        self.letters = np.frombuffer(("\0" + "\0\0".join(words.to_pylist()) + "\0\0\0").encode("utf-32-le"), np.uint32)
        self.group_end = np.searchsorted(group, group, side="right")
        self.shared = np.zeros(len(group) + 1, np.int64)
        self.past = np.repeat(np.arange(1, len(group) + 1), self.size + 2)
        same = np.flatnonzero(group[1:] == group[:-1])
        depth = 0
        while len(same):
            longer = np.minimum(self.size[same], self.size[same + 1]) > depth
            same = same[longer]
            same = same[self.letters[self.at[same] + depth] == self.letters[self.at[same + 1] + depth]]
            depth += 1
            self.shared[same + 1] = depth
            # first word after each that doesn't share its first letters up to here
            last = np.flatnonzero(np.diff(same, append=-1) != 1)
            self.past[self.at[same] + depth - 1] = np.repeat(same[last] + 2, np.diff(last, prepend=-1))

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of words in a group that are one edit apart, each once."""
        n = len(self.size)
        # three cells of each row: distances to one letter less, as many, one more
        rows = np.tile(np.array([1, 0, 1], np.int8), (int(self.at[-1] + self.size[-1] + 3) if n else 0, 1))
        rows[self.at, 0] = FAR
        found: list[tuple[np.ndarray, np.ndarray]] = []
        word = np.arange(n)
        other = word + 1
        depth = self.shared[1:].copy()
        while True:
            running = other < self.group_end[word]
            if not running.all():
                word, other, depth = word[running], other[running], depth[running]
            if not len(word):
                break
            own, theirs = self.at[word] + depth, self.at[other] + depth
            letter = self.letters[theirs]
            less, even, more = rows[own].T
            new_less = np.minimum(even + 1, less + (self.letters[own - 1] != letter))
            new_even = np.minimum(np.minimum(more, new_less) + 1, even + (self.letters[own] != letter))
            new_more = np.minimum(new_even + 1, more + (self.letters[own + 1] != letter))
            row = np.stack([new_less, new_even, new_more], axis=1).astype(np.int8)
            depth += 1
            alive = row.min(axis=1) <= 1
            rows[own[alive] + 1] = row[alive]
            ended = depth == self.size[other]
            cell = self.size[word] - depth + 1
            close = np.flatnonzero(alive & ended & (cell >= 0) & (cell <= 2))
            close = close[row[close, cell[close]] == 1]
            found.append((word[close], other[close]))
            moved = ended | ~alive
            other = np.where(alive, other + ended, self.past[theirs])
            depth = np.where(moved, self.shared[other], depth)
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (word, word)


def _near_words(table: pa.Table) -> pa.Table:
    """Of each word its number of near words and the commonest of them."""
    table = table.sort_by([("block", "ascending"), ("spelled", "ascending")]).combine_chunks()
    column = lambda name: table[name].combine_chunks() if table.num_rows else pa.array([], table.schema.field(name).type)
    words = SortedWords(column("spelled"), np.asarray(column("block")))
    a, b = words.near_pairs()
    earlier = np.asarray(column("earlier").dictionary_encode().indices)
    nothing = np.asarray(pc.equal(column("earlier"), ""))
    part, home = np.asarray(column("part")), np.asarray(column("home"))
    counted = (nothing[a] | (earlier[a] != earlier[b])) & (home[a] | (part[a] != part[b]))
    a, b = np.concatenate([a[counted], b[counted]]), np.concatenate([b[counted], a[counted]])
    place = np.empty(table.num_rows, np.int64)
    place[np.asarray(pc.sort_indices(column("word")))] = np.arange(table.num_rows)
    order = np.lexsort((place[b], -np.asarray(column("n"))[b], a))
    word, first, times = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.table({
        "word": column("word").take(pa.array(word)), "n_near": times,
        "form": column("word").take(pa.array(best)), "form_n": column("n").take(pa.array(best)),
    })


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that follow from it as ``root``.

    Each round doubles the number of forms followed.
    """
    hops = forms.select("word", F.col("form").alias("root"))
    while True:
        hops = stored(hops, "spelling-roots")
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = hops.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return hops
        hops = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = 2) -> DataFrame:
    """All words of ``docs`` with their usual spelling.

    ``word``; ``n``, how often it occurs; ``n_near``, the number of words one inserted,
    deleted or replaced letter away; ``form``, the commonest of them (of equals the first
    in code-point order) if it is ten times as frequent, and its number ``form_n``;
    ``root``, where following the forms ends, the word itself if it has none.  Null and
    empty texts have no words; repeated rows count each time.
    """
    counts = stored(count_words(docs, text_col, min_count), "spelling-words")
    found = _dealt(counts).groupBy("task").applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    usual = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    joined = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    joined = stored(joined, "spelling-forms")
    roots = _roots(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
