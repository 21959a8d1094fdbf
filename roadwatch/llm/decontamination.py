"""Benchmark items that occur in training documents.

The test items form a small inverted index with BM25 weights.  Every document
is cut into overlapping passages, and each passage is a query: block-max WAND
returns all items whose score reaches a share of the item's score with itself.
An item found so counts as leaked if the passage also repeats its wording: most
of its word shingles, with question and answer both there.

A score is a sum over the item's words.  Take any words of an item that make up more
of its own score than a passage may lack: a passage reaches the threshold only if it
has one of them.  The words of each item are dealt into several such groups, the first
of those rarest in a sample of the documents, and only passages with a word of every
group of some item are scored.  The sample decides how much is scored, never what is
found.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import stored

#: Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.8
#: Words in a shingle, and the share of an item's shingles a passage must hold.
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Share of the shingles of question and answer, each, that must be there.
MIN_PART_OVERLAP = 0.5
#: Test items in one index.  More items make more indexes, each searched with
#: all documents; this bounds what is sent to every executor.
ITEMS_AT_ONCE = 20_000
#: Documents whose words tell common from rare when words are dealt into groups.
SAMPLED = 1_000
#: Postings that share one maximum in the index.
BLOCK = 32
K1, B = 1.2, 0.75

_words = re.compile(r"\w+").findall


def _shingles(words: list[str]) -> list[tuple[str, ...]]:
    size = min(SHINGLE_WORDS, len(words))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is its last line or, in one line, its last sentence; an
    item that is a single sentence has only a question."""
    body = text.strip()
    for end in ("\n", ". ", "? ", "! "):
        question, found, answer = body.rpartition(end)
        if found and _words(question) and _words(answer):
            return question, answer
    return body, ""


class Statistics(NamedTuple):
    """What BM25 weights depend on: the number of items, their mean and greatest length in
    words, and how many hold each word."""

    n_items: int
    mean: float
    longest: int
    holding: Mapping[str, int]


class ItemIndex:
    """BM25 index of test items with the maximum weight of every posting block.

    ``whole`` describes all items where these are a part of them, so that an item weighs and
    is found the same whatever it is indexed with.
    """

    def __init__(
        self, items: list[tuple[object, str]], common: Mapping[str, int] = MappingProxyType({}), whole: Statistics | None = None
    ):
        self.items = [(key, text.lower()) for key, text in items if text and _words(text)]
        counts = [Counter(_words(text)) for _, text in self.items]
        lengths = [c.total() for c in counts]
        if whole is None:
            holding = Counter(word for c in counts for word in c)
            whole = Statistics(len(counts), sum(lengths) / max(1, len(lengths)), max(lengths, default=1), holding)
        n_items, mean, self.passage, holding = whole
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.groups: list[list[set[str]]] = []
        self.items_of: dict[str, list[int]] = defaultdict(list)  # by the words of first groups
        for item, (count, length) in enumerate(zip(counts, lengths, strict=True)):
            weight = {
                word: math.log(1 + (n_items - holding[word] + 0.5) / (holding[word] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for word, n in count.items()
            }  # as shares of the item's score with itself
            total = sum(weight.values())
            groups, group, covered = [], set(), 0.0
            for word in sorted(weight, key=lambda w: (common.get(w, 0), -len(w), w)):
                postings[word].append((item, weight[word] / total))
                group.add(word)
                covered += weight[word] / total
                if covered > 1 - MIN_SCORE + 1e-6:
                    groups.append(group)
                    group, covered = set(), 0.0
            self.groups.append(groups)
            for word in groups[0]:
                self.items_of[word].append(item)
        self.postings = {
            word: (
                [item for item, _ in found],
                [w for _, w in found],
                [max(w for _, w in found[i : i + BLOCK]) for i in range(0, len(found), BLOCK)],
            )
            for word, found in postings.items()
        }

    def worth_scoring(self, words: set[str]) -> bool:
        """Whether some item has a word of each of its groups among ``words``."""
        items = {item for word in self.items_of.keys() & words for item in self.items_of[word]}
        return any(not any(map(words.isdisjoint, self.groups[item])) for item in items)

    def search(self, words: set[str]) -> Iterator[tuple[int, float]]:
        """All (item, score) with a score of at least MIN_SCORE."""
        least = MIN_SCORE - 1e-9
        # a cursor is [current item, position, items, weights, block maxima, maximum]
        lists = (self.postings[w] for w in words if w in self.postings)
        cursors = [[items[0], 0, items, weights, blocks, max(blocks)] for items, weights, blocks in lists]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += cursor[5]
                if bound >= least:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return
            for cursor in cursors:
                if cursor[0] >= pivot:
                    break
                self._advance(cursor, pivot)
            here = [c for c in cursors if c[0] == pivot]
            if sum(c[4][c[1] // BLOCK] for c in here) >= least:
                score = sum(c[3][c[1]] for c in here)
                if score >= least:
                    yield pivot, score
            for cursor in here:
                self._advance(cursor, pivot + 1)
            cursors = [c for c in cursors if c[0] is not math.inf]

    @staticmethod
    def _advance(cursor: list, item: int) -> None:
        at, items = cursor[1], cursor[2]
        while at < len(items) and items[at] < item:
            at += 1
        cursor[0], cursor[1] = (items[at], at) if at < len(items) else (math.inf, at)

    def overlap(self, item: int, held: set[tuple[str, ...]], words: list[str]) -> float:
        """Share of the item's shingles among ``held``; 0 if question or answer
        is missing."""
        parts = [_words(part) for part in question_and_answer(self.items[item][1])]
        for part in filter(None, parts):
            wanted = _shingles(part)
            there = held if len(part) >= SHINGLE_WORDS else set(zip(*(words[i:] for i in range(len(part)))))
            if sum(s in there for s in wanted) < MIN_PART_OVERLAP * len(wanted):
                return 0.0
        whole = _words(self.items[item][1])
        wanted = _shingles(whole)
        there = held if len(whole) >= SHINGLE_WORDS else set(zip(*(words[i:] for i in range(len(whole)))))
        return sum(s in there for s in wanted) / len(wanted)

    def leaks(self, text: str) -> list[tuple[object, float, float]]:
        """(item key, best score, best overlap) of the items found in a text."""
        words = _words(text.lower())
        if self.items_of.keys().isdisjoint(words):
            return []
        found: dict[int, tuple[float, float]] = {}
        # any stretch as long as the longest item lies within one passage
        for start in range(0, max(1, len(words) - self.passage), self.passage):
            passage = words[start : start + 2 * self.passage]
            distinct = set(passage)
            if not self.worth_scoring(distinct):
                continue
            held: set[tuple[str, ...]] = set()
            for item, score in self.search(distinct):
                held = held or set(_shingles(passage))
                overlap = self.overlap(item, held, passage)
                if overlap >= MIN_OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, overlap))
        return [(self.items[item][0], *values) for item, values in sorted(found.items())]


def _common_words(docs: DataFrame, text_col: str) -> dict[str, int]:
    """In how many of a few documents each word stands that is in several."""
    words = F.array_distinct(F.split(F.lower(text_col), r"(?U)\W+"))
    sample = docs.limit(SAMPLED).select(F.explode(words).alias("word"))
    return dict(sample.groupBy("word").count().filter("count > 1").toLocalIterator())


def _indexes(items: DataFrame, id_col: str, text_col: str, common: Mapping[str, int]) -> Iterator[ItemIndex]:
    """Indexes over all items, each of bounded size and with the weights of all items."""

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([_words((t.as_py() or "").lower()) for t in texts], pa.list_(pa.string()))

    spark = items.sparkSession
    cut = stored(items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), words(text_col).alias("words")), "items")
    size = F.size("words")
    n_items, mean, longest = cut.where(size > 0).agg(F.count("*"), F.avg(size), F.max(size)).first()
    counts = cut.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts, "item-words") if n_items > ITEMS_AT_ONCE else counts
    rows = cut.where(size > 0).select("id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        whole = None
        if n_items > ITEMS_AT_ONCE:
            held = {(word,) for _, text in block for word in _words(text.lower())}
            found = counts.join(spark.createDataFrame(list(held), "word string"), "word").toLocalIterator()
            whole = Statistics(n_items, mean, longest, {row["word"]: row["n"] for row in found})
        yield ItemIndex([tuple(row) for row in block], common, whole)


def _found(text: Column, index: ItemIndex, id_type: str, spark) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(f"array<struct<item_id:{id_type},score:double,overlap:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        keys = ("item_id", "score", "overlap")
        found = [[dict(zip(keys, x, strict=True)) for x in shared.value.leaks(t.as_py() or "")] for t in texts]
        return pa.array(found) if any(found) else pa.array(found, pa.list_(pa.null()))

    return leaks(text)


def _leak_columns(docs: DataFrame, items: DataFrame, text_col: str, item_id: str, item_text: str) -> list[Column]:
    id_type = items.schema[item_id].dataType.simpleString()
    indexes = _indexes(items, item_id, item_text, _common_words(docs, text_col))
    return [_found(F.col(text_col), index, id_type, docs.sparkSession) for index in indexes]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(id, item_id, score, overlap) for every test item found in a document.

    ``score`` is the passage's BM25 score as a share of the item's own,
    ``overlap`` the share of the item's word shingles found.  Null and empty texts
    hold no items, and null and empty items are found nowhere; items of equal
    text are all reported, as are rows that repeat an id.
    """
    none = docs.sparkSession.createDataFrame(
        [], f"id {docs.schema[id_col].dataType.simpleString()}, "
        f"leak struct<item_id:{items.schema[item_id].dataType.simpleString()},score:double,overlap:double>"
    )
    columns = _leak_columns(docs, items, text_col, item_id, item_text)
    found = (docs.select(F.col(id_col).alias("id"), F.explode(c).alias("leak")) for c in columns)
    return reduce(DataFrame.union, found, none).select(F.col("id").alias(id_col), "leak.*")


def drop_leaking_documents(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in whose text no test item was found."""
    for column in _leak_columns(docs, items, text_col, item_id, item_text):
        docs = docs.filter(F.size(column) == 0)
    return docs
