"""Languages of texts by n-gram filters that answer for all languages at once.

Each slot of one Bloom filter holds a bit mask with a bit per language.  A letter
n-gram's slots, combined with *and*, give the languages that use it.  For a text,
the n-grams found are counted per language, each count is corrected for the hits
that a filter as full as that language's gives by chance, and the largest wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import id_remainder, stored

NGRAM = 4
#: Documents per language that the filters are learnt from, on average at most.
DOCS_PER_LANGUAGE = 500
#: An n-gram belongs to a language if this share of its documents uses it.
MIN_DOC_SHARE = 0.01
#: Slots of the filter (a power of two) and slots per n-gram.
SLOTS = 1 << 20
HASHES = 3
UNDETERMINED = "und"
#: Characters looked up at a time, which bounds memory for very long texts.
CHARS_AT_ONCE = 1 << 20

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: The eight bits of every byte, lowest first.
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
#: Characters of words that are neither letters nor decimal digits: fractions,
#: superscripts, Roman numerals and other numbers.  Those beyond U+FFFF are told apart
#: one by one, as they would make this pattern very slow.
_NUMBERS = "".join(c for c in map(chr, range(1 << 16)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_number = re.compile(f"[{_NUMBERS}]")
_beyond = re.compile("[\U00010000-\U0010FFFF]")
_not_letters = re.compile(r"[\W\d_]+")


def framed_letters(text: str) -> str:
    """The lower-case letters of ``text``; words are kept apart, and framed, by one space."""
    if not text.isascii():
        text = _beyond.sub(lambda m: m[0] if m[0].isalpha() else " ", _number.sub(" ", text))
    return f" {_not_letters.sub(' ', text.lower()).strip()} "


def ngram_keys(letters: str) -> np.ndarray:
    """A 64-bit key for every n-gram of framed letters."""
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    keys = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint64)
    for i in range(NGRAM):
        keys = keys * np.uint64(0x100000001B3) + codes[i : i + len(keys)]
    return keys


def _slots(keys: np.ndarray, nth: int) -> np.ndarray:
    return (keys * np.uint64(_MULTIPLIERS[nth])) >> np.uint64(64 - SLOTS.bit_length() + 1)


@dataclass
class LanguageFilters:
    """``masks``: for every eight languages a byte per slot, a bit per language."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, keys_of: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(keys_of)
        masks = np.zeros((-(-len(languages) // 8), SLOTS), np.uint8)
        full = np.zeros(len(languages))
        for i, language in enumerate(languages):
            for nth in range(HASHES):
                masks[i // 8, _slots(keys_of[language], nth)] |= 1 << i % 8
            full[i] = np.count_nonzero(masks[i // 8] >> i % 8 & 1) / SLOTS
        return cls(languages, masks, full**HASHES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and its share of all languages' corrected counts."""
        letters = framed_letters(text or "")
        if not self.languages or letters.isspace():
            return UNDETERMINED, 0.0
        counts, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(letters), CHARS_AT_ONCE):
            keys = ngram_keys(letters[start : start + CHARS_AT_ONCE + NGRAM - 1])
            slots = [_slots(keys, nth) for nth in range(HASHES)]
            for lane, mask in enumerate(self.masks):
                found = mask[slots[0]]
                for more in slots[1:]:
                    found &= mask[more]
                # how often each bit is set, from how often each byte occurs
                bits = np.bincount(found, minlength=256) @ _BITS
                counts[8 * lane : 8 * lane + 8] += bits[: len(counts) - 8 * lane]
            total += len(keys)
        real = np.maximum(0, (counts - total * self.false_rates) / (1 - self.false_rates))
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / real.sum()) if real.any() else 0.0


def learn_filters(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageFilters:
    """Filters of all languages named in ``docs``.

    Of a language with many documents a part is used, chosen by a hash of the id,
    whose expected size is ``DOCS_PER_LANGUAGE``.  Only n-grams in at least
    ``MIN_DOC_SHARE`` of them reach the driver.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = dict(known.groupBy(F.col(lang_col).cast("string")).count().toLocalIterator())
    parts = F.lit(0.0)
    for language, size in sizes.items():
        part = min(1.0, DOCS_PER_LANGUAGE / size)
        parts = F.when(F.col(lang_col).cast("string") == language, part).otherwise(parts)
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        found = [np.unique(ngram_keys(framed_letters(t.as_py() or ""))).view(np.int64) for t in texts]
        return pa.array(found, pa.list_(pa.int64()))

    sample = stored(
        known.filter(drawn < parts).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")),
        "language-sample",
    )
    used = dict(sample.groupBy("lang").count().toLocalIterator())
    counted = sample.select("lang", F.explode(keys(F.col("text"))).alias("key")).groupBy("lang", "key").count()
    least = F.lit(0.0)
    for language, size in used.items():
        least = F.when(F.col("lang") == language, float(np.ceil(size * MIN_DOC_SHARE))).otherwise(least)
    common = counted.filter(F.col("count") >= least).select("lang", "key").toPandas()
    grouped = {str(lang): rows["key"].to_numpy(np.int64).view(np.uint64) for lang, rows in common.groupby("lang")}
    return LanguageFilters.build(grouped)


def predicted_language(text: Column, filters: LanguageFilters, spark) -> Column:
    """Struct (lang, score) of each text; ('und', 0) without letters."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        langs, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return predict(text)


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    folds: int = 4,
    held_out: int = 2,
) -> DataFrame:
    """(id, held_out, lang_pred, score), one row per row of ``docs``.

    Learns from the documents with a language whose id's CRC-32 modulo ``folds``
    is not ``held_out``.  With none of those every prediction is 'und'; so is that
    of null texts and of texts without letters.
    """
    aside = id_remainder(id_col, folds) == held_out
    filters = learn_filters(docs.filter(~aside), id_col, text_col, lang_col)
    predicted = docs.select(
        F.col(id_col).alias("id"),
        aside.alias("aside"),
        predicted_language(F.col(text_col), filters, docs.sparkSession).alias("found"),
    )
    return predicted.select(
        F.col("id").alias(id_col), F.col("aside").alias("held_out"),
        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
    )
