"""Secrets in texts: known patterns, and other strings that look random.

Three patterns find passwords and keys by the way they are written.  Beyond
them, every long run of key characters is a candidate.  Its encoding is taken
to be the smallest usual alphabet that holds all its characters.  A candidate is
reported if

* a chi-squared test shows that its mix of digits, capitals, vowels and other
  letters is not that of the document's ordinary text, which is what lies outside
  all candidates and known patterns.  Where little or nothing is left, the mix of
  common prose stands in, so that a bare list of keys is found too.  Short strings give the
  test little power, so length counts by itself; over the candidates of one
  document the Benjamini-Hochberg rule holds the share of false reports down; and
* it passes for random in its alphabet: chi-squared uniformity, Wald-Wolfowitz
  runs about the middle of the alphabet, and lag-one serial correlation.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Alphabets of usual encodings, from small to large.  Strings of digits alone
#: are numbers, not keys.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
)
#: Accepted share of false reports among the candidates of a document.
FALSE_DISCOVERY = 0.001
#: A candidate whose randomness is rejected at this level is not reported.
RANDOMNESS_LEVEL = 0.001
#: Least share of a character class in ordinary text, so that one digit is no proof.
LEAST_SHARE = 0.05
#: Digits, capitals, vowels, other letters and ``+/_-`` in so many characters of
#: common prose, which are added to those of the document.
PROSE_COUNTS = (2, 6, 74, 116, 2)

_DIGIT, _UPPER, _VOWEL, _LETTER, _OTHER = range(5)
_CLASS = (
    dict.fromkeys(string.digits, _DIGIT)
    | dict.fromkeys(string.ascii_uppercase, _UPPER)
    | dict.fromkeys(string.ascii_lowercase, _LETTER)
    | dict.fromkeys("aeiou", _VOWEL)
)


def _normal_tail(z: float) -> float:
    """P(|Z| >= z) of a standard normal variable."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_tail(x: float, freedom: int) -> float:
    """P(X >= x) of a chi-squared variable, by Wilson and Hilferty's cube root."""
    part = 2 / (9 * freedom)
    z = ((x / freedom) ** (1 / 3) - 1 + part) / math.sqrt(part)
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str, alphabet: str) -> float:
    """p-value for "characters are drawn evenly and independently from the
    alphabet": the least of the three tests, times three."""
    values = [alphabet.index(c) for c in text]
    n, size = len(values), len(alphabet)
    counts = [values.count(v) for v in set(values)]
    uniform = chi_squared_tail(sum(c * c for c in counts) * size / n - n, size - 1)

    high = [2 * v >= size for v in values]
    n_high = sum(high)
    n_low = n - n_high
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    expected = 1 + 2 * n_high * n_low / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    in_runs = _normal_tail((runs - expected) / math.sqrt(variance)) if variance > 0 else 0.0

    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    lagged = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False))
    serial = _normal_tail((lagged / spread + 1 / n) * math.sqrt(n)) if spread else 0.0
    return min(1.0, 3 * min(uniform, in_runs, serial))


def _class_counts(text: str) -> list[int]:
    counts = [0] * 5
    for c in text:
        counts[_CLASS.get(c, _OTHER)] += 1
    return counts


def _random_strings(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of candidates outside ``taken`` that are random, not ordinary text."""
    candidates, runs = [], []
    taken = sorted(taken)
    starts = [start for start, _ in taken]
    reach = [0, *accumulate((end for _, end in taken), max)]  # how far the first spans go
    for match in CANDIDATE.finditer(text):
        runs.append(("", *match.span()))
        if reach[bisect_left(starts, match.end())] <= match.start():
            body = match[0].rstrip("=")
            alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
            if alphabet and not body.isdigit():
                candidates.append((match.span(), body, alphabet))
    if not candidates:
        return []
    known = [("", *span) for span in taken]
    rest = redact_spans(text, sorted(runs + known), mask="")
    ordinary = [
        usual + sum(map(rest.count, chars)) for usual, chars in zip(PROSE_COUNTS, _CLASS_CHARACTERS, strict=True)
    ]
    shares = [max(LEAST_SHARE, count / sum(ordinary)) for count in ordinary]
    judged = []
    for span, body, alphabet in candidates:
        expected = [share / sum(shares) * len(body) for share in shares]
        unlike = sum((o - e) ** 2 / e for o, e in zip(_class_counts(body), expected, strict=True))
        judged.append((chi_squared_tail(unlike, len(shares) - 1), span, body, alphabet))
    judged.sort(key=lambda found: found[0])
    last = max((i for i, x in enumerate(judged, 1) if x[0] <= FALSE_DISCOVERY * i / len(judged)), default=0)
    return [span for _, span, body, a in judged[:last] if randomness(body, a) >= RANDOMNESS_LEVEL]


#: Characters of each class; the last class is what keys hold besides.
_CLASS_CHARACTERS = [[c for c, k in _CLASS.items() if k == kind] for kind in range(4)] + [list("+/_-")]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings, by start, then kind; ends exclusive."""
    found = []
    if ":" in text or "=" in text:
        matches = (m for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED)
        found += [("assign", *m.span()) for m in matches]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("random", *span) for span in _random_strings(text, [(s, e) for _, s, e in found])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact_spans(text: str, spans: Iterable[tuple[str, int, int]], mask: str = "[SECRET]") -> str:
    """``text`` with every stretch that spans cover replaced by ``mask``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) in code points; empty for null texts."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        keys = ("kind", "start", "end")
        rows = ([dict(zip(keys, s, strict=True)) for s in find_secrets(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(kind))

    return spans(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with secrets masked in the text and the text's length, if there
    is a column for it, brought up to date.  Null texts stay null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        plain = (t.as_py() for t in texts)
        return pa.array((t and redact_spans(t, find_secrets(t)) for t in plain), pa.string())

    clean = docs.withColumn(text_col, masked(F.col(text_col)))
    if length_col in docs.columns:
        length = F.char_length(text_col).cast(docs.schema[length_col].dataType)
        clean = clean.withColumn(length_col, length)
    return clean.select(docs.columns)
