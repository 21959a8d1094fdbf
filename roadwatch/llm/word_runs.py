"""Repeated stretches of words, found in a grammar of the texts.

A run is a stretch of consecutive words that repeats its first ``period`` words at
least four times over and is six words or longer.  Re-Pair rewrites the numbered
words of many texts at once: pairs of neighbours that occur often become new
symbols, round by round, until no pair occurs twice; what is left is then joined in
twos up to one symbol per stretch.  A run lies wholly in some symbol and crosses the
border between its two parts, so looking across that border once finds the run for
every place where the symbol stands.  Of the stretches found at all places, only
those inside no other of the same period are runs.

Each word of a run has the same neighbour in it at least three times.  Texts are cut
between words that are neighbours less often, which loses no run and leaves little
of ordinary prose for the grammar.

Null, empty and blank texts have no words and no runs.  Texts are taken one by one, so
repeated rows and other columns make no difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.llm.common import in_parts

#: Shortest run, in words and in periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Characters of text taken at a time; a longer text comes alone.
CHARS_AT_ONCE = 8_000_000
#: Pairs of a symbol and a period compared at a time.
TRIED_AT_ONCE = 2_000_000
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where those of each text begin and end."""
    cut = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(pc.binary_length(cut.values), 0)
    before = np.concatenate([[0], np.cumsum(np.asarray(filled), dtype=np.int64)])
    return cut.values.filter(filled), before[np.asarray(cut.offsets)]


def _frequent_neighbours(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of words that have the same next word three times in their text."""
    here = np.flatnonzero(text[:-1] == text[1:])
    _, pair = np.unique(ids[here] * (ids.max(initial=0) + 1) + ids[here + 1], return_inverse=True)
    _, group, times = np.unique(text[here] * (pair.max(initial=0) + 1) + pair, return_inverse=True, return_counts=True)
    return here[times[group] >= MIN_PERIODS - 1]


class Grammar:
    """Symbols of two parts each, with all places where they stand.

    ``symbol``, ``start``, ``middle`` and ``end`` have an entry for every place.
    """

    def __init__(self, ids: np.ndarray, places: np.ndarray, stretch: np.ndarray):
        self._made: list[tuple[np.ndarray, ...]] = []
        self.word, self.start, self.end, self.stretch = ids[places], places, places + 1, stretch
        self.next_symbol = int(ids.max(initial=0)) + 1
        while self._replace_frequent_pairs():
            pass
        while self._join_neighbours():
            pass
        columns = zip(*self._made) if self._made else [[np.zeros(0, np.int64)]] * 4
        self.symbol, self.start, self.middle, self.end = (np.concatenate(c) for c in columns)

    def _replace(self, at: np.ndarray, symbols: np.ndarray) -> None:
        """Put a symbol in place of each of the pairs that begin ``at``."""
        self._made.append((symbols, self.start[at], self.start[at + 1], self.end[at + 1]))
        self.next_symbol = int(symbols.max()) + 1
        self.word[at], self.end[at] = symbols, self.end[at + 1]
        for name in ("word", "start", "end", "stretch"):
            setattr(self, name, np.delete(getattr(self, name), at + 1))

    def _replace_frequent_pairs(self) -> bool:
        """Replace pairs of about the highest frequency that share no symbol.

        Replacing one such pair leaves the frequency of the others as it is, so
        taking them together is taking them in turn.
        """
        first, second = self.word[:-1], self.word[1:]
        together = self.stretch[:-1] == self.stretch[1:]
        # of equal words in a row, every other one begins a pair
        equal = together & (first == second)
        index = np.arange(len(first))
        row_start = np.maximum.accumulate(np.where(equal, -1, index))
        at = np.flatnonzero(together & (~equal | ((index - row_start) % 2 == 1)))
        pairs, pair, times = np.unique(first[at] * self.next_symbol + second[at], return_inverse=True, return_counts=True)
        often = np.flatnonzero(times >= max(2, (times.max(initial=0) + 1) // 2))
        if not len(often):
            return False
        # a pair is taken if it comes before all others that share a symbol with it
        mixed = (pairs[often].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        rank = np.empty(len(often), np.int64)
        rank[np.lexsort((mixed, -times[often]))] = np.arange(len(often))
        left, right = np.divmod(pairs[often], self.next_symbol)
        best = np.full(self.next_symbol, len(often))
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        taken = often[(best[left] == rank) & (best[right] == rank)]
        number = np.full(len(pairs), -1)
        number[taken] = np.arange(len(taken)) + self.next_symbol
        self._replace(at[number[pair] >= 0], number[pair][number[pair] >= 0])
        return True

    def _join_neighbours(self) -> bool:
        """Join what stands side by side in twos, each pair as a symbol of its own."""
        new = np.concatenate([[True], self.stretch[:-1] != self.stretch[1:]])[: len(self.stretch)]
        index = np.arange(len(self.stretch))
        place = index - np.maximum.accumulate(np.where(new, index, 0))
        at = np.flatnonzero((place[:-1] % 2 == 0) & ~new[1:])
        if len(at):
            self._replace(at, self.next_symbol + np.arange(len(at)))
        return len(at) > 0


def _squares_at_borders(ids: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray):
    """Pairs of a symbol and a period whose words, by their hashes, occur twice in a
    row directly before or after the symbol's border; a third number tells where.

    A run that crosses the border has two periods on one side of it.
    """
    rng = np.random.default_rng(1)
    powers = np.cumprod(np.full(len(ids) + 1, 0xD1342543DE82EF95, np.uint64))
    codes = rng.integers(1, 2**63, int(ids.max(initial=0)) + 1, dtype=np.uint64)[ids]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1])])
    for after in (True, False):
        room = np.minimum((end - middle if after else middle - start) // 2, (end - start) // MIN_PERIODS)
        total = np.cumsum(room)
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, TRIED_AT_ONCE))
        for low, high in zip(cuts, [*cuts[1:], len(room)]):
            symbol = np.repeat(np.arange(low, high), room[low:high])
            period = np.arange(len(symbol)) - np.repeat(np.cumsum(room[low:high]) - room[low:high], room[low:high]) + 1
            begin = middle[symbol] - (0 if after else 2 * period)
            one = sums[begin + period] - sums[begin]
            two = sums[begin + 2 * period] - sums[begin + period]
            same = one * powers[period] == two * powers[0]
            yield symbol[same], period[same], begin[same]


def _runs_of_symbols(ids: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray):
    """Symbol, offset in it, length and period of each run across a border."""
    found = []
    for symbols, periods, begins in _squares_at_borders(ids, start, middle, end):
        borders = np.flatnonzero(np.diff(symbols, prepend=-1, append=-1))
        for low, high in zip(borders[:-1], borders[1:]):
            symbol = symbols[low]
            words, from_ = ids[start[symbol] : end[symbol]], start[symbol]
            period, begin = periods[low:high], begins[low:high] - from_
            while len(period):
                p, b = int(period[0]), int(begin[0])
                equal = words[:-p] == words[p:]
                behind = np.flatnonzero(~equal[b:])
                before = np.flatnonzero(~equal[:b])
                last = b + int(behind[0]) if len(behind) else len(equal)
                first = int(before[-1]) + 1 if len(before) else 0
                if last - b < p:  # only the hashes are equal
                    period, begin = period[1:], begin[1:]
                    continue
                if last + p - first >= max(MIN_WORDS, MIN_PERIODS * p):
                    found.append((symbol, first, last + p - first, p))
                # what repeats inside this stretch has its period, or a multiple of it
                outside = (begin < first) | (begin + 2 * period > last + p)
                period, begin = period[outside], begin[outside]
    return np.array(found, np.int64).reshape(-1, 4).T


def find_runs(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and then period.

    ``ids`` numbers the words of texts laid end to end, ``text`` the text of each.
    """
    linked = _frequent_neighbours(ids, text)
    places = np.union1d(linked, linked + 1)
    joined = np.isin(places[:-1], linked, assume_unique=True)
    stretch = np.concatenate([[0], np.cumsum(~joined)])[: len(places)]
    grammar = Grammar(ids, places, stretch)
    long = grammar.end - grammar.start >= MIN_WORDS
    symbol, start, middle, end = (c[long] for c in (grammar.symbol, grammar.start, grammar.middle, grammar.end))
    order = np.argsort(symbol, kind="stable")
    distinct, first, times = np.unique(symbol[order], return_index=True, return_counts=True)
    example = order[first]
    of, offset, length, period = _runs_of_symbols(ids, start[example], middle[example], end[example])
    # every place of each symbol that has a run
    repeats = times[of]
    nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    begin = start[order[np.repeat(first[of], repeats) + nth]] + np.repeat(offset, repeats)
    length, period = np.repeat(length, repeats), np.repeat(period, repeats)
    # of each period, drop stretches inside others
    order = np.lexsort((-length, begin, period))
    begin, length, period = begin[order], length[order], period[order]
    reach = begin + length + period * (len(ids) + 1)  # later periods lie beyond earlier ones
    furthest = np.concatenate([[0], np.maximum.accumulate(reach)])[:-1]
    whole = reach > furthest
    order = np.lexsort((period[whole], begin[whole]))
    return begin[whole][order], length[whole][order], period[whole][order]


def _analysed(texts: pa.Array) -> pa.StructArray:
    words, bounds = split_words(texts)
    ids = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    start, length, period = find_runs(ids, text)
    # words that a run repeats: all but its first period
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    kept_words = pa.ListArray.from_arrays(pa.array(before[bounds].astype(np.int32)), words.filter(pa.array(kept)))
    of_text = text[start] if len(start) else start
    runs = pa.StructArray.from_arrays(
        [pa.array(c) for c in (start - bounds[of_text], length, period)], ["start", "length", "period"]
    )
    ends = np.searchsorted(start, bounds).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), runs), pc.binary_join(kept_words, " ")],
        ["n_words", "runs", "collapsed"],
    )


def word_runs(text: Column) -> Column:
    """A struct of the number of words of a text, its ``runs`` by start and then period,
    and the text ``collapsed``: without the words that a run repeats, the others joined
    by single spaces.

    A run's ``start`` is the number of its first word, from 0.  Its ``period`` is the
    smallest one, and no word beside it continues it.
    """

    @F.arrow_udf(f"n_words long, runs {RUNS_TYPE}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_analysed(part) for part in in_parts(texts, CHARS_AT_ONCE)])

    return found(text)
