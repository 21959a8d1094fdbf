"""Quality rules whose cutoffs keep the share of good documents lost in bounds.

Each rule rejects a document when one of its shares (symbols, upper-case
letters, repeated words, repeated lines) exceeds a cutoff.  The cutoffs are not
set by hand: for every stratum, such as a language, and every rule, the
labelled documents show how many good ones each cutoff of a fixed grid would
reject.  The cutoffs of a stratum together bound a tolerance region.  Whatever
the distribution of the shares, the part of all good documents outside the
k-th largest values of some rules exceeds a given share with the probability
that a binomial variable stays below the sum of the k (Tukey's statistically
equivalent blocks).  This sum is dealt to the rules in turn, so that each may
use the whole allowed share and only the error level is split, among the
strata.  Where few good documents are labelled, the first rules alone get a
cutoff: one needs 149 of them in a single stratum and 217 in each of four.
Strata with fewer are left to the fixed rules.

Everything runs as DataFrame expressions; the text is measured in one pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import SPACE_PATTERN, WORD_PATTERN, stored

#: Words in the windows that count as repeated.
WINDOW = 3
MIN_WORDS = 50
#: A document fails outright when more than this percentage of its words repeat.
MAX_REPEAT_PERCENT = 50
#: Share of the good documents that all rules together may reject in a stratum.
MAX_FALSE_REJECTION = 0.02
#: Probability that any cutoff in use breaks that promise.
ERROR_LEVEL = 0.05
#: Cutoffs tried, from strict to lenient.
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.075, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text.

    Windows are compared by a 64-bit hash of their words.  Most texts repeat
    none, which one look at the distinct hashes tells.  For the others the
    windows are sorted by hash, so that equal ones are neighbours, and their
    positions, sorted again, give the words covered.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.get(starts, k + 1) - at))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        def again(window: Column, k: Column) -> Column:
            before, after = F.get(windows, k - 1), F.get(windows, k + 1)
            return (before["hash"] == window["hash"]) | (after["hash"] == window["hash"])

        starts = F.transform(F.filter(windows, again), lambda window: window["start"])
        return _let(F.sort_array(starts), covered)

    def hashed(w: Column) -> Column:
        following = lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, WINDOW)))
        hashes = F.slice(F.transform(w, following), F.lit(1), F.greatest(F.size(w) - WINDOW + 1, F.lit(0)))
        return _let(hashes, positions)

    def positions(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(F.sort_array(windows), repeated)).otherwise(0)

    return _let(words, hashed)


def measures(text: Column) -> Column:
    """Struct of counts of a text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE_PATTERN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
            _let(
                lines,
                lambda l: F.struct(
                    F.size(l).cast("long").alias("n_lines"),
                    (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
                ),
            ).alias("lines"),
        )

    return _let(words, counts)


def shares(m: Column) -> dict[str, Column]:
    """What each rule looks at; 0 for a text without words."""
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {
        "symbols": ratio(m["n_symbols"], m["word_chars"]),
        "upper_case": ratio(m["n_upper"], m["word_chars"]),
        "repeated_words": ratio(m["n_repeat_words"], m["n_words"]),
        "repeated_lines": ratio(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]),
    }


def _log_gamma(x: Column) -> Column:
    """ln gamma(x) for x >= 1: Stirling's series at x + 8, carried back."""
    y, back = x + 8, F.lit(0.0)
    for k in range(8):
        back = back + F.ln(x + k)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + series - back


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``rate``.

    Exact to rounding for k below the mean; 1 for any other k, which no test
    at a level under one half rejects.  The terms fall away from k downwards,
    and those more than nine standard deviations off are below rounding.
    """
    k, n = k.cast("double"), n.cast("double")
    log_first = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    )
    steps = F.least(k, F.ceil(9 * F.sqrt(n * rate)) + 1).cast("int")
    one = F.lit(1.0)
    total = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
        F.struct(one.alias("term"), one.alias("sum")),
        lambda acc, i: _let(
            acc["term"] * (k - i + 1) * (1 - rate) / ((n - k + i) * rate),
            lambda term: F.struct(term.alias("term"), (acc["sum"] + term).alias("sum")),
        ),
        lambda acc: acc["sum"],
    )
    return F.when(k < n * rate, F.exp(log_first) * total).otherwise(1.0)


def risk_controlled_cutoffs(
    labelled: DataFrame,
    rules: Sequence[str],
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """(stratum, cutoffs) from rows (stratum, good, and a share per rule).

    ``cutoffs`` maps a rule to its cutoff; the first of ``rules`` needs the fewest
    labelled documents.  Of the cutoffs proven safe the one
    with the largest difference between the shares of bad and of good documents
    rejected is taken, the most lenient of equals; a rule for which none is safe,
    or that rejects no more bad than good ones, is not in the map.
    """
    # a share exceeds the first `exceeded` cutoffs
    exceeded = lambda share: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: share > c))
    by_rule = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), exceeded(F.col(r)).alias("exceeded")) for r in rules))
    )
    counted = labelled.select("stratum", "good", by_rule.alias("of")).groupBy("stratum", "of.rule", "of.exceeded")
    good, bad = F.col("good"), ~F.col("good")
    counted = stored(
        counted.agg(F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad")), "quality-counts"
    )
    # strata in which no cutoff could ever be proven safe take no part of the error level
    sizes = counted.filter(F.col("rule") == rules[0]).groupBy("stratum").agg(F.sum("n_good").alias("good"))
    provable = binomial_tail(F.lit(0), F.col("good"), max_false_rejection) <= error_level
    strata = max(1, sizes.filter(provable).count())
    rejected = F.col("exceeded") > F.col("at")
    tried = (
        counted.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1))))
        .groupBy("stratum", "rule", "at")
        .agg(
            F.sum("n_good").alias("good"),
            F.sum("n_bad").alias("bad"),
            F.sum(F.when(rejected, F.col("n_good")).otherwise(0)).alias("good_lost"),
            F.sum(F.when(rejected, F.col("n_bad")).otherwise(0)).alias("bad_caught"),
        )
    )
    # the blocks are dealt in turn: this many others are gone when the rule may lose so many
    turn = F.array_position(F.array(*map(F.lit, rules)), F.col("rule")) - 1
    safe = binomial_tail(F.col("good_lost") * len(rules) + turn, F.col("good"), max_false_rejection)
    gain = F.try_divide("bad_caught", "bad") - F.try_divide("good_lost", "good")
    cutoff = F.get(F.array(*map(F.lit, CUTOFFS)), F.col("at"))
    return (
        tried.filter((safe <= error_level / strata) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(cutoff, F.struct(gain, F.col("at"))).alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    carry: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Rows (row, measured, base_failed, kept), one per row of ``docs``.

    ``row`` is a struct of the columns named in ``carry``, whatever their names;
    ``measured`` holds the counts of the whole text.  ``base_failed`` marks texts
    that are too short or repeat themselves; they are never kept.  ``labels``
    (same id column, ``quality`` 1 for good, 0 for bad) sets the cutoffs for the
    others; an id labelled both ways counts as bad.  Null strata form a stratum
    of their own.  Where labels are missing or too few to prove a cutoff safe,
    its rule rejects nothing.
    """
    m = F.col("measured")
    measured = stored(
        docs.select(
            F.struct(*(F.col(c) for c in carry)).alias("row"),
            F.col(id_col).alias("id"),
            F.col(stratum_col).cast("string").alias("stratum"),
            measures(F.col(text_col)).alias("measured"),
        ),
        "quality-measures",
    ).withColumn(
        "base_failed",
        (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]),
    )
    marks = labels.groupBy(F.col(id_col).alias("id")).agg((F.min("quality") == 1).alias("good"))
    rules = shares(m)
    labelled = (
        measured.filter(~F.col("base_failed"))
        .select("id", "stratum", *(share.alias(rule) for rule, share in rules.items()))
        .join(marks.filter("good IS NOT NULL"), "id")
    )
    cutoffs = stored(risk_controlled_cutoffs(labelled, list(rules)), "quality-cutoffs")
    cutoffs = cutoffs.withColumnRenamed("stratum", "of_stratum")
    broken = F.lit(False)
    for rule, share in rules.items():
        broken = broken | F.coalesce(share > F.col("cutoffs")[rule], F.lit(False))
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left").select(
        "row", "measured", "base_failed", (~F.col("base_failed") & ~broken).alias("kept")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return judge_quality(docs, labels, docs.columns).filter("kept").select("row.*")
