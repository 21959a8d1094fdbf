"""Small corpora that the tests build; all texts in them are made up."""

from __future__ import annotations

import random

import pytest
from made_texts import prose

#: Rows that every operator must take: null, empty and blank texts, null ids, odd characters.
ODD = [(None, None), (None, "Text without id"), (900, None), (901, ""), (902, " \t\n"), (903, "日本 \U0001f600 é"), (904, "x" * 50_000)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(5, 200))) for i in range(40)] + ODD + [(7, "a repeated id")]
    rows = [(i, text, "en", "clash", 1) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, n_chars long").repartition(3)
