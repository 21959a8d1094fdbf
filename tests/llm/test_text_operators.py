"""Each operator against a brute-force version, a round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from made_texts import prose
from pyspark.sql import functions as F

from roadwatch.llm import bpe, chats, decontamination, language_id, lm_scores, quality_rules, quality_votes, secrets, simhash, warc
from roadwatch.llm.components import connected_components

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = random.Random(1)
    rows = []
    for group in range(12):  # near copies: one word of a long text replaced
        words = prose(rng, 400).split()
        for copy in range(5):
            rows.append((1000 + group * 5 + copy, " ".join(words)))
            words[rng.randrange(400)] = "changed"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [tuple(r) for r in docs.collect()]
    prints = [plain_fingerprint(text) for _, text in texts]
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    smallest = {}
    for (i, _), p in zip(texts, prints, strict=True):
        if i is not None:
            smallest[find(p)] = min(i, smallest.get(find(p), i))
    expected = Counter((i, p, smallest[find(p)] if find(p) in smallest else None) for (i, _), p in zip(texts, prints, strict=True))
    got = Counter((r[0], r[1] & (2**64 - 1), r[2]) for r in simhash.near_duplicates(docs).collect())
    assert got == expected
    assert len(set(smallest.values())) < len(root)  # some differing texts were linked

    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id IN (900, 901, 902)").count() == 1


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (prose(random.Random(seed), 100) for seed in (11, 12, 13))
    rows = [(1, one), (1, one), (1, two), (2, two), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(tuple(r) for r in simhash.keep_one_per_group(docs).collect())
    assert kept == Counter([(1, one), (1, two), (None, three)])


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {i: 0 if i <= 40 else 100 for i in (*range(41), *range(100, 130))}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@needs_vocabulary
def test_tokens_equal_the_tokenizer_library(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(2)
    pieces = ["a", "th", "e", " ", "  ", "\n", "é", "日", "<|endoftext|>", "'s", "12", "!!", "aaaa", "\x85", "\xa0", "\0", "½", "_", "՘", " and"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 50))) for _ in range(800)]
    own = bpe.ByteBPE(VOCABULARY)
    ids = own.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.decode(ids).to_pylist() == texts
    assert own.decode(pa.array([[0, None, -5, 10**6], None, []], ids.type)).to_pylist() == ["!", None, ""]

    coded = bpe.decode_documents(bpe.encode_documents(odd_docs, VOCABULARY), VOCABULARY).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in coded) and len(coded) == odd_docs.count()


def test_secrets_and_their_masks(spark, odd_docs):
    rng = random.Random(3)
    key = "AKIA" + "Z9" * 8  # made up, as are all credentials here
    random_key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    text = f'é Token = "{"ab12" * 5}" {key} token=short {random_key} {prose(rng, 40)}'
    found = secrets.find_secrets(text)
    assert [kind for kind, _, _ in found] == ["assign", "hex", "access", "random"]
    assert text[found[2][1] : found[2][2]] == key and text[found[3][1] : found[3][2]] == random_key
    assert key not in secrets.redact_spans(text, found) and random_key not in secrets.redact_spans(text, found)
    assert secrets.find_secrets("internationalisationorganisation " + prose(rng, 50)) == []
    clean = secrets.redact_secrets(odd_docs)
    assert clean.columns == odd_docs.columns and clean.filter("text IS NULL").count() == 2


@pytest.mark.parametrize(("n_keys", "n_words"), [(1, 0), (5, 20), (100, 0), (100, 200)])
def test_many_keys_do_not_hide_each_other(n_keys, n_words):
    rng = random.Random(10)
    characters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(characters, k=40)) for _ in range(n_keys)]  # made up for the test
    text = "\n".join([prose(rng, n_words), *keys])
    found = {text[start:end] for kind, start, end in secrets.find_secrets(text) if kind == "random"}
    assert found <= set(keys) and len(found) >= 0.97 * n_keys


def test_leaked_items_are_found_and_others_not(spark, odd_docs, monkeypatch):
    rng = random.Random(4)
    items = [(i, prose(rng, 30)) for i in range(60)] + [(60, None), (61, ""), (62, None)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    rows = [(i, f"{prose(rng, 300)} {items[i][1].upper()}, {prose(rng, 300)}") for i in range(30)]
    rows += [(i, prose(rng, 600)) for i in range(30, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(30)]
    assert decontamination.drop_leaking_documents(docs, bench).count() == 30
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)  # many indexes find and score the same
    assert sorted(decontamination.find_leaks(docs, bench).collect()) == sorted(found)
    monkeypatch.undo()
    assert decontamination.find_leaks(odd_docs, bench.limit(0)).count() == 0
    assert decontamination.drop_leaking_documents(odd_docs, bench).count() == odd_docs.count()


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(6)
    index = decontamination.ItemIndex([(i, prose(rng, rng.randint(3, 12))) for i in range(300)])
    for _ in range(200):
        words = set(prose(rng, 40).split())
        scores = Counter()
        for word in words & index.postings.keys():
            for item, weight in zip(*index.postings[word][:2], strict=True):
                scores[item] += weight
        expected = {item for item, score in scores.items() if score >= decontamination.MIN_SCORE}
        assert {item for item, _ in index.search(words)} == expected
        assert index.worth_scoring(words) or not expected


def test_quality_measures_and_cutoffs(spark, odd_docs):
    rng = random.Random(7)
    rows = [(i, prose(rng, 80) if i % 4 else prose(rng, 80).replace(" ", " ## ")) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    judged = quality_rules.judge_quality(docs, labels, ["doc_id"]).select("row.doc_id", "kept").collect()
    assert all(r["kept"] == bool(r["doc_id"] % 4) for r in judged)

    few = quality_rules.judge_quality(odd_docs, labels.limit(0), ["text"]).select("row.text", "measured", "kept")
    for text, m, kept in few.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert kept == (len(words) >= 50 and 100 * len(covered) <= 50 * len(words))


def test_small_strata_get_a_cutoff_for_symbols(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) if i % 10 else prose(rng, 60).replace(" ", "# "), f"l{i % 4}") for i in range(1200)]
    rows += [(i, prose(rng, 60).replace(" ", "# "), "rare") for i in range(1200, 1210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("text").contains("#")).cast("int").alias("bad")).selectExpr("doc_id", "1 - bad AS quality")
    judged = quality_rules.judge_quality(docs, labels, ["doc_id", "lang"]).select("row.*", "kept").collect()
    assert all(r["kept"] == (r["lang"] == "rare" or r["doc_id"] % 10 > 0) for r in judged)


def test_all_rules_together_keep_the_promise(spark):
    # each of the four rules would reject another 3% of the good documents
    rules = ["a", "b", "c", "d"]
    rows = [("s", i % 2 == 0, *(0.5 if i // 2 % 100 in range(3 * k, 3 * k + 3) or i % 2 else 0.0 for k in range(4))) for i in range(8000)]
    labelled = spark.createDataFrame(rows, "stratum string, good boolean, a double, b double, c double, d double")
    [found] = quality_rules.risk_controlled_cutoffs(labelled, rules, 0.16).collect()
    assert set(found["cutoffs"]) == set(rules)
    assert quality_rules.risk_controlled_cutoffs(labelled, rules, 0.11).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 400, 3000) for k in range(0, max(1, n // 50))]
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in found.collect():
        exact = sum(math.comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1))
        assert p == pytest.approx(exact if k < n * 0.02 else 1.0, rel=1e-6)


def test_quality_votes_and_languages_on_held_out_documents(spark, odd_docs):
    rng = random.Random(8)
    other = lambda n: " ".join("".join(rng.choices("xyzwq", k=5)) for _ in range(n))
    rows = [(i, prose(rng, 50) if i % 2 else other(50), "aa" if i % 2 else "bb") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality_votes.score_quality(docs, labels).filter("held_out").collect()
    assert scored and all(r["predicted"] == r["doc_id"] % 2 for r in scored)
    named = language_id.identify_languages(docs).filter("held_out").collect()
    assert named and all(r["lang_pred"] == ("aa" if r["doc_id"] % 2 else "bb") for r in named)
    languages = language_id.identify_languages(odd_docs)
    assert languages.count() == odd_docs.count() and by_id(languages)[902]["lang_pred"] == "und"
    assert quality_votes.score_quality(odd_docs, labels.limit(0)).filter("score = 0.5").count() == odd_docs.count()


@pytest.mark.parametrize(("block_words", "order"), [(50, 2), (lm_scores.BLOCK_WORDS, 2), (50, 3)])
def test_language_model_scores_match_plain_counts(spark, odd_docs, block_words, order):
    docs = odd_docs.filter("doc_id < 40 AND text <> 'a repeated id' OR doc_id > 899")
    texts = {r["doc_id"]: ["", *(r["text"] or "").lower().split()] for r in docs.collect()}
    ngrams = lambda t: Counter(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
    corpus = sum(map(ngrams, texts.values()), Counter())
    total = sum(len(t) - 1 for t in texts.values())
    backed_off = 0
    for i, row in by_id(lm_scores.score_texts(docs, order=order, block_words=block_words)).items():
        others, t, logs = corpus - ngrams(texts[i]), texts[i], []
        for at in range(1, len(t)):
            penalty = 1.0
            for start in range(max(0, at + 1 - order), at):
                if others[tuple(t[start : at + 1])]:
                    share = others[tuple(t[start : at + 1])] / others[tuple(t[start:at])]
                    break
                penalty *= 0.4
            else:
                share = max(others[t[at],], 1) / (total - len(t) + 1)
            backed_off += penalty < 1
            logs.append(math.log10(penalty * share))
        assert row["n_words"] == len(logs)
        assert row["score"] == (pytest.approx(sum(logs) / len(logs)) if logs else None)
    assert backed_off
    assert lm_scores.score_texts(odd_docs).count() == odd_docs.count()
    assert lm_scores.score_texts(odd_docs.limit(0)).count() == 0


def test_chats_keep_only_maximal_conversations(spark):
    talks = {1: "abc", 2: "ab", 3: "abc", 4: "abd", 5: "x", 6: "a", 7: "xx"}  # a letter is a turn
    rows = [(i, k, "user", text) for i, talk in talks.items() for k, text in enumerate(talk)]
    rows += [(1, 0, "user", "a"), (8, 0, None, None)]  # a repeated row; a turn without content
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = by_id(chats.render_conversations(turns), "conv_id")
    assert set(found) == {1, 4, 7, 8} and found[1]["n_copies"] == 2 and found[1]["n_turns"] == 3
    assert found[7]["rendered"] == "<|user|>\nx\n<|end|>\n" * 2
    assert chats.render_conversations(turns.limit(0)).count() == 0


def test_long_conversations_are_spread_over_tasks_and_parts(spark):
    # made-up turns: 2 is a snapshot of 1, 3 differs from it in its first turn only, 4 is a copy of 1
    lengths = {1: 5000, 2: 3500, 3: 5000, 4: 5000, 5: 3, None: 2}
    text = lambda i, k: f"turn {k}" + " of another" * (i in (3, 5) and k == 0) + " ?" * 2000 * (k == 40)
    rows = [(i, k + (i or 0), "user", text(i, k)) for i, n in lengths.items() for k in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # several tasks share a conversation
    try:
        found = chats.render_conversations(turns, part_chars=1000).orderBy("conv_id", "part").collect()
    finally:
        spark.conf.set(setting, before)
    assert {(r["conv_id"], r["n_turns"], r["n_copies"]) for r in found} == {(1, 5000, 2), (3, 5000, 1)}
    for i in (1, 3):
        parts = [r for r in found if r["conv_id"] == i]
        assert [r["part"] for r in parts] == list(range(len(parts))) and len(parts) > 100
        assert all(len(r["rendered"]) < 1100 or " ? ?" in r["rendered"] for r in parts)
        assert "".join(r["rendered"] for r in parts) == "".join(f"<|user|>\n{text(i, k)}\n<|end|>\n" for k in range(5000))


def test_archives_give_back_every_page(spark):
    html = ["a" * 1000, "a" * 1000, "a" * 999, "a" * 999, "two\r\n\r\nparts é" * 200, "", None, "a" * 1000]
    pages = spark.createDataFrame([(i, "http://x.example/ y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.normalise_archives(warc.write_archives(pages.repartition(3)))
    found = by_id(warc.read_records(index, payloads=True), "record_id")
    assert len(found) == len(html)
    for i, text in enumerate(html):
        row, data = found[f"<urn:page:{i}>"], (text or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert row["refers_to"] == ("<urn:page:7>" if i in (0, 1) else None)
        assert row["payload"] == (None if i in (0, 1) else data)
    assert warc.read_records(warc.normalise_archives(warc.write_archives(pages.limit(0)))).count() == 0


def test_known_patterns_of_secrets_match_plain_rules():
    """Made-up credentials between other text, with patterns inside each other."""
    rng = random.Random(31)
    parts = ["password", "TOKEN", "api_key", "Secret", "=", ": ", '"', " ", "x", "é", "AKIA", "A1B2C3D4", "0a1b2c3d", "deadbeef" * 2, "+/", "\n"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        expected = []
        for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
            expected += [("assign", *m.span())] * (len(m[2]) >= 12)
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        expected.sort(key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        found = secrets.find_secrets(text)
        assert [s for s in found if s[0] != "random"] == expected
        for kind, start, end in found:
            assert kind != "random" or all(end <= a or b <= start for _, a, b in expected)


def test_language_filters_match_exact_sets_of_ngrams(monkeypatch):
    rng = random.Random(32)
    texts = {lang: prose(random.Random(seed), 3000).translate(str.maketrans("aeiou", vowels)) for seed, (lang, vowels) in enumerate({"xa": "aeiou", "xb": "áéíóú", "xc": "ααεοω"}.items())}
    grams = lambda text: [text[i : i + 4] for i in range(len(text) - 3)]
    sets = {lang: set(grams(language_id.framed_letters(text))) for lang, text in texts.items()}
    filters = language_id.LanguageFilters.build({lang: language_id.ngram_keys(language_id.framed_letters(text)) for lang, text in texts.items()})
    mixed = [" ".join(rng.sample(texts[rng.choice(list(texts))].split(), rng.randint(1, 60)) + rng.sample(texts["xa"].split(), 5)) for _ in range(100)]
    for chars in (language_id.CHARS_AT_ONCE, 10):
        monkeypatch.setattr(language_id, "CHARS_AT_ONCE", chars)  # long texts are looked up in parts
        for text in mixed:
            found = grams(language_id.framed_letters(text))
            counts = {lang: sum(g in known for g in found) for lang, known in sets.items()}
            lang, score = filters.predict(text)
            assert counts[lang] == max(counts.values()) and score == pytest.approx(counts[lang] / sum(counts.values()), abs=0.01)
    for text in ("½ ²", "Ⅷ ⅷ", "12_3", "٣", "①", "\u0301", "\U0001F100"):
        assert filters.predict(text) == ("und", 0.0)
