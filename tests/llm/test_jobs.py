"""The jobs over the tables of a folder: their columns, digests and number formats."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import corpus_pipeline
import pytest
from test_text_operators import VOCABULARY, needs_vocabulary, plain_fingerprint

from roadwatch.llm import jobs


def texts_of(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()


def test_page_archives(spark, odd_dir):
    rows = jobs.page_archives(spark, odd_dir).collect()
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in rows) == Counter(
        (page, len(html), hashlib.sha1(html).hexdigest()) for page, html in pages
    )
    last = {}
    for page, html in pages:
        last[hashlib.sha1(html).hexdigest()] = max(page, last.get(hashlib.sha1(html).hexdigest(), page))
    for r in rows:
        if r["record_type"] == "revisit":
            assert r["payload_bytes"] >= 1000 and r["refers_to"] == last[r["payload_digest"]]
        else:
            assert r["refers_to"] is None and (r["payload_bytes"] < 1000 or r["page_id"] == last[r["payload_digest"]])


@needs_vocabulary
def test_token_digests(spark, odd_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for doc, text in texts_of(spark, odd_dir):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc, len(ids), digest(",".join(map(str, ids))), digest(decoded)] += 1
    assert Counter(map(tuple, jobs.token_digests(spark, odd_dir).collect())) == expected


def test_near_duplicate_groups(spark, odd_dir):
    found = jobs.near_duplicate_groups(spark, odd_dir).select("doc_id", "fingerprint").collect()
    assert Counter(map(tuple, found)) == Counter((doc, f"{plain_fingerprint(text):016x}") for doc, text in texts_of(spark, odd_dir))


def test_quality_verdicts(spark, odd_dir):
    expected = Counter()
    for doc, text in texts_of(spark, odd_dir):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed] += 1
    rows = jobs.quality_verdicts(spark, odd_dir).collect()
    assert Counter(tuple(r)[:7] for r in rows) == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


@pytest.mark.parametrize(
    "job,columns",
    [
        (jobs.language_model_scores, {"doc_id"}),
        (jobs.secret_findings, {"doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"}),
        (jobs.quality_scores, {"doc_id", "held_out", "score", "predicted"}),
        (jobs.document_languages, {"doc_id", "held_out", "lang_pred", "score"}),
    ],
)
def test_every_document_has_its_row(spark, odd_dir, job, columns):
    found = job(spark, odd_dir)
    assert columns <= set(found.columns)
    assert Counter(r["doc_id"] for r in found.select("doc_id").collect()) == Counter(doc for doc, _ in texts_of(spark, odd_dir))


@needs_vocabulary
def test_pipeline_keeps_one_clean_copy(spark, small_dir):
    texts = dict(map(tuple, texts_of(spark, small_dir)))
    items = [r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect() if r["text"]]
    done = corpus_pipeline.run(spark, small_dir)
    kept = [r["doc_id"] for r in done.select("doc_id").collect()]
    assert "text" not in done.columns and len(kept) == len(set(kept)) and set(kept) <= set(texts)
    assert len({texts[doc] for doc in kept}) == len(kept) > 0
    assert not [doc for doc in kept if any(item in texts[doc] for item in items)]
