"""The text operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (
    bpe,
    chats,
    decontamination,
    language_id,
    lm_scores,
    neighbours,
    quality_rules,
    quality_votes,
    secrets,
    simhash,
    warc,
)

#: File in the folder TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read them back: payload size, digest and record type."""
    found = warc.archived_pages(_table(spark, data_dir, "pages"))
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score of every document under the corpus' own word pairs."""
    return lm_scores.score_texts(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs, vocabulary_path()).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, counted by kind."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    written = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(written), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    judged = quality_rules.judge_quality(docs, labels, carry=["doc_id"])
    m = F.col("measured")
    counts = ("n_words", "word_chars", "n_symbols")
    return judged.select(
        "row.doc_id", *(m[c].alias(c) for c in counts), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the votes of labelled neighbours."""
    return quality_votes.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat logs without snapshots of longer ones, rendered as training text."""
    return chats.render_conversations(_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)
