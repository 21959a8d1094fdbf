"""Prepare a text corpus for training: filter, deduplicate, clean and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes
its result as Parquet to the shared work folder and hands the reread table to the next
stage, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import bpe, decontamination, quality_rules, secrets, simhash
from roadwatch.llm.common import stored
from roadwatch.llm.jobs import vocabulary_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords and keys in the texts."""
    return secrets.redact_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    return bpe.encode_documents(docs, vocabulary_path()).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
