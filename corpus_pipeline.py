"""From raw documents to tokens: keep good texts, drop copies, near copies and
documents with benchmark passages, then encode what is left.

Each stage takes (spark, docs, data_dir) and works on all rows its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import contamination, exact_dedup, near_dedup, quality, tokens
from cohortlens.llm.rows import read
from cohortlens.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of those whose texts are equal up to white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which ten words of a benchmark item stand together."""
    return contamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (packed) of every document and the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    return tokens.decode_ids(tokens.encode_texts(docs, vocabulary), vocabulary)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written as Parquet and read again."""
    docs = read(spark, data_dir, "documents")
    folder = shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
