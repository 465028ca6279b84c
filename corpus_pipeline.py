"""From raw documents to training tokens, stage by stage.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
that the stage learns from or compares with, and returns the documents that it
keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.llm import byte_bpe, decontamination, exact_duplicates, near_duplicates, quality_ranking
from paystream.llm.staging import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    labels = quality_ranking.training_labels(read_table(spark, folder, "labels"), "quality")
    return quality_ranking.drop_poor_documents(docs, labels)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def distinct_families(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each family of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_families),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
