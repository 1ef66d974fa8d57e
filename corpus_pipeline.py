"""From raw documents to packed training sequences: one stage after the other, each on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import decontaminate, exact, neardup, packing, toxicity
from tributary.llm.tables import read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic; it learns from the labelled ones among them."""
    model = toxicity.fit_toxicity(spark, toxicity.learning_rows(docs, read_table(spark, sf_dir, "labels")))
    return toxicity.drop_toxic(spark, docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return exact.drop_exact_duplicates(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return neardup.drop_near_duplicates(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return decontaminate.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    return packing.packed_pieces(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
