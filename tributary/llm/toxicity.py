"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A feature is the presence of an n-gram anywhere in the text.  Its value is the log-ratio of how often toxic and other
documents have it, and a logistic regression weighs these values.  The classifier is fitted on a bounded sample of the
labelled documents; every document is scored by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.grams import folded_codes, gram_hashes
from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

GRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
#: At most this many labelled documents, those with the smallest hash of their id, are used to fit the classifier.
SAMPLE_DOCUMENTS = 20_000
#: The n-grams that tell toxic and other documents apart best.
FEATURES = 1_024
THRESHOLD = 0.3


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each n-gram of the text, with repeats."""
    hashes = gram_hashes(folded_codes(text), GRAM_LENGTHS)
    return np.concatenate([(hashes[n] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS) for n in GRAM_LENGTHS])


@dataclass
class ToxicityModel:
    """``weights`` has one value for each n-gram bucket, 0 for those that aren't features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        buckets = gram_buckets(text)
        present = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum(dtype=np.float64), -30, 30))))


def _fit_logistic(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, penalty: float = 1.0,
                  steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a penalised logistic regression; each row lists its features, whose values are ``values``."""
    lengths = np.array([len(r) for r in rows])
    which, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    weights, bias = np.zeros(len(values)), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    slope, square = np.zeros(len(values) + 1), np.zeros(len(values) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(doc, (weights * values)[which], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.append((np.bincount(which, error[doc], minlength=len(values)) * values + penalty * weights) / len(rows),
                             error.mean())
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * values, bias


def fit_toxicity(spark: SparkSession, labelled: DataFrame) -> ToxicityModel:
    """Fit on ``id, text, toxic`` (0 or 1); rows with a null label are skipped.

    With labels of one kind only, every text gets the same score.
    """
    distribute_package(spark)
    labelled = labelled.where("toxic IS NOT NULL AND id IS NOT NULL")
    chosen = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    sample = saved(spark, labelled.join(F.broadcast(chosen), "id", "left_semi").select("text", "toxic"), "labelled-sample")
    by_label = {int(r["toxic"] > 0): r["n"] for r in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).agg(
        F.count("*").alias("n")).collect()}
    toxic, other = by_label.get(1, 0), by_label.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 5.0 if toxic else -5.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic"), strict=True):
                counts[int(label.as_py() > 0), np.unique(gram_buckets(text.as_py()))] += 1
        seen = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])],
                                         ["bucket", "in_toxic", "in_other"])

    counts = sample.mapInArrow(count, "bucket long, in_toxic long, in_other long").groupBy("bucket").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
    ratio = F.log((F.col("in_toxic") + 1) / (toxic + 2)) - F.log((F.col("in_other") + 1) / (other + 2))
    gain = F.abs(F.col("in_toxic") / toxic - F.col("in_other") / other) * F.abs("ratio")
    best = counts.where("in_toxic + in_other >= 5").withColumn("ratio", ratio).orderBy(gain.desc(), "bucket").limit(
        FEATURES).select("bucket", "ratio").toPandas()
    index = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    index[best["bucket"]] = np.arange(len(best))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(index[gram_buckets(text.as_py())]) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[r >= 0].astype("<u2").tobytes() for r in rows], pa.binary()),
                 pa.array([int(x.as_py() > 0) for x in batch.column("toxic")], pa.int32())], ["features", "toxic"])

    # Bounded by the sample size and the number of features.
    table = sample.mapInArrow(features, "features binary, toxic int").toPandas()
    rows = [np.frombuffer(x, "<u2").astype(np.int64) for x in table["features"]]
    fitted, bias = _fit_logistic(rows, best["ratio"].to_numpy(), table["toxic"].to_numpy())
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[best["bucket"]] = fitted
    return ToxicityModel(weights, bias)


def toxicity_scores(spark: SparkSession, docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, score`` for each row: from 0 to 1, higher where the text is likelier toxic.

    A null or empty text has no n-grams and gets the score of the bias alone.  Nothing but the text is used.
    """
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(model)  # one weight for each bucket: four megabytes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([shared.value.score(text.as_py()) for text in batch.column("text")], pa.float64())],
                ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def held_out(doc_id) -> F.Column:
    """Documents whose labels are kept for checking the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learning_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, text, toxic`` of the labelled documents that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id").withColumnRenamed("doc_id", "id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, from a classifier that never saw the labels of the held-out ones."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_toxicity(spark, learning_rows(docs, read_table(spark, base_dir, "labels")))
    return toxicity_scores(spark, docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all columns, in one pass without a shuffle."""
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py()) < threshold for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
