"""Model fitting on Spark: converged k-means segments and an acceptance classifier."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(points: list[str], centres: list[tuple[float, ...]]) -> F.Column:
    """Index of the nearest centre (smallest index on ties), as an expression."""
    dists = [sum((F.col(p) - F.lit(c[i])) ** 2 for i, p in enumerate(points)) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.lit(len(centres) - 1)
    for j in range(len(centres) - 2, -1, -1):
        expr = F.when(dists[j] == best, F.lit(j)).otherwise(expr)
    return expr.cast("int")


def converged_kmeans(points: DataFrame, cols: list[str], k: int, seed: int = 7,
                     starts: int = 5) -> tuple[DataFrame, list[tuple[float, ...]]]:
    """Cluster ``points`` into ``k`` non-empty groups at a fixed point of Lloyd's algorithm.

    Spark ML's k-means (k-means|| start) gives the first centres; Lloyd rounds
    then repeat until the centres are the means of their members, so every
    point is nearest to its own centre, however many rounds that takes.  If a
    group gets empty, other first centres are tried, up to ``starts`` times in
    all; points with fewer than ``k`` different places have no such clusters.
    Each round is one distributed pass;
    only the ``k`` centres reach the driver.  ``points`` should be cached or
    checkpointed by the caller.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
    for attempt in range(starts):
        model = KMeans(k=k, seed=seed + attempt, featuresCol="_features", maxIter=50, tol=0.0).fit(vec)
        centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        while True:
            assigned = points.withColumn("segment", _nearest(cols, centres))
            rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
            means = {r["segment"]: tuple(float(r[c]) for c in cols) for r in rows}
            if len(means) < k:
                break
            new = [means[j] for j in range(k)]
            # Averages differ in their last bits with the order in which tasks end.
            if all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                   for old, mean in zip(centres, new, strict=True) for a, b in zip(old, mean, strict=True)):
                return assigned, centres
            centres = new
    raise ValueError(f"found no {k} non-empty groups from {starts} starts")


ACCEPTANCE_FEATURES = ["log_amount", "log_prior_txns", "log_prior_candidates", "log_prior_total", "recency_days"]


def acceptance_features(offers: DataFrame) -> DataFrame:
    """Numeric and categorical features of an offer and its account's prior activity."""
    return offers.withColumns({
        "log_amount": F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))),
        "log_prior_txns": F.log1p(F.col("prior_txns").cast("double")),
        "log_prior_candidates": F.log1p(F.col("prior_candidates").cast("double")),
        "log_prior_total": F.log1p(F.greatest(F.col("prior_total").cast("double"), F.lit(0.0))),
        "recency_days": F.coalesce((F.unix_seconds("offered_at") - F.unix_seconds("last_txn_time")) / 86400.0,
                                   F.lit(60.0)),
        "hour": F.floor(F.pmod(F.unix_seconds("offered_at"), F.lit(86400)) / 3600).cast("double"),
        "tenure": F.col("tenure_months").cast("double"),
    })


def fit_acceptance_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on offer features; hour of day and tenure are one-hot encoded."""
    enc = OneHotEncoder(inputCols=["hour", "tenure"], outputCols=["hour_vec", "tenure_vec"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=ACCEPTANCE_FEATURES + ["hour_vec", "tenure_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[enc, asm, lr]).fit(train.withColumn("label", F.col("accepted").cast("double")))


def acceptance_scores(model: PipelineModel, offers: DataFrame) -> DataFrame:
    scored = model.transform(offers)
    return scored.withColumn("score", vector_to_array("probability")[1])
