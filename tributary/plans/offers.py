"""Instalment offers: acceptance statistics, point-in-time features and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import ml
from tributary.operators.asof import latest_version, prior_activity
from tributary.operators.transactions import INSTALMENT_THRESHOLD
from tributary.plans.cards import valid_card_amounts
from tributary.session import ensure_rdd_checkpoint_dir, scratch_path
from tributary.sources.topics import read_table

OFFER_TABLE = "offer_outcomes"
# Offers whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OFFER_TABLE)


def offer_acceptance_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers made, answered and accepted per tenure, with the acceptance rate."""
    agg = offers(spark, base_dir).groupBy("tenure_months").agg(
        F.count(F.lit(1)).alias("offers"), F.count("accepted").alias("answered"),
        F.count_if(F.col("accepted") == 1).alias("accepted"))
    rate = F.when(F.col("answered") > 0, F.col("accepted") / F.col("answered"))
    return agg.withColumn("rate", rate.cast("double"))


def _card_events(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_card_amounts(spark, base_dir).where(F.col("account").isNotNull())
    return valid.select(F.col("account").alias("account_id"), "timestamp",
                        F.lit(1).alias("txns"),
                        (F.col("amount") > F.lit(INSTALMENT_THRESHOLD)).cast("int").alias("candidates"),
                        F.col("amount").alias("total"))


def offer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each offer with its account's valid card activity strictly before the offer."""
    facts = offers(spark, base_dir)
    with_prior = prior_activity(facts, _card_events(spark, base_dir), "account_id", ["txns", "candidates", "total"],
                                fact_ts="offered_at")
    return with_prior.withColumnsRenamed({"prior_last": "last_txn_time"})


def offers_on_open_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each offer with its account's card record as it stood when the offer was made; a null value closes the account.

    Offers are matched to record ids first, and payloads are fetched only for the ids found.
    """
    cards = read_table(spark, base_dir, "card_txns").where(F.col("key").isNotNull())
    record = F.struct("timestamp", "partition", "offset", "topic", F.col("value").isNull().alias("closed"))
    made = offers(spark, base_dir).select("offer_id", "account_id", "offered_at", F.col("account_id").cast("binary").alias("key"))
    current = latest_version(made, cards.select("key", record.alias("record")), "key", "record", fact_ts="offered_at")
    found = current.where("NOT record.closed").select("offer_id", "account_id", "record.topic", "record.partition", "record.offset")
    # A re-delivered record is found more than once.
    return found.join(cards, ["topic", "partition", "offset"]).dropDuplicates(["offer_id"]).select(
        "offer_id", "account_id", "value", "timestamp", "partition", "offset")


def offers_with_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return offer_features(spark, base_dir).select(
        "offer_id", "prior_txns", "prior_candidates", "prior_total", "last_txn_time")


def instalment_acceptance_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on answered offers outside the hold-out, save the model, and score every offer."""
    ensure_rdd_checkpoint_dir(spark)
    feats = ml.acceptance_features(offer_features(spark, base_dir)).checkpoint()
    train = feats.where(F.col("accepted").isNotNull() & (F.pmod("offer_id", F.lit(HOLDOUT_MODULUS)) != 0))
    model = ml.fit_acceptance_model(train)
    model.write().overwrite().save(model_path or scratch_path(spark, "acceptance-model"))
    return ml.acceptance_scores(model, feats).select("offer_id", "score")


def account_spend_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Accounts in ``k`` spending segments by activity and average amount (converged k-means)."""
    ensure_rdd_checkpoint_dir(spark)
    valid = valid_card_amounts(spark, base_dir).where(F.col("account").isNotNull())
    per_account = valid.groupBy(F.col("account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("_mean"))
    points = per_account.select(
        "account_id", "n", F.log1p(F.col("n").cast("double")).alias("x1"),
        F.log1p(F.greatest(F.col("_mean"), F.lit(0.0))).alias("x2")).checkpoint()
    assigned, centres = ml.converged_kmeans(points, ["x1", "x2"], k)
    c1 = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("segment") + 1)
    c2 = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("segment") + 1)
    return assigned.select("account_id", "n", "x1", "x2", "segment", c1.alias("c1"), c2.alias("c2"))


# Reference SQL (DuckDB dialect) for acceptance statistics.

ACCEPTANCE_BY_TENURE_SQL = """
SELECT tenure_months, count(*) AS offers, count(accepted) AS answered,
       count(*) FILTER (WHERE accepted = 1) AS accepted,
       CASE WHEN count(accepted) > 0
            THEN CAST(count(*) FILTER (WHERE accepted = 1) AS DOUBLE) / count(accepted) END AS rate
FROM offer_outcomes GROUP BY 1
"""

OFFERS_ON_OPEN_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM card_txns WHERE key IS NOT NULL),
f AS (SELECT o.offer_id, o.account_id, c.value, c."timestamp", c."partition", c."offset",
             row_number() OVER (PARTITION BY o.offer_id ORDER BY c."timestamp" DESC, c."partition" DESC, c."offset" DESC, c.topic DESC) AS r
      FROM offer_outcomes o JOIN c ON c.key = encode(o.account_id) AND c."timestamp" <= o.offered_at)
SELECT offer_id, account_id, value, "timestamp", "partition", "offset" FROM f WHERE r = 1 AND value IS NOT NULL
"""
