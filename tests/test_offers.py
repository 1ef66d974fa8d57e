"""Offer features against a brute-force range join, the model's held-out AUC and k-means convergence."""

import math

import pytest
from pyspark.sql import functions as F

from tributary.operators.asof import prior_activity
from tributary.plans import offers


def _brute_force(facts, events):
    j = facts.join(events, (facts.account_id == events.account_id) & (events.timestamp < facts.offered_at), "left")
    return j.groupBy("offer_id").agg(
        F.count(events.txns).alias("prior_txns"),
        F.coalesce(F.sum(events.candidates), F.lit(0)).alias("prior_candidates"),
        F.coalesce(F.sum(events.total), F.lit(0)).alias("prior_total"), F.max(events.timestamp).alias("last_txn_time"))


def test_offers_with_transactions_matches_range_join(spark, sf001):
    got = {tuple(r) for r in offers.offers_with_transactions(spark, sf001).collect()}
    facts = offers.offers(spark, sf001)
    want = {tuple(r) for r in _brute_force(facts, offers._card_events(spark, sf001)).select(
        "offer_id", "prior_txns", "prior_candidates", "prior_total", "last_txn_time").collect()}
    assert got == want


def test_prior_activity_ties_and_buckets(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 6, 1, 12, 0, 0)
    s = dt.timedelta(milliseconds=1)
    facts = spark.createDataFrame([(1, "a", t0), (2, "a", t0 + 1500 * s), (3, "b", t0)],
                                  "offer_id long, account_id string, offered_at timestamp")
    events = spark.createDataFrame([("a", t0 - s, 1, 10), ("a", t0, 1, 20), ("a", t0 + 1499 * s, 1, 30),
                                    ("a", t0 + 1500 * s, 1, 40), ("c", t0 - s, 1, 50)],
                                   "account_id string, timestamp timestamp, txns int, total long")
    out = {r.offer_id: (r.prior_txns, r.prior_total, r.prior_last) for r in
           prior_activity(facts, events, "account_id", ["txns", "total"], fact_ts="offered_at").collect()}
    assert out == {1: (1, 10, t0 - s), 2: (3, 60, t0 + 1499 * s), 3: (0, 0, None)}


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("table", ["sf0.01"])
def test_acceptance_model_held_out_auc(spark, data_root, table, scratch):
    base = f"{data_root}/{table}"
    scores = offers.instalment_acceptance_model(spark, base, model_path=f"{scratch}/model")
    held = offers.offers(spark, base).where((F.pmod("offer_id", F.lit(5)) == 0) & F.col("accepted").isNotNull())
    pairs = [(r.score, r.accepted) for r in scores.join(held, "offer_id").collect()]
    assert scores.count() == offers.offers(spark, base).count()
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert _auc(pairs) >= (0.66 if len(pairs) >= 1000 else 0.58)


def test_segments_are_a_converged_partition(spark, sf001):
    rows = offers.account_spend_segments(spark, sf001).collect()
    segs = {}
    for r in rows:
        segs.setdefault(r.segment, []).append(r)
    assert sorted(segs) == [0, 1, 2, 3]
    centres = {}
    for s, members in segs.items():
        m1 = sum(r.x1 for r in members) / len(members)
        m2 = sum(r.x2 for r in members) / len(members)
        assert math.isclose(members[0].c1, m1, rel_tol=1e-6) and math.isclose(members[0].c2, m2, rel_tol=1e-6)
        centres[s] = (members[0].c1, members[0].c2)
    for r in rows:
        own = (r.x1 - r.c1) ** 2 + (r.x2 - r.c2) ** 2
        assert all(own <= (r.x1 - c[0]) ** 2 + (r.x2 - c[1]) ** 2 + 1e-9 for c in centres.values())
