"""Approximate queries against exact answers computed by brute force."""

import pytest

from pyspark.sql import functions as F

from tributary.operators.sketches import heavy_hitters
from tributary.operators.transactions import parse_transactions
from tributary.plans import cards, text
from tributary.sources.topics import distinct_records


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_accounts_within_five_percent(spark, base):
    exact = {r.h: (r.records, r.accounts) for r in (
        distinct_records(spark.read.parquet(f"{base}/card_txns.parquet")).where(F.col("key").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("h"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("accounts")).collect())}
    got = cards.approx_distinct_accounts_hourly(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        records, accounts = exact[r.hour_start]
        assert r.records == records and r.accounts <= records
        assert abs(r.accounts - accounts) <= 0.05 * accounts


def test_amount_quantile_ranks(spark, base):
    valid = parse_transactions(distinct_records(spark.read.parquet(f"{base}/card_txns.parquet")), full=False)
    amounts = {}
    for r in valid.where("is_valid").select(F.to_date("timestamp").alias("d"), "amount").collect():
        amounts.setdefault(r.d, []).append(r.amount)
    for r in cards.approx_amount_quantiles(spark, base).collect():
        xs = sorted(amounts[r.day])
        n = len(xs)
        assert r.n == n
        for value, q in ((r.p50, 0.5), (r.p95, 0.95)):
            lo = xs.index(value)
            hi = n - 1 - xs[::-1].index(value)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_heavy_accounts_bounds(spark, base):
    keyed = distinct_records(spark.read.parquet(f"{base}/card_txns.parquet")).where(F.col("key").isNotNull())
    exact = {r.a: r.c for r in keyed.groupBy(F.col("key").cast("string").alias("a")).agg(
        F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r.account_id: r.records for r in cards.approx_heavy_accounts(spark, base).collect()}
    for acct, c in exact.items():
        if c >= 0.01 * n:
            assert acct in got
    for acct, est in got.items():
        assert exact[acct] >= 0.008 * n
        assert abs(est - exact[acct]) <= 0.001 * n


def test_heavy_hitters_with_one_hot_key(spark):
    rows = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(7000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r.item: r.cnt for r in heavy_hitters(df, "item", support=0.01, k=200).collect()}
    assert "hot" in got and 3000 - 10000 / 201 <= got["hot"] <= 3000
    assert all(k == "hot" or c >= (0.01 - 1 / 201) * 10000 for k, c in got.items())


def test_vocabulary_within_three_percent(spark, base):
    lines = distinct_records(spark.read.parquet(f"{base}/text_lines.parquet")).where(F.col("value").isNotNull())
    words = F.regexp_extract_all("value", F.lit("[A-Za-z0-9_]+"), 0)
    occ = lines.select(F.col("key").alias("source"), F.explode(words).alias("w"))
    exact = {r.source: r.d for r in occ.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count_distinct("w").alias("d")).collect()}
    exact[None] = occ.select("w").distinct().count()
    got = {r.source: r for r in text.approx_vocabulary_size(spark, base).collect()}
    assert set(got) == set(exact)
    assert got[None].lines == lines.count()
    for source, d in exact.items():
        assert abs(got[source].distinct_words - d) <= 0.03 * d
        assert got[source].distinct_words <= got[source].words


def test_top_words_bounds(spark, base):
    lines = distinct_records(spark.read.parquet(f"{base}/text_lines.parquet")).where(F.col("value").isNotNull())
    occ = lines.select(F.explode(F.regexp_extract_all("value", F.lit("[A-Za-z0-9_]+"), 0)).alias("w"))
    exact = {r.w: r.c for r in occ.groupBy("w").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r.word: r["count"] for r in text.approx_top_words(spark, base).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.004 * n and abs(est - exact[w]) <= 0.0005 * n
