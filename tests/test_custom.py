"""User-code entry points against their built-in equivalents."""

from collections import Counter

from pyspark.sql import functions as F

from tributary.operators import custom
from tributary.operators import ticks as tk
from tributary.operators.transactions import instalment_candidates, with_account
from tributary.plans import custom as custom_plans
from tributary.plans.cards import card_landing
from tributary.plans.ticks import tick_records


def test_process_records_equals_column_expressions(spark, sf001):
    got = Counter(tuple(r) for r in custom_plans.process_records(spark, sf001).collect())
    cands = with_account(instalment_candidates(card_landing(spark, sf001))).distinct()
    tenures = F.explode(F.array(*[F.lit(m) for m in custom_plans.TENURE_MONTHS])).alias("tenure_months")
    plans = cands.select("partition", "offset", "account", "amount", tenures).select(
        "partition", "offset", "account", "amount", "tenure_months",
        F.ceil(F.col("amount") / F.col("tenure_months")).cast("long"))
    assert got == Counter(tuple(r) for r in plans.collect())


def test_record_code_may_emit_nothing_or_many(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "d")], "id long, text string")
    out = custom.process_records(df, lambda r: [{"id": r["id"], "word": w} for w in r["text"].split()],
                                 "id long, word string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b"), (1, "c"), (3, "d")]


def test_reducer_starts_from_first_value(spark, sf001):
    valid = tk.valid_ticks(tick_records(spark, sf001)).select("symbol", "price", *tk.TICK_ORDER)
    folded = custom.fold_by_key(valid, ["symbol"], tk.TICK_ORDER, "symbol string, window_start timestamp, "
                                "window_end timestamp, value int", reducer=max, value="price", window_seconds=3600)
    want = tk.with_window(valid, 3600).groupBy("symbol", "window_start").agg(F.max("price").alias("value"))
    assert Counter((r.symbol, r.window_start, r.value) for r in folded.collect()) == \
        Counter(tuple(r) for r in want.collect())


def test_map_values_accepts_any_column(spark):
    df = spark.createDataFrame([("k", "v", 0, 1)], "key string, value string, partition int, offset long")
    out = custom.map_values(df, value=F.upper("value"), key=F.concat("key", F.lit("!"))).first()
    assert (out.key, out.value, out.offset) == ("k!", "V", 1)


def test_record_code_keeps_large_integers_beside_nulls(spark):
    df = spark.createDataFrame([(1152921504606846977,), (None,)], "n long").coalesce(1)
    out = custom.process_records(df, lambda r: [r], "n long")
    assert {r.n for r in out.collect()} == {1152921504606846977, None}


def test_fold_leaves_out_null_keys(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (None, 4), (None, 5)], "k long, v long")
    out = custom.fold_by_key(df, ["k"], ["v"], "k long, value long", reducer=lambda a, b: a + b, value="v")
    assert [tuple(r) for r in out.collect()] == [(1, 5)]


def _add_to_runs(runs, record):
    return _join_runs(runs, [(record["place"], 1)])


def _join_runs(earlier, later):
    """Runs of equal places; the last earlier one and the first later one may be the same run."""
    if earlier and later and earlier[-1][0] == later[0][0]:
        return [*earlier[:-1], (later[0][0], earlier[-1][1] + later[0][1]), *later[1:]]
    return earlier + later


def test_merged_folds_of_a_frequent_key_equal_one_fold(spark):
    rows = spark.range(3000).selectExpr("IF(id % 10 = 0, 'rare', 'hot') AS who", "timestamp_seconds(id * 60) AS timestamp",
                                        "CAST(floor(id / 700) % 3 AS STRING) AS place")
    folds = [custom.fold_by_key(rows, ["who"], ["timestamp"], "who string, runs string", initializer=list, aggregator=_add_to_runs,
                                finish=lambda runs: {"runs": str(runs)}, merge=merge) for merge in (None, _join_runs)]
    one, merged = [sorted(tuple(r) for r in fold.collect()) for fold in folds]
    assert one == merged and len(one) == 2
    assert one[0][1] == "[('0', 630), ('1', 630), ('2', 630), ('0', 630), ('1', 180)]"
