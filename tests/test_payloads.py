"""Strict transaction payload reading, checked case by case and against Python's json."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.operators.transactions import instalment_candidates, parse_transactions

# Payloads made up for the test: (text, expected amount or None for a refused record).
CASES = [
    ('{"Amount":2001}', 2001),
    ('{ "x":1, "Amount":9999 } ', 9999),
    ('{"Amount":2000}', 2000),
    ('\n\t{"Amount":2002}\r\n', 2002),
    ('{"Amount":-5}', -5),
    ('{bad', None),
    ('{"Amount":2500.5}', None),
    ('{"Amount":1.0}', None),
    ('{"Amount":1e3}', None),
    ('{"Amount":"3000"}', None),
    ('{"Amount":null}', None),
    ('{}', None),
    ('[{"Amount":5000}]', None),
    ('{"Amount":1} trailing', None),
    ('{"Amount":1}]', None),
    ('{"Amount":1}}', None),
    ('{"Amount":1},{"b":2}', None),
    ('{"Amount":1}{"b":2}', None),
    ("{'Amount':1}", None),
    ('{"Amount":1,"Amount":2052}', 2052),
    ('{"Amount":"x","Amount":7}', 7),
    ('{"Amount":7,"Amount":"x"}', None),
    ('{"Amount":9223372036854775807}', 9223372036854775807),
    ('{"Amount":9223372036854775808}', None),
    ('{"Amount":007}', None),
    ('{"Amount":5,"a":NaN}', None),
    ('', None),
    ('   ', None),
    ('null', None),
    ('5', None),
    ('{"Amount":3000}\n', 3000),
    ('{"Amount":4,"AccountId":{"a":1,"a":2}}', 4),
    ('{"Amount":{"a":1,"a":2}}', None),
]


def _reference(raw):
    """Python's strict json as the brute-force definition of a valid payload."""
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    amount = obj.get("Amount")
    if type(amount) is not int or not -2**63 <= amount < 2**63:
        return None
    acct, name, t = obj.get("AccountId"), obj.get("AccountHolderName"), obj.get("transactionTime")
    return (amount, acct if isinstance(acct, str) else None, name if isinstance(name, str) else None,
            t if type(t) is int and -2**63 <= t < 2**63 else None)


def test_payload_cases(spark):
    rows = [(text.encode("utf-8"),) for text, _ in CASES] + [(b"\xff\xfe{", ), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    got = [r.amount if r.is_valid else None for r in parse_transactions(df).select("is_valid", "amount").collect()]
    assert got == [amount for _, amount in CASES] + [None, None]


def test_every_refusal_has_a_reason(spark):
    df = spark.createDataFrame([(t.encode(),) for t, _ in CASES], "value binary")
    parsed = parse_transactions(df)
    assert parsed.where(~F.col("is_valid") & F.col("reject_reason").isNull()).count() == 0
    assert parsed.where(F.col("is_valid") & F.col("reject_reason").isNotNull()).count() == 0


def test_candidates_keep_bytes_and_threshold_is_strict(spark):
    texts = ['{"Amount":2001}', '{"Amount":2000}', '{ "x":1, "Amount":9999 }']
    df = spark.createDataFrame([(b"k", t.encode()) for t in texts], "key binary, value binary")
    out = instalment_candidates(df).select("value", "amount").collect()
    assert sorted((bytes(r.value), r.amount) for r in out) == sorted(
        [(b'{"Amount":2001}', 2001), (b'{ "x":1, "Amount":9999 }', 9999)])


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_payloads_match_python_json(spark, data_root, table):
    path = f"{data_root}/{table}/card_txns.parquet"
    got = {(r.partition, r.offset): (r.amount, r.account_id, r.holder_name, r.transaction_time) if r.is_valid else None
           for r in parse_transactions(spark.read.parquet(path)).select(
               "partition", "offset", "is_valid", "amount", "account_id", "holder_name", "transaction_time").collect()}
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    mismatches = [(p, o) for p, o, v in zip(t["partition"], t["offset"], t["value"]) if got[(p, o)] != _reference(v)]
    assert mismatches == []


def test_a_repeated_key_inside_one_field_leaves_the_others(spark):
    text = '{"Amount":4,"AccountId":{"a":1,"a":2},"AccountHolderName":"Made Up","transactionTime":7}'
    row = parse_transactions(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert (row.is_valid, row.amount, row.account_id, row.holder_name, row.transaction_time) == (True, 4, None, "Made Up", 7)


def test_totals_beyond_64_bits(spark, scratch):
    from tributary.plans.cards import account_hourly_spend

    most = 2**63 - 1
    hour = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(key, f'{{"Amount":{amount}}}'.encode(), "cards", 0, i, hour) for i, (key, amount) in enumerate(
        [(b"a", most), (b"a", most), (b"b", most), (b"b", most), (b"b", -most)])]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
                          ).write.parquet(f"{scratch}/card_txns.parquet")
    got = {r.account_id: (r.n, r.total, r.avg_amount) for r in account_hourly_spend(spark, scratch).collect()}
    assert got == {"a": (2, None, most), "b": (3, most, most // 3)}
