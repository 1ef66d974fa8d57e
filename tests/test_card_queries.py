"""Card queries that read JSON payloads, against a pure-Python computation over the landing rows."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_payloads import _reference
from tributary.plans import audit, cards

HOUR = 3600


def _records(path):
    """One dict per record (landing copies removed), with the parsed payload or None."""
    t = pq.read_table(path).to_pylist()
    seen = {}
    for r in t:
        seen[(r["partition"], r["offset"])] = r
    out = []
    for r in seen.values():
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append({**r, "timestamp": ts, "parsed": _reference(r["value"])})
    return out


def _hour(ts):
    epoch = dt.datetime(1970, 1, 1)
    s = int((ts - epoch).total_seconds() // HOUR * HOUR)
    return epoch + dt.timedelta(seconds=s)


def _trunc_div(total, n):
    q = abs(total) // n
    return q if total >= 0 else -q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, _records(f"{base}/card_txns.parquet")


def test_transaction_ingest(spark, setup):
    base, recs = setup
    want = Counter((r["partition"], r["offset"], r["timestamp"], r["parsed"][1], r["parsed"][2], r["parsed"][0],
                    r["parsed"][3]) for r in recs if r["parsed"])
    got = Counter(tuple(x) for x in cards.transaction_ingest(spark, base).collect())
    assert got == want
    assert cards.transaction_rejects(spark, base).count() == sum(1 for r in recs if not r["parsed"])


def test_instalment_candidates(spark, setup):
    base, recs = setup
    want = Counter((r["partition"], r["offset"], r["key"], r["value"], r["timestamp"], r["parsed"][0])
                   for r in recs if r["parsed"] and r["parsed"][0] > 2000)
    got = Counter((x.source_partition, x.source_offset, bytes(x.key) if x.key is not None else None, bytes(x.value),
                   x.timestamp, x.amount) for x in cards.instalment_candidates(spark, base).collect())
    assert got == want


def test_account_hourly_spend_and_candidates_by_account(spark, setup):
    base, recs = setup
    spend = defaultdict(lambda: [0, 0])
    per_account = defaultdict(lambda: [0, 0, None])
    for r in recs:
        if not r["parsed"] or r["key"] is None:
            continue
        acct, amount = r["key"].decode(), r["parsed"][0]
        cell = spend[(acct, _hour(r["timestamp"]))]
        cell[0] += 1
        cell[1] += amount
        if amount > 2000:
            c = per_account[acct]
            c[0] += 1
            c[1] += amount
            c[2] = r["timestamp"] if c[2] is None else max(c[2], r["timestamp"])
    want = Counter((a, h, n, t, _trunc_div(t, n)) for (a, h), (n, t) in spend.items())
    assert Counter(tuple(x) for x in cards.account_hourly_spend(spark, base).collect()) == want
    want2 = Counter((a, n, t, last) for a, (n, t, last) in per_account.items())
    assert Counter(tuple(x) for x in cards.instalment_candidates_by_account(spark, base).collect()) == want2


def test_hourly_instalment_volume(spark, setup):
    base, recs = setup
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for r in recs:
        c = hours[_hour(r["timestamp"])]
        c[0] += 1
        if r["parsed"]:
            c[1] += 1
            if r["parsed"][0] > 2000:
                c[2] += 1
                c[3] += r["parsed"][0]
    want = Counter((h, *v) for h, v in hours.items())
    assert Counter(tuple(x) for x in cards.hourly_instalment_volume(spark, base).collect()) == want


def test_reject_summary_card_row(spark, setup):
    base, recs = setup
    row = [r for r in audit.reject_summary(spark, base).collect() if r.topic == "card-transactions"][0]
    valid = sum(1 for r in recs if r["parsed"])
    assert (row.records, row.valid, row.rejected) == (len(recs), valid, len(recs) - valid)


def test_unusual_transactions_equal_a_plain_count_of_each_history(spark, odd):
    week = dt.timedelta(days=7)
    records = [r for r in cards.valid_card_amounts(spark, odd, "topic").collect() if r.account is not None]
    by_account = defaultdict(list)
    for r in records:
        by_account[r.account].append(r)
    want = set()
    for r in records:
        history = [h.amount for h in by_account[r.account] if r.timestamp - week <= h.timestamp < r.timestamp]
        if len(history) >= 10 and r.amount * len(history) > 5 * sum(history):
            want.add((r.topic, r.partition, r.offset, r.account, r.timestamp, r.amount, len(history), sum(history)))
    got = [(*r[:7], int(r.prior_total)) for r in cards.unusual_transactions(spark, odd).collect()]
    assert want and len(got) == len(want) and set(got) == want
