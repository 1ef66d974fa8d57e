"""Credit limits and the accounts beyond them, on files and card records made up for the test."""

import datetime as dt

from tributary.plans.limits import accounts_over_limit, credit_limits
from tributary.schemas import BINARY_ENVELOPE

FILES = "path string, content string, modified timestamp"


def _at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def test_latest_limit_counts_and_other_lines_are_ignored(spark):
    files = spark.createDataFrame([
        ("inbox/file-source-b", "A:limit:5\nA:limit:7\nB:limit: 9\nC:Limit:1\n:limit:3", _at(6, 1)),
        ("inbox/file-source-a", "A:limit:1\nD:limit:9223372036854775808\nE:limit:009\nF:limit:1:2", _at(6, 1))], FILES)
    assert {tuple(r) for r in credit_limits(files).collect()} == {("A", 7), ("E", 9)}


def test_only_totals_above_the_limit_are_listed(spark, scratch):
    spark.createDataFrame([
        ("inbox/file-source-1", "A:limit:100\nB:limit:100\nC:limit:0", _at(6, 1)),
        ("inbox/deeper/file-source-2", "A:limit:1000", _at(6, 2))], FILES).write.parquet(f"{scratch}/source_files.parquet")
    amounts = [("A", 70, _at(6, 1)), ("A", 31, _at(6, 30)), ("A", 100, _at(7, 1)), ("B", 150, _at(6, 1)), ("B", -50, _at(6, 2)),
               ("Z", 999, _at(6, 3)), (None, 999, _at(6, 3))]
    rows = [{"key": key and key.encode(), "value": f'{{"Amount": {amount}}}'.encode(), "topic": "cards", "partition": 0,
             "offset": i, "timestamp": at} for i, (key, amount, at) in enumerate(amounts)]
    copies = rows + rows[:2]
    spark.createDataFrame([tuple(r[f.name] for f in BINARY_ENVELOPE) for r in copies], BINARY_ENVELOPE).write.parquet(
        f"{scratch}/card_txns.parquet")
    found = [(r.account_id, r.month, int(r.total), r.credit_limit) for r in accounts_over_limit(spark, scratch).collect()]
    assert found == [("A", dt.date(2025, 6, 1), 101, 100)]
