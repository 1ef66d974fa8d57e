"""Batch jobs that store outputs: quarantine tables, keyed merges, day overwrites, ledger publishing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators.upserts import merge_latest, read_keyed_table
from tributary.plans import ledger, writers
from tributary.plans.staff import staff_directory_upsert


def test_transaction_ingest_splits_valid_and_quarantine(spark, odd, scratch):
    records = spark.read.parquet(f"{odd}/card_txns.parquet")
    writers.ingest_transactions(records, f"{scratch}/typed", f"{scratch}/quarantine")
    typed = spark.read.parquet(f"{scratch}/typed")
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    distinct = records.dropDuplicates(["topic", "partition", "offset"]).count()
    assert typed.count() + rejected.count() == distinct
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0


def test_merge_keeps_newest_and_is_idempotent(spark, scratch):
    t0 = dt.datetime(2025, 6, 1)
    table = f"{scratch}/dir"
    first = spark.createDataFrame([(1, "a", t0), (2, "b", t0)], "key long, name string, updated_at timestamp")
    merge_latest(first, table, ["key"], ["updated_at"], shards=4)
    second = spark.createDataFrame([(1, "old", t0 - dt.timedelta(days=1)), (2, "new", t0 + dt.timedelta(days=1)),
                                    (3, "c", t0)], "key long, name string, updated_at timestamp")
    merge_latest(second, table, ["key"], ["updated_at"], shards=4)
    merge_latest(second, table, ["key"], ["updated_at"], shards=4)
    got = {r.key: r.name for r in read_keyed_table(spark, table).collect()}
    assert got == {1: "a", 2: "new", 3: "c"}


def test_merge_deletes_with_tombstones(spark, scratch):
    t0 = dt.datetime(2025, 6, 1)
    table = f"{scratch}/acct"
    rows = spark.createDataFrame([("k1", b"v", t0), ("k2", b"w", t0)], "account_id string, value binary, ts timestamp")
    merge_latest(rows, table, ["account_id"], ["ts"], delete_when=F.col("value").isNull(), shards=1)
    gone = spark.createDataFrame([("k1", None, t0 + dt.timedelta(seconds=1))],
                                 "account_id string, value binary, ts timestamp")
    merge_latest(gone, table, ["account_id"], ["ts"], delete_when=F.col("value").isNull(), shards=1)
    assert [r.account_id for r in read_keyed_table(spark, table).collect()] == ["k2"]


def test_staff_directory_upsert_equals_query(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/staff_records.parquet")
    halves = records.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        writers.upsert_staff_directory(half, f"{scratch}/directory")
    got = read_keyed_table(spark, f"{scratch}/directory")
    want = staff_directory_upsert(spark, sf001)
    assert got.count() == want.count()
    assert {(r.key, r.updated_at) for r in got.collect()} == {(r.key, r.updated_at) for r in want.collect()}


def test_day_overwrite_replaces_only_touched_days(spark, sf001, scratch):
    ticks = spark.read.parquet(f"{sf001}/stock_ticks.parquet")
    table = f"{scratch}/windows"
    writers.recompute_tick_windows(ticks, ticks, table)
    before = spark.read.parquet(table).groupBy("day").count().collect()
    one_day = ticks.where(F.to_date("timestamp") == F.lit("2025-06-10"))
    writers.recompute_tick_windows(one_day, ticks, table)
    after = spark.read.parquet(table).groupBy("day").count().collect()
    assert sorted(before) == sorted(after)


def test_ledger_roundtrip(spark, sf001):
    out = ledger.transaction_roundtrip(spark, sf001).collect()
    entries = spark.read.parquet(f"{sf001}/ledger_entries.parquet").dropDuplicates(["entry_id"]).collect()
    want = sorted((e.account_id, json.dumps({"AccountId": e.account_id, "AccountHolderName": e.holder_name,
                                             "Amount": e.amount, "transactionTime": e.txn_time}, sort_keys=True))
                  for e in entries)
    got = sorted((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in out)
    assert got == want
    positions = [(r.partition, r.offset) for r in out]
    assert len(set(positions)) == len(positions)
    per_partition = {}
    for p, o in positions:
        per_partition.setdefault(p, []).append(o)
    assert all(sorted(v) == list(range(len(v))) for v in per_partition.values())


def test_ingest_writers_are_complete_and_rerunnable(spark, odd, scratch):
    from tributary.plans import employees, files, ticks
    ticks_in = spark.read.parquet(f"{odd}/stock_ticks.parquet")
    for _ in range(2):
        writers.ingest_ticks(ticks_in, f"{scratch}/ticks", f"{scratch}/ticks_q")
        writers.ingest_employee_lines(spark.read.parquet(f"{odd}/employee_lines.parquet"), f"{scratch}/emps",
                                      f"{scratch}/emps_q")
        writers.ingest_location_lines(spark.read.parquet(f"{odd}/location_lines.parquet"), f"{scratch}/locs",
                                      f"{scratch}/locs_q")
        writers.ingest_keyed_lines(files.source_files(spark, odd), f"{scratch}/kv", f"{scratch}/kv_q")
        writers.write_audit_lines(ticks_in, f"{scratch}/audit")
        writers.write_keyed_text(ticks_in, f"{scratch}/text")
        writers.append_line_records(files.source_files(spark, odd), f"{scratch}/lines")
    assert spark.read.parquet(f"{scratch}/ticks").count() == ticks.tick_ingest(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/ticks_q").count() == ticks.tick_rejects(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/emps").count() == employees.employee_ingest(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/emps_q").count() == employees.employee_ingest(spark, odd).where(
        "not is_valid").count()
    assert spark.read.parquet(f"{scratch}/locs").count() == employees.location_ingest(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/kv").count() == files.keyed_line_ingest(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/kv_q").count() == files.keyed_line_rejects(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/audit").count() == ticks.record_audit(spark, odd).count()
    assert spark.read.text(f"{scratch}/text").count() == ticks.keyed_text_sink(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/lines").count() == files.text_file_ingest(spark, odd).count()


def test_keyed_table_writers(spark, sf001, scratch):
    from tributary.plans import cards, employees
    locs = spark.read.parquet(f"{sf001}/location_lines.parquet")
    writers.upsert_location_table(locs, f"{scratch}/locs")
    got = {(r.loc_id, r.loc_name) for r in read_keyed_table(spark, f"{scratch}/locs").collect()}
    assert got == {(r.loc_id, r.loc_name) for r in employees.current_locations(spark, sf001).collect()}
    cards_in = spark.read.parquet(f"{sf001}/card_txns.parquet")
    writers.upsert_latest_transactions(cards_in, f"{scratch}/latest")
    got = {(r.account_id, r.offset) for r in read_keyed_table(spark, f"{scratch}/latest").collect()}
    assert got == {(r.account_id, r.offset) for r in cards.account_latest_transaction(spark, sf001).collect()}
    writers.merge_landing_into_log(cards_in, f"{scratch}/log")
    writers.merge_landing_into_log(cards_in, f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == cards.dedup_redelivered(spark, sf001).count()
    writers.publish_and_audit_ledger(spark, spark.read.parquet(f"{sf001}/ledger_entries.parquet"),
                                     f"{scratch}/topic", f"{scratch}/audit")
    assert spark.read.parquet(f"{scratch}/audit").count() == spark.read.parquet(f"{scratch}/topic").count()


def test_additive_merge_ignores_a_replayed_batch(spark, scratch):
    from tributary.operators.upserts import merge_add
    table = f"{scratch}/sums"
    first = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k string, n long, total long")
    merge_add(first, table, ["k"], ["n", "total"], batch_id=0, shards=2)
    second = spark.createDataFrame([("a", 3, 30), ("c", 1, 5)], "k string, n long, total long")
    changed = merge_add(second, table, ["k"], ["n", "total"], batch_id=1, shards=2)
    replay = merge_add(second, table, ["k"], ["n", "total"], batch_id=1, shards=2)
    got = {r.k: (r.n, r.total) for r in read_keyed_table(spark, table).collect()}
    assert got == {"a": (4, 40), "b": (2, 20), "c": (1, 5)}
    assert {r.k for r in changed.collect()} == {"a", "c"}
    assert {(r.k, r.n) for r in replay.collect()} == {("a", 4), ("c", 1)}


def test_merges_without_rows_leave_the_table(spark, scratch):
    from tributary.operators.upserts import merge_add
    kind = "k string, n long"
    none, one = spark.createDataFrame([], kind), spark.createDataFrame([("a", 1)], kind)
    for table, merge in ((f"{scratch}/sums", lambda rows, b: merge_add(rows, f"{scratch}/sums", ["k"], ["n"], batch_id=b)),
                         (f"{scratch}/latest", lambda rows, b: merge_latest(rows, f"{scratch}/latest", ["k"], ["n"]))):
        for batch_id, rows in enumerate((none, one, none, none)):
            merge(rows, batch_id)
            assert read_keyed_table(spark, table).count() == min(batch_id, 1)


def test_merge_touches_thousands_of_folders(spark, scratch):
    from tributary.sources.topics import touched_partitions
    rows = spark.range(40).selectExpr("id", "id % 20 AS block")
    rows.write.partitionBy("block").parquet(f"{scratch}/blocks")
    batch = spark.range(10, 5000).selectExpr("id AS block")
    found = touched_partitions(spark.read.parquet(f"{scratch}/blocks"), batch, ["block"])
    assert found.count() == 20
    assert "PartitionFilters: [" in found._jdf.queryExecution().toString()
