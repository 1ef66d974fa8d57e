"""Streaming jobs: stream equals batch, restarts neither lose nor double, late data, file selection."""

import datetime as dt
import glob
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from collections import Counter

from tests.compare import diff, duck_connection
from tributary.operators.transactions import instalment_candidates
from tributary.operators.upserts import read_keyed_table
from tributary.plans import staff
from tributary.sources.topics import distinct_records
from tributary.streaming import jobs, runner, sinks


def _write_landing_files(folder, table, pieces):
    """Write slices of ``table`` as separate files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def _finish(query):
    try:
        query.awaitTermination(600)
        assert query.exception() is None
    finally:
        query.stop()


def _card_slices(sf001):
    table = pq.read_table(f"{sf001}/card_txns.parquet")
    n = table.num_rows
    # Overlapping slices: rows near the cuts land twice, as re-deliveries do.
    return table, [table.slice(0, n // 3 + 50), table.slice(n // 3, n // 3 + 50), table.slice(2 * n // 3 - 20)]


def test_exactly_once_log_survives_restart(spark, sf001, scratch):
    table, slices = _card_slices(sf001)
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    _write_landing_files(landing, table, slices[:2])
    _finish(jobs.start_exactly_once_log(spark, landing, log, ckpt, schema=spark.read.parquet(
        f"{sf001}/card_txns.parquet").schema, available_now=True, max_files_per_trigger=1))
    _write_landing_files(landing, table, slices[2:] + [table.slice(100, 500)])
    _finish(jobs.start_exactly_once_log(spark, landing, log, ckpt, schema=spark.read.parquet(
        f"{sf001}/card_txns.parquet").schema, available_now=True, max_files_per_trigger=1))
    got = spark.read.parquet(log).select("key", "value", "topic", "partition", "offset", "timestamp")
    want = distinct_records(spark.read.parquet(f"{sf001}/card_txns.parquet"))
    assert _rows(got) == _rows(want)


def test_instalment_candidate_stream_equals_batch(spark, sf001, scratch):
    table, slices = _card_slices(sf001)
    landing = f"{scratch}/landing"
    _write_landing_files(landing, table, slices)
    out, rejects = f"{scratch}/out", f"{scratch}/rejects"
    _finish(jobs.start_instalment_candidates(spark, landing, out, rejects, f"{scratch}/ckpt", available_now=True))
    _finish(jobs.start_instalment_candidates(spark, landing, out, rejects, f"{scratch}/ckpt2", available_now=True))
    got = spark.read.parquet(out).select("partition", "offset", "key", "value", "amount")
    want = instalment_candidates(distinct_records(spark.read.parquet(f"{sf001}/card_txns.parquet"))).select(
        "partition", "offset", "key", "value", "amount")
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(rejects).where(F.col("reject_reason").isNull()).count() == 0


TICK_BASE = dt.datetime(2025, 6, 1)


def _tick_files(folder, ticks, first_offset=0):
    """One file per tick (price text, seconds after TICK_BASE), offsets counting from ``first_offset``."""
    epoch = TICK_BASE.replace(tzinfo=dt.timezone.utc)
    for i, (price, seconds) in enumerate(ticks, start=first_offset):
        t = pa.table({"key": ["A"], "value": [price], "topic": ["stock-ticks"],
                      "partition": pa.array([0], pa.int32()), "offset": pa.array([i], pa.int64()),
                      "timestamp": pa.array([epoch + dt.timedelta(seconds=seconds)], pa.timestamp("ms", tz="UTC"))})
        _write_landing_files(folder, None, [t])


def test_window_average_stream_revises_and_drops_late_ticks(spark, scratch):
    _tick_files(f"{scratch}/ticks", [("10", 0), ("30", 60), ("20", 5), ("1", 259200), ("1", 259201), ("99", 6)])
    stream = jobs.window_average_stream(spark, f"{scratch}/ticks", max_files_per_trigger=1)
    out = f"{scratch}/avg"
    runner.run_available(stream, f"{scratch}/ckpt", sinks.batch_overwriter(out), output_mode="update")
    changes = spark.read.parquet(out).orderBy("batch_id").collect()
    first_window = [r.avg_price for r in changes if r.window_start == TICK_BASE]
    assert first_window == [10, 15]
    assert all(r.total != 99 for r in changes)


def _text_files(folder, lines_per_file):
    epoch = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    offset = 0
    for lines in lines_per_file:
        n = len(lines)
        t = pa.table({"key": ["src"] * n, "value": lines, "topic": ["text-lines"] * n,
                      "partition": pa.array([0] * n, pa.int32()),
                      "offset": pa.array(range(offset, offset + n), pa.int64()),
                      "timestamp": pa.array([epoch] * n, pa.timestamp("ms", tz="UTC"))})
        offset += n
        _write_landing_files(folder, None, [t])


def test_word_count_changelog_and_snapshot(spark, scratch):
    _text_files(f"{scratch}/log", [["a b a"], ["a"]])
    tq, cq = jobs.start_word_count_changelog(spark, f"{scratch}/log", f"{scratch}/tokens", f"{scratch}/counts",
                                             f"{scratch}/ckpt", available_now=True, max_files_per_trigger=1)
    _finish(tq)
    _finish(cq)
    _finish(jobs.start_word_count_snapshots(spark, f"{scratch}/log", f"{scratch}/snap", f"{scratch}/ckpt-s",
                                            available_now=True, max_files_per_trigger=1))
    counts = spark.read.parquet(f"{scratch}/counts").orderBy("batch_id", "key").collect()
    assert [(r.key, r["count"]) for r in counts] == [("a", 2), ("b", 1), ("a", 3)]
    assert {bytes(r.value) for r in counts if r["count"] == 3} == {b"\x00" * 7 + b"\x03"}
    assert spark.read.parquet(f"{scratch}/tokens").count() == 4
    snap = {r.word: r["count"] for r in spark.read.parquet(f"{scratch}/snap").collect()}
    assert snap == {"a": "3", "b": "1"}


def test_file_relay_reads_matching_top_level_files_once(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(f"{inbox}/sub")
    files = {"file-source-1": "a:1\nb:2\n", "file-source.txt": "x\r\n\r\ny", "file-source-1.done": "no\n",
             "file-source-undone": "no\n", "other.txt": "no\n", "sub/file-source-2": "no\n"}
    for name, content in files.items():
        with open(f"{inbox}/{name}", "w", newline="") as fh:
            fh.write(content)
    topic, sink = f"{scratch}/topic", f"{scratch}/sink"
    _finish(jobs.start_file_relay(spark, inbox, topic, f"{scratch}/ckpt", available_now=True))
    _finish(jobs.start_file_relay(spark, inbox, topic, f"{scratch}/ckpt", available_now=True))
    rows = sorted((r.file_name, r.line_no, r.value) for r in spark.read.parquet(topic).collect())
    assert rows == [("file-source-1", 1, "a:1"), ("file-source-1", 2, "b:2"), ("file-source.txt", 1, "x"),
                    ("file-source.txt", 2, ""), ("file-source.txt", 3, "y")]
    _finish(jobs.start_keyed_text_sink(spark, topic, sink, f"{scratch}/ckpt-sink", available_now=True))
    lines = sorted(r.value for r in spark.read.text(sink).collect())
    assert lines == sorted(["null:a:1", "null:b:2", "null:x", "null:", "null:y"])


def test_latest_transactions_stream_passes_deletions(spark, scratch):
    epoch = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    batches = [[("k1", b"v1", 0), ("k2", b"v2", 1)], [("k1", None, 2)], [("k2", b"v3", 3)]]
    offset = 0
    for batch in batches:
        t = pa.table({"key": pa.array([k.encode() for k, _, _ in batch], pa.binary()),
                      "value": pa.array([v for _, v, _ in batch], pa.binary()),
                      "topic": ["card-transactions"] * len(batch),
                      "partition": pa.array([0] * len(batch), pa.int32()),
                      "offset": pa.array([o for _, _, o in batch], pa.int64()),
                      "timestamp": pa.array([epoch + dt.timedelta(seconds=o) for _, _, o in batch],
                                            pa.timestamp("ms", tz="UTC"))})
        _write_landing_files(f"{scratch}/log", None, [t])
    _finish(jobs.start_latest_transactions(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/changes",
                                           f"{scratch}/ckpt", available_now=True, max_files_per_trigger=1))
    table = {r.account_id: bytes(r.value) for r in read_keyed_table(spark, f"{scratch}/table").collect()}
    assert table == {"k2": b"v3"}
    changes = [(r.account_id, r.value) for r in spark.read.parquet(f"{scratch}/changes").orderBy("batch_id").collect()]
    assert ("k1", None) in changes


def test_window_state_survives_restart(spark, scratch):
    ticks = [("10", 0), ("30", 60), ("20", 5), ("5", 61), ("7", 62)]
    _tick_files(f"{scratch}/ticks", ticks[:3])
    # A re-delivered copy of the first tick (same partition and offset) counts once.
    _tick_files(f"{scratch}/ticks", ticks[:1])
    out, ckpt = f"{scratch}/avg", f"{scratch}/ckpt"
    runner.run_available(jobs.window_average_stream(spark, f"{scratch}/ticks", max_files_per_trigger=1), ckpt,
                         sinks.batch_overwriter(out), output_mode="update")
    _tick_files(f"{scratch}/ticks", ticks[3:], first_offset=3)
    runner.run_available(jobs.window_average_stream(spark, f"{scratch}/ticks", max_files_per_trigger=1), ckpt,
                         sinks.batch_overwriter(out), output_mode="update")
    changes = spark.read.parquet(out).orderBy("batch_id").collect()
    last = {}
    for r in changes:
        last[r.window_start] = (r.n, r.total, r.avg_price)
    assert last == {TICK_BASE: (2, 30, 15), TICK_BASE + dt.timedelta(minutes=1): (3, 42, 14)}


def _line_files(folder, topic, rows_per_file):
    epoch = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    for rows in rows_per_file:
        t = pa.table({"key": pa.array([None] * len(rows), pa.string()), "value": [v for _, _, v in rows],
                      "topic": [topic] * len(rows), "partition": pa.array([0] * len(rows), pa.int32()),
                      "offset": pa.array([o for _, o, _ in rows], pa.int64()),
                      "timestamp": pa.array([epoch + dt.timedelta(seconds=s) for s, _, _ in rows],
                                            pa.timestamp("ms", tz="UTC"))})
        _write_landing_files(folder, None, [t])


def test_live_join_takes_the_name_of_the_time(spark, scratch):
    # Batch 1: a location and an employee; batch 2: a rename, then an employee
    # stamped before the rename but arriving after it, and a later employee.
    _line_files(f"{scratch}/locs", "locations", [[(2, 0, "1,Oslo")], [(4, 1, "1,Lima")]])
    _line_files(f"{scratch}/emps", "employees", [[(1, 0, "Ann,Lee,1"), (3, 1, "Bo,Kim,1")],
                                                 [(3, 2, "Cy,Roy,1"), (5, 3, "Di,Fox,1")]])
    out = f"{scratch}/joined"
    _finish(jobs.start_live_join(spark, f"{scratch}/emps", f"{scratch}/locs", out, f"{scratch}/ckpt", available_now=True,
                                 max_files_per_trigger=1))
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ["Fox:Di:Lima", "Kim:Bo:Oslo", "Roy:Cy:Oslo"]


def test_location_table_stream_equals_batch(spark, sf001, scratch):
    from tributary.plans.employees import current_locations
    table = pq.read_table(f"{sf001}/location_lines.parquet")
    n = table.num_rows
    _write_landing_files(f"{scratch}/log", table, [table.slice(0, n // 2), table.slice(n // 2)])
    _finish(jobs.start_location_table(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/changes",
                                      f"{scratch}/ckpt", available_now=True, max_files_per_trigger=1))
    got = _rows(read_keyed_table(spark, f"{scratch}/table").select("loc_id", "loc_name", "updated_at", "versions"))
    assert got == _rows(current_locations(spark, sf001))


def test_account_count_changelog_ends_at_counts(spark, sf001, scratch):
    from tributary.plans.cards import account_transaction_counts
    table = pq.read_table(f"{sf001}/card_txns.parquet")
    n = table.num_rows
    log = f"{scratch}/log"
    _finish(jobs.start_exactly_once_log(spark, f"{sf001}/card_txns.parquet", log, f"{scratch}/ckpt-log",
                                        schema=spark.read.parquet(f"{sf001}/card_txns.parquet").schema,
                                        available_now=True))
    _finish(jobs.start_account_counts(spark, log, f"{scratch}/changes", f"{scratch}/ckpt", available_now=True))
    changes = spark.read.parquet(f"{scratch}/changes")
    final = changes.groupBy("account_id").agg(F.max("records").alias("records"))
    assert _rows(final) == _rows(account_transaction_counts(spark, sf001))
    assert n > 0


def _wait_for(condition, seconds=90):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end
        time.sleep(0.5)


def test_all_counts_appear_again_without_input(spark, scratch):
    _text_files(f"{scratch}/log", [["a b a"]])
    topic = f"{scratch}/topic"
    query = jobs.start_word_count_snapshots(spark, f"{scratch}/log", f"{scratch}/snap", f"{scratch}/ckpt",
                                            interval="1 second", topic=topic)
    try:
        _wait_for(lambda: len(glob.glob(f"{topic}/batch_id=*/*.parquet")) and len(query.recentProgress) > 3)
    finally:
        query.stop()
    snapshots = spark.read.parquet(topic).groupBy("batch_id").agg(F.sort_array(F.collect_list(F.concat("word", "count"))).alias("all"))
    found = [tuple(row["all"]) for row in snapshots.collect()]
    assert len(found) >= 2 and set(found) == {("a2", "b1")}


def test_silence_alerts_come_without_input_and_late_ticks_withdraw_them(spark, scratch):
    started = int(time.time()) - TICK_BASE.replace(tzinfo=dt.timezone.utc).timestamp()
    _tick_files(f"{scratch}/log", [("1", started - 100)])
    alerts = f"{scratch}/alerts"
    query = jobs.start_silence_alerts(spark, f"{scratch}/log", alerts, f"{scratch}/ckpt", quiet="30 seconds", interval="1 second")

    def told():
        if not glob.glob(f"{alerts}/batch_id=*/*.parquet"):
            return []
        return [(r.status, int((r.silent_from - TICK_BASE).total_seconds() - started)) for r in
                spark.read.parquet(alerts).orderBy("batch_id", "silent_from").collect()]

    try:
        _wait_for(lambda: told() == [("silent", -100)])
        _tick_files(f"{scratch}/log", [("1", started - 80)], first_offset=1)
        _wait_for(lambda: len(told()) == 3)
        _tick_files(f"{scratch}/log", [("1", started - 40)], first_offset=2)
        _wait_for(lambda: len(told()) == 5)
    finally:
        query.stop()
    assert told() == [("silent", -100), ("withdrawn", -100), ("silent", -80), ("over", -80), ("silent", -40)]


def test_live_join_goes_on_after_restart(spark, scratch):
    _line_files(f"{scratch}/locs", "locations", [[(2, 0, "7,Oslo")]])
    _line_files(f"{scratch}/emps", "employees", [[(3, 0, "Bo,Kim,7")]])
    out, ckpt = f"{scratch}/joined", f"{scratch}/ckpt"
    _finish(jobs.start_live_join(spark, f"{scratch}/emps", f"{scratch}/locs", out, ckpt, available_now=True))
    _line_files(f"{scratch}/emps", "employees", [[(9, 1, "Cy,Roy,7")]])
    _finish(jobs.start_live_join(spark, f"{scratch}/emps", f"{scratch}/locs", out, ckpt, available_now=True))
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["Kim:Bo:Oslo", "Roy:Cy:Oslo"]


def test_running_count_stream_equals_batch_when_batches_follow_time(spark, sf001, scratch):
    from tributary.plans.text import word_running_counts
    # The stream reads an exactly-once log: one row per record, here in time order.
    frame = pq.read_table(f"{sf001}/text_lines.parquet").to_pandas().drop_duplicates(["partition", "offset"])
    frame = frame.sort_values(["timestamp", "partition", "offset"])
    ordered = pa.Table.from_pandas(frame, preserve_index=False)
    n = ordered.num_rows
    _write_landing_files(f"{scratch}/log", ordered, [ordered.slice(0, n // 2), ordered.slice(n // 2)])
    out = f"{scratch}/counts"
    runner.run_available(jobs.running_count_stream(spark, f"{scratch}/log", max_files_per_trigger=1),
                         f"{scratch}/ckpt", sinks.batch_overwriter(out))
    got = _rows(spark.read.parquet(out).select("partition", "offset", "pos", "token", "running_count"))
    assert got == _rows(word_running_counts(spark, sf001))


def test_stream_time_window_averages_equal_batch(spark, sf001, scratch):
    from tributary.plans.ticks import stock_window_average
    frame = pq.read_table(f"{sf001}/stock_ticks.parquet").to_pandas()
    frame["_third"] = frame.groupby("partition")["offset"].rank(method="dense", pct=True).mul(3).clip(upper=2.999) // 1
    # Each file holds the next third of every partition's offsets, plus copies of a few earlier rows.
    pieces = []
    for third in range(3):
        part = frame[frame["_third"] == third].drop(columns="_third")
        if third:
            part = pd.concat([part, frame[frame["_third"] == third - 1].drop(columns="_third").head(20)])
        pieces.append(pa.Table.from_pandas(part, preserve_index=False))
    _write_landing_files(f"{scratch}/landing", None, pieces)
    args = (spark, f"{scratch}/landing", f"{scratch}/avg", f"{scratch}/changes", f"{scratch}/log",
            f"{scratch}/times", f"{scratch}/ckpt")
    _finish(jobs.start_window_averages_by_stream_time(*args, available_now=True, max_files_per_trigger=1))
    got = read_keyed_table(spark, f"{scratch}/avg").select(
        "symbol", "window_start", "window_end", "n", "total", F.expr("total div n").alias("avg_price"))
    assert _rows(got) == _rows(stock_window_average(spark, sf001))


def test_window_job_may_stop_after_any_write(spark, scratch, monkeypatch):
    day = 86400
    # Made-up prices: an unreadable one, a day without a kept tick, a late tick and a copy of the first.
    _tick_files(f"{scratch}/landing", [("10", 0), ("x", 5)])
    _tick_files(f"{scratch}/landing", [("x", day), ("20", day + 1), ("30", 6), ("40", 3 * day), ("99", 7)], first_offset=2)
    _tick_files(f"{scratch}/landing", [("10", 0)])
    args = (spark, f"{scratch}/landing", f"{scratch}/avg", f"{scratch}/changes", f"{scratch}/counted", f"{scratch}/times",
            f"{scratch}/ckpt")
    write, start, at, stops = DataFrameWriter.parquet, runner.start, {}, set()

    def start_noting_batches(stream, checkpoint, batch_fn, **options):
        def noted(batch, batch_id):
            at.update(batch=batch_id, writes=0)
            batch_fn(batch, batch_id)
        return start(stream, checkpoint, noted, **options)

    def write_and_stop(self, *to, **options):
        write(self, *to, **options)
        at["writes"] += 1
        if (at["batch"], at["writes"]) not in stops:
            stops.add((at["batch"], at["writes"]))
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_stop)
    monkeypatch.setattr(runner, "start", start_noting_batches)
    for _ in range(30):
        try:
            runner.finish(jobs.start_window_averages_by_stream_time(*args, available_now=True, max_files_per_trigger=3))
            break
        except StreamingQueryException as stopped:
            assert "stopped by the test" in str(stopped)
    assert {batch for batch, _ in stops} == {0, 1, 2} and len(stops) == 5 + 5 + 4
    changes = [(str(r.batch_date)[5:], r.window_start.strftime("%d %H:%M"), r.n, r.total) for r in spark.read.parquet(
        f"{scratch}/changes").collect()]
    assert sorted(changes) == [("06-01", "01 00:00", 1, 10), ("06-02", "01 00:00", 2, 40), ("06-02", "02 00:00", 1, 20),
                               ("06-04", "04 00:00", 1, 40)]
    assert {(r.n, r.total) for r in read_keyed_table(spark, f"{scratch}/avg").collect()} == {(2, 40), (1, 20), (1, 40)}


def test_line_reader_numbers_lines_across_splits(spark, scratch):
    from tributary.sources.files import lines_of_files, read_text_files, read_text_lines
    folder = f"{scratch}/files"
    os.makedirs(folder)
    # Made-up file contents with every kind of line break, blank lines and a long file that spans many splits.
    contents = {"a.txt": "one\r\ntwo\rthree\n\nfive", "b.txt": "", "c.txt": "x\n",
                "big.txt": "".join(f"line {i}{'  pad' * (i % 7)}\n" for i in range(3000))}
    for name, text in contents.items():
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_text_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        got = _rows(split.select("path", "line_no", "value"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    whole = _rows(lines_of_files(read_text_files(spark, folder)).select("path", "line_no", "value"))
    assert got == whole
    assert sum(got.values()) == 5 + 0 + 1 + 3000


def test_word_counter_state_survives_restart(spark, scratch):
    _text_files(f"{scratch}/log", [["a b a"]])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    runner.run_available(jobs.word_counter_stream(spark, f"{scratch}/log"), ckpt, sinks.batch_overwriter(out),
                         output_mode="update")
    epoch = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    later = pa.table({"key": ["src"], "value": ["a c"], "topic": ["text-lines"], "partition": pa.array([0], pa.int32()),
                      "offset": pa.array([1], pa.int64()),
                      "timestamp": pa.array([epoch], pa.timestamp("ms", tz="UTC"))})
    _write_landing_files(f"{scratch}/log", None, [later])
    runner.run_available(jobs.word_counter_stream(spark, f"{scratch}/log"), ckpt, sinks.batch_overwriter(out),
                         output_mode="update")
    rows = sorted((r.batch_id, r.word, r["count"]) for r in spark.read.parquet(out).collect())
    assert rows == [(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "c", 1)]


def test_staff_changes_resume_and_correct_updates_that_arrive_out_of_order(spark, odd, scratch):
    table = pq.read_table(f"{odd}/staff_records.parquet").sort_by([("firstName", "ascending"), ("updated_at", "descending")])
    third = table.num_rows // 3
    landing, topic = f"{scratch}/landing", f"{scratch}/topic"
    for pieces in ([table.slice(0, third), table.slice(third - 20, third)], [table.slice(2 * third - 20)]):
        _write_landing_files(landing, table, pieces)
        for query in jobs.start_staff_publication(spark, landing, topic, f"{scratch}/rejected", f"{scratch}/publication",
                                                  available_now=True, max_files_per_trigger=1):
            _finish(query)
        _finish(jobs.start_staff_changes(spark, topic, f"{scratch}/updates", f"{scratch}/changes", f"{scratch}/reader",
                                         available_now=True, max_files_per_trigger=1))
    changes = spark.read.parquet(f"{scratch}/changes")
    assert changes.select("batch_id").distinct().count() >= 3
    assert diff(staff.current_changes(changes), duck_connection(odd), staff.FIELD_CHANGES_SQL) is None
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() > 0 and rejected.where("reject_reason IS NULL").count() == 0
