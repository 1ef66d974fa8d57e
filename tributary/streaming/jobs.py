"""The streaming jobs.  Each ``start_*`` returns a running ``StreamingQuery``.

Landings are at-least-once, so jobs that must count each record once read the
exactly-once log written by :func:`start_exactly_once_log` rather than the raw
landing; the log job removes copies by merging each micro-batch into the log
table (no unbounded de-duplication state).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tributary.functions.codec import long_to_bytes, printable
from tributary.functions.time import parse_duration, utc_date
from tributary.operators import ticks as tk
from tributary.operators.lines import employees_at_locations, parse_employees, parse_locations
from tributary.operators.scans import running_max_before
from tributary.operators.staff import EMPLOYEE_COLUMNS, changed_fields, conform, merged_ranges, value_ranges
from tributary.operators.transactions import INSTALMENT_THRESHOLD, parse_transactions
from tributary.operators.upserts import merge_add, merge_latest
from tributary.operators.words import token_occurrences
from tributary.schemas import BINARY_ENVELOPE, EMPLOYEE_UPDATE, TEXT_ENVELOPE
from tributary.sources.avro import EMPLOYEE_UPDATE_SCHEMA, read_avro_stream, start_avro_sink
from tributary.sources.files import DONE_SUFFIX, SOURCE_PREFIX, file_name, lines_of_files, read_text_files_stream
from tributary.sources.topics import (RECORD_ID, append_new_records, read_topic_stream, rows_before_batch, touched_partitions,
                                      with_offset_block)
from tributary.session import ship_package, use_rocksdb_state
from tributary.streaming import runner, sinks
from tributary.streaming.stateful import (RUNNING_COUNT_OUTPUT, RUNNING_COUNT_STATE, SILENCE_OUTPUT, WORD_COUNTER_OUTPUT,
                                          SilenceWatcher, WordCounter, running_count_step)


def start_exactly_once_log(spark: SparkSession, landing: str, log_table: str, checkpoint: str,
                           schema: StructType = BINARY_ENVELOPE, available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mirror a landing into a log table holding each (topic, partition, offset) once.

    The log is partitioned by topic partition and offset block; each batch is
    merged with an anti-join against only the blocks it touches.
    """
    stream = read_topic_stream(spark, landing, schema, max_files_per_trigger)
    return runner.start(stream, checkpoint, sinks.log_appender(log_table), available_now=available_now,
                        name="exactly_once_log")


def start_instalment_candidates(spark: SparkSession, landing: str, out_table: str, quarantine_table: str,
                                checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Forward transactions above the threshold, bytes unchanged; quarantine unreadable ones.

    Both outputs are merged by record id, so a replayed batch adds nothing.
    """
    stream = read_topic_stream(spark, landing, BINARY_ENVELOPE)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transactions(with_offset_block(batch), full=False).persist()
        try:
            cands = parsed.where(F.col("is_valid") & (F.col("amount") > INSTALMENT_THRESHOLD)).drop("is_valid", "reject_reason")
            append_new_records(cands, out_table, ["topic", "partition", "offset"], ["partition", "offset_block"])
            rejects = parsed.where(~F.col("is_valid")).select(
                "topic", "partition", "offset", "offset_block", "timestamp",
                F.col("value").alias("raw_value"), "reject_reason")
            append_new_records(rejects, quarantine_table, ["topic", "partition", "offset"],
                               ["partition", "offset_block"])
        finally:
            parsed.unpersist()

    return runner.start(stream, checkpoint, write, available_now=available_now, name="instalment_candidates")


def window_average_stream(spark: SparkSession, landing: str, window: str = "1 minute",
                          lateness: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per symbol and window: n, total and truncated average, revised by late ticks
    until the event-time watermark (greatest time seen minus ``lateness``) passes.

    Landing copies share their record time, so de-duplicating by record id
    within the same watermark counts each tick once with bounded state.
    """
    seconds = parse_duration(window)
    landed = read_topic_stream(spark, landing, TEXT_ENVELOPE, max_files_per_trigger)
    ticks = (tk.valid_ticks(landed).withWatermark("timestamp", lateness)
             .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    agg = (ticks.groupBy("symbol", F.window("timestamp", f"{seconds} seconds").alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("long")).alias("total")))
    return agg.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "total", F.expr("total div n").alias("avg_price"))


def start_window_averages_by_stream_time(spark: SparkSession, landings: str | list[str], out_table: str, changelog: str,
                                         counted: str, stream_times: str, checkpoint: str,
                                         window: str = "1 minute", grace: str = "1 day", available_now: bool = False,
                                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Window averages with lateness judged per topic partition, as the batch query defines it.

    Several topics make one stream.  A tick is dropped when its window ended more than ``grace`` before the greatest
    record time at a smaller offset in its partition.  Its delivery day is that of the greatest record time up to it.
    ``changelog`` gets a row for each delivery day and window with a kept tick: the window's count, total and average by
    the end of that day.  ``out_table`` is the keyed table of final averages, ``counted`` names the records seen so far,
    and ``stream_times`` has the greatest record times.

    Each batch reads only what earlier batches wrote and puts its own output in a place of its own, so it may stop between
    any two writes and run again.  Records of a partition are assumed to arrive in offset order across batches, as a
    topic consumer delivers them, and whole delivery days together; a day that is split over batches gives rows in each.
    """
    seconds, grace_seconds = parse_duration(window), parse_duration(grace)
    streams = [read_topic_stream(spark, path, TEXT_ENVELOPE, max_files_per_trigger)
               for path in ([landings] if isinstance(landings, str) else landings)]
    write_changes, write_times = sinks.batch_overwriter(changelog), sinks.batch_overwriter(stream_times)
    blocks, key = ["topic", "partition", "offset_block"], ["symbol", "window_start", "window_end"]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ids = with_offset_block(batch).select(*blocks, "offset")
        seen = touched_partitions(rows_before_batch(session, counted, ids.schema, batch_id), ids, blocks)
        fresh = with_offset_block(batch.dropDuplicates(RECORD_ID)).join(seen, [*blocks, "offset"], "left_anti")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            maxima = fresh.groupBy("topic", "partition").agg(F.max("timestamp").alias("max_ts"))
            carry = rows_before_batch(session, stream_times, maxima.schema, batch_id).groupBy("topic", "partition").agg(
                F.max("max_ts").alias("_before"))
            timed = running_max_before(fresh, "timestamp", "_within", ["topic", "partition"]).join(
                carry, ["topic", "partition"], "left").withColumn("stream_time", F.greatest("_within", "_before"))
            kept = tk.valid_ticks(tk.with_window(timed, seconds)).where(~tk.too_late(grace_seconds=grace_seconds))
            daily = kept.groupBy(*key, utc_date(F.greatest("stream_time", "timestamp")).alias("batch_date")).agg(
                F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("long")).alias("total")).persist()
            increments = daily.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            final = merge_add(increments, out_table, key, ["n", "total"], batch_id, part=utc_date("window_start").cast("string"))
            later = Window.partitionBy(*key).orderBy(F.desc("batch_date")).rowsBetween(Window.unboundedPreceding, -1)
            after = [F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"_{c}") for c in ("n", "total")]
            revisions = daily.select(*key, "batch_date", *after).join(final, key).select(
                "batch_date", *key, (F.col("n") - F.col("_n")).alias("n"), (F.col("total") - F.col("_total")).alias("total"))
            write_changes(revisions.withColumn("avg_price", F.expr("total div n")), batch_id)
            write_times(maxima, batch_id)
            sinks.batch_overwriter(counted, by=blocks)(fresh.select(*blocks, "offset"), batch_id)
            daily.unpersist()
        finally:
            fresh.unpersist()

    return runner.start(reduce(DataFrame.unionByName, streams), checkpoint, write, available_now=available_now,
                        name="window_averages_by_stream_time")


def start_window_averages(spark: SparkSession, landing: str, out_table: str, checkpoint: str,
                          window: str = "1 minute", lateness: str = "1 day",
                          available_now: bool = False) -> StreamingQuery:
    """Emit each window's new average whenever it changes (update mode) as a changelog."""
    return runner.start(window_average_stream(spark, landing, window, lateness), checkpoint,
                        sinks.batch_overwriter(out_table), output_mode="update",
                        available_now=available_now, name="window_averages")


def start_word_count_changelog(spark: SparkSession, log_table: str, token_topic: str, counts_topic: str,
                               checkpoint: str, available_now: bool = False,
                               max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish the token stream, and the changed count per token as 8-byte big-endian values.

    Reads the exactly-once text log; two queries with their own checkpoints.
    """
    lines = _read_log(spark, log_table, max_files_per_trigger).where(F.col("value").isNotNull())
    tokens = token_occurrences(lines, with_empty=True).select(
        F.col("key"), F.col("token").alias("value"), "partition", "offset", "pos", "timestamp")
    token_query = runner.start(tokens, checkpoint + "/tokens", sinks.batch_overwriter(token_topic),
                               available_now=available_now, name="tokens")
    counts = tokens.groupBy(F.col("value").alias("token")).agg(F.count(F.lit(1)).alias("count"))
    encoded = counts.select(F.col("token").alias("key"), long_to_bytes("count").alias("value"), "count")
    count_query = runner.start(encoded, checkpoint + "/counts", sinks.batch_overwriter(counts_topic),
                               output_mode="update", available_now=available_now, name="token_counts")
    return token_query, count_query


def start_word_count_snapshots(spark: SparkSession, log_table: str, out_folder: str, checkpoint: str,
                               interval: str = "10 seconds", available_now: bool = False, topic: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a count per non-empty word and publish all counts (decimal text) every interval, with or without new lines.

    ``out_folder`` has the last snapshot; ``topic``, if given, keeps every one under its ``batch_id``.  A clock that adds
    nothing to the counts runs beside the lines, so that there is something to process in each interval.
    """
    lines = _read_log(spark, log_table, max_files_per_trigger).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    words = token_occurrences(lines, with_empty=False).select(F.col("token").alias("word"))
    if not available_now:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        words = words.unionByName(clock.select(F.lit(None).cast("string").alias("word")))
    counts = words.where("word IS NOT NULL").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    snapshot = counts.select("word", F.col("n").cast("string").alias("count"))
    replace, keep = sinks.snapshot_writer(out_folder), sinks.batch_overwriter(topic) if topic else None

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace(batch, batch_id)
        if keep:
            keep(batch.sparkSession.read.schema(batch.schema).parquet(out_folder), batch_id)

    return runner.start(snapshot, checkpoint, publish, output_mode="complete", available_now=available_now,
                        processing_time=None if available_now else interval, name="word_count_snapshot")


def _counts_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch.column("word").value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def word_counter_stream(spark: SparkSession, log_table: str, settle_ms: int | None = None, repeat: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Durable per-word counts in keyed state, emitted on input and by timers (see :class:`WordCounter`).

    Words are counted where lines are read, so a frequent word reaches its state as a few rows.  With timers the stream
    does not end by itself; :func:`runner.finish_timers` ends it.
    """
    ship_package(spark)
    use_rocksdb_state(spark)
    lines = _read_log(spark, log_table, max_files_per_trigger).where(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    occ = token_occurrences(lines, with_empty=False).select(F.col("token").alias("word")).mapInArrow(
        _counts_of_batches, "word string, n long")
    return occ.groupBy("word").transformWithStateInPandas(
        WordCounter(settle_ms, repeat), WORD_COUNTER_OUTPUT, "Update", "None" if settle_ms is None else "ProcessingTime")


def start_silence_alerts(spark: SparkSession, tick_log: str, alerts: str, checkpoint: str, quiet: str = "1 hour",
                         interval: str = "10 seconds") -> StreamingQuery:
    """Alerts for symbols without a tick for longer than ``quiet``, also while no input arrives at all.

    ``status`` is ``silent`` when the clock passes the limit, ``over`` when a later tick ends the silence, and
    ``withdrawn`` when a late tick shows that the symbol was not silent then.
    """
    ship_package(spark)
    use_rocksdb_state(spark)
    ticks = _read_log(spark, tick_log).where(F.col("key").isNotNull()).select(
        F.col("key").alias("symbol"), F.unix_millis("timestamp").alias("ms"))
    watched = ticks.groupBy("symbol").transformWithStateInPandas(
        SilenceWatcher(parse_duration(quiet) * 1000), SILENCE_OUTPUT, "Update", "ProcessingTime")
    return runner.start(watched, checkpoint, sinks.batch_overwriter(alerts), output_mode="update", processing_time=interval,
                        name="silence_alerts")


def running_count_stream(spark: SparkSession, log_table: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every intermediate count: one update per token occurrence (empty tokens included), in stream order.

    The count per token lives in keyed state; all occurrences of a token in a
    micro-batch are numbered in one vectorized step.
    """
    ship_package(spark)
    lines = _read_log(spark, log_table, max_files_per_trigger).where(F.col("value").isNotNull())
    occ = token_occurrences(lines, with_empty=True).select("partition", "offset", "pos", "token", "timestamp")
    return occ.groupBy("token").applyInPandasWithState(
        running_count_step, RUNNING_COUNT_OUTPUT, RUNNING_COUNT_STATE, "append", "NoTimeout")


def start_live_join(spark: SparkSession, employee_log: str, location_log: str, out_table: str, checkpoint: str,
                    available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Both topics live: each new employee line with the location name current at its time.

    Every batch reads the location log as it stands and joins its versions, so the lines of a frequent location stay
    spread over tasks and no state is kept.  An employee line whose location arrives only after its batch gives nothing.
    """
    write = sinks.batch_overwriter(out_table)
    schema = _log_schema(spark, location_log)

    def join(batch: DataFrame, batch_id: int) -> None:
        locations = parse_locations(batch.sparkSession.read.schema(schema).parquet(location_log))
        write(employees_at_locations(parse_employees(batch), locations), batch_id)

    return runner.start(_read_log(spark, employee_log, max_files_per_trigger), checkpoint, join,
                        available_now=available_now, name="live_join")


def start_file_relay(spark: SparkSession, folder: str, topic: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Lines of new drop files (top level of ``folder``) into a line topic.

    The file source remembers which files it has read in its checkpoint, so a
    file is relayed once; files must appear atomically and are never changed.
    Records carry a null key, the line as value, the file name and line number.
    """
    files = read_text_files_stream(spark, folder, glob=SOURCE_PREFIX + "*")
    named = files.withColumn("file_name", file_name("path"))
    picked = named.where(~F.col("file_name").endswith(DONE_SUFFIX))
    lines = lines_of_files(picked).select(F.lit(None).cast("string").alias("key"), "value", "file_name", "line_no")
    return runner.start(lines, checkpoint, sinks.batch_overwriter(topic), available_now=available_now,
                        name="file_source")


def start_keyed_text_sink(spark: SparkSession, topic: str, sink_folder: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Write a topic's records as 'key:value' UTF-8 text lines, null printed as 'null'.

    The file sink gives every task its own uniquely named part file and commits
    files exactly once per batch.
    """
    records = read_topic_stream(spark, topic, _log_schema(spark, topic))
    lines = records.select(F.concat(printable("key"), F.lit(":"), printable("value")).alias("value"))
    return runner.start(lines, checkpoint, available_now=available_now, name="keyed_text_sink",
                        sink_format="text", path=sink_folder)


def _log_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


def _read_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a log table written by these jobs, with the schema its files already have."""
    return read_topic_stream(spark, path, _log_schema(spark, path), max_files_per_trigger)


def start_location_table(spark: SparkSession, location_log: str, table: str, changelog: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The location table as streaming state: latest name and version count per id.

    Each micro-batch emits the ids it changed (update mode); they are written
    to a changelog and merged into the keyed table.  The state is bounded by
    the number of locations.
    """
    locs = parse_locations(_read_log(spark, location_log, max_files_per_trigger))
    agg = locs.groupBy("loc_id").agg(
        F.max_by(F.struct("loc_name", "timestamp"), F.struct("timestamp", "offset")).alias("_w"),
        F.count(F.lit(1)).alias("versions"))
    table_rows = agg.select("loc_id", F.col("_w.loc_name").alias("loc_name"),
                            F.col("_w.timestamp").alias("updated_at"), "versions")
    log_changes = sinks.batch_overwriter(changelog)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log_changes(batch, batch_id)
            merge_latest(batch, table, ["loc_id"], ["versions"])
        finally:
            batch.unpersist()

    return runner.start(table_rows, checkpoint, write, output_mode="update", available_now=available_now,
                        name="location_table")


def start_account_counts(spark: SparkSession, card_log: str, changelog: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """All-time record count per account key as a changelog (update mode) over the exactly-once log."""
    records = _read_log(spark, card_log, max_files_per_trigger).where(F.col("key").isNotNull())
    counts = records.groupBy(F.col("key").cast("string").alias("account_id")).agg(F.count(F.lit(1)).alias("records"))
    return runner.start(counts, checkpoint, sinks.batch_overwriter(changelog), output_mode="update",
                        available_now=available_now, name="account_counts")


def start_latest_transactions(spark: SparkSession, card_log: str, table: str, changelog: str, checkpoint: str,
                              available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The per-account table view of the card log; a null value deletes the account.

    Changed keys, deletions included (null value), go to the changelog; the
    keyed table is merged with tombstones for deleted keys.
    """
    records = _read_log(spark, card_log, max_files_per_trigger).where(F.col("key").isNotNull())
    latest = records.groupBy(F.col("key").cast("string").alias("account_id")).agg(
        F.max_by(F.struct("value", "timestamp", "partition", "offset"),
                 F.struct("timestamp", "partition", "offset")).alias("_w"))
    rows = latest.select("account_id", "_w.value", "_w.timestamp", "_w.partition", "_w.offset")
    log_changes = sinks.batch_overwriter(changelog)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log_changes(batch, batch_id)
            merge_latest(batch, table, ["account_id"], ["timestamp", "partition", "offset"],
                         delete_when=F.col("value").isNull())
        finally:
            batch.unpersist()

    return runner.start(rows, checkpoint, write, output_mode="update", available_now=available_now,
                        name="latest_transactions")


def start_staff_publication(spark: SparkSession, records: str, topic: str, quarantine: str, checkpoint: str,
                            available_now: bool = False,
                            max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish conforming staff records as Avro, and set the others aside with a reason; two queries, each with a checkpoint."""
    checked = conform(read_topic_stream(spark, records, _log_schema(spark, records), max_files_per_trigger))
    unnamed = F.when(F.col("key").isNull() | F.col("updated_at").isNull(), F.lit("missing_key"))
    checked = checked.withColumn("reject_reason", F.coalesce("reject_reason", unnamed))
    published = start_avro_sink(
        checked.where("reject_reason IS NULL").select("updated_at", *EMPLOYEE_COLUMNS), topic, EMPLOYEE_UPDATE_SCHEMA,
        checkpoint + "/published", available_now, "staff_published")
    rejected = runner.start(checked.where("reject_reason IS NOT NULL"), checkpoint + "/rejected", available_now=available_now,
                            name="staff_rejected", path=quarantine)
    return published, rejected


def start_staff_changes(spark: SparkSession, topic: str, updates: str, changelog: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log which fields each update of an employee changed, from the Avro topic.

    An update that arrives late changes the row after it too, so both are written again; of the rows of an update, the one
    with the greatest ``batch_id`` holds.  ``updates`` keeps the values of each update, written batch by batch.  A batch reads
    there what earlier ones had of its employees, so it gives the same rows when it runs again.
    """
    log_changes, keep = sinks.batch_overwriter(changelog), sinks.batch_overwriter(updates)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = merged_ranges(value_ranges(batch)).persist()
        try:
            earlier = rows_before_batch(batch.sparkSession, updates, fresh.schema, batch_id).drop("batch_id").join(
                fresh.select("key").distinct(), "key", "left_semi")
            both = fresh.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)))
            log_changes(changed_fields(merged_ranges(both, "is_new"), "is_new"), batch_id)
            keep(fresh, batch_id)
        finally:
            fresh.unpersist()

    return runner.start(read_avro_stream(spark, topic, EMPLOYEE_UPDATE, EMPLOYEE_UPDATE_SCHEMA, max_files_per_trigger),
                        checkpoint, write, available_now=available_now, name="staff_changes")
