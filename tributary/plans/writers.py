"""Batch jobs that run a query and store its outputs.

Each job writes its main table and, where records can be refused, a quarantine
table holding the raw record and the reason.  Outputs go to paths given by the
caller; inputs that feed two outputs are persisted so the source is read once.

Re-running a job after a failure gives the same tables: outputs partitioned
by day are replaced day by day (dynamic partition overwrite) and the others
are replaced whole, unless ``mode="append"`` is asked for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.codec import printable
from tributary.functions.time import utc_date
from tributary.operators import ticks as tk
from tributary.operators.lines import parse_employees, parse_locations
from tributary.operators.staff import EMPLOYEE_COLUMNS, conform
from tributary.operators.transactions import parse_transactions
from tributary.operators.upserts import merge_latest
from tributary.plans import files as file_plans
from tributary.plans import ledger
from tributary.sources.files import lines_of_files
from tributary.sources.topics import distinct_records, with_offset_block


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
           fmt: str = "parquet") -> None:
    """Write ``df``; with ``mode="overwrite"`` and partitions, only the partitions present are replaced."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def _split_write(parsed: DataFrame, ok: F.Column, good_cols: list, bad_cols: list, good_path: str,
                 bad_path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(parsed.where(ok).select(*good_cols), good_path, partition_by, mode)
        _write(parsed.where(~ok).select(*bad_cols), bad_path, None, mode)
    finally:
        parsed.unpersist()


def ingest_transactions(records: DataFrame, table: str, quarantine: str) -> None:
    """Typed transactions to ``table`` (by day); unreadable payloads with their reason to ``quarantine``.

    Payloads are parsed where they are read, once; each output removes landing
    copies from its own narrow rows.
    """
    parsed = parse_transactions(records).withColumn("day", utc_date("timestamp")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        typed = parsed.where("is_valid").select("partition", "offset", "timestamp", "account_id", "holder_name",
                                                "amount", "transaction_time", "day")
        _write(distinct_records(typed), table, ["day"])
        rejects = parsed.where(~F.col("is_valid")).select(
            "partition", "offset", "timestamp", F.col("value").alias("raw_value"), "reject_reason", "day")
        _write(distinct_records(rejects), quarantine, ["day"])
    finally:
        parsed.unpersist()


def ingest_ticks(records: DataFrame, table: str, quarantine: str) -> None:
    parsed = tk.with_price(distinct_records(records))
    _split_write(parsed, F.col("reject_reason").isNull(), ["partition", "offset", "symbol", "price", "timestamp"],
                 ["partition", "offset", "timestamp", "key", "value", "reject_reason"], table, quarantine)


def ingest_employee_lines(records: DataFrame, table: str, quarantine: str) -> None:
    parsed = parse_employees(distinct_records(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(parsed.select("partition", "offset", "timestamp", "first_name", "last_name", "loc_id", "is_valid"),
               table)
        _write(parsed.where(~F.col("is_valid")).select("partition", "offset", "timestamp",
                                                       F.col("value").alias("raw_line")), quarantine)
    finally:
        parsed.unpersist()


def ingest_location_lines(records: DataFrame, table: str, quarantine: str) -> None:
    parsed = parse_locations(distinct_records(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(parsed.select("partition", "offset", "timestamp", "loc_id", "loc_name", "is_valid"), table)
        _write(parsed.where(~F.col("is_valid")).select("partition", "offset", "timestamp",
                                                       F.col("value").alias("raw_line")), quarantine)
    finally:
        parsed.unpersist()


def conform_staff(records: DataFrame, table: str, quarantine: str) -> None:
    flagged = conform(records)
    _split_write(flagged, F.col("reject_reason").isNull(), EMPLOYEE_COLUMNS + ["updated_at"],
                 EMPLOYEE_COLUMNS + ["updated_at", "reject_reason"], table, quarantine)


def upsert_staff_directory(records: DataFrame, directory: str) -> None:
    """Merge a batch of staff records into the directory keyed by employee key.

    Refused records are ignored; an entry changes only for a newer ``updated_at``.
    """
    from tributary.operators.staff import accepted, latest_per_key
    batch = latest_per_key(accepted(records).select(*EMPLOYEE_COLUMNS, "updated_at").dropDuplicates())
    merge_latest(batch, directory, ["key"], ["updated_at"])


def upsert_location_table(records: DataFrame, table: str) -> None:
    """Merge location changelog lines into the keyed location table (last write wins)."""
    locs = parse_locations(distinct_records(records)).select("loc_id", "loc_name", "timestamp", "offset")
    merge_latest(locs, table, ["loc_id"], ["timestamp", "offset"])


def upsert_latest_transactions(records: DataFrame, table: str) -> None:
    """Merge card records into the per-account table view; a null value deletes the account."""
    keyed = distinct_records(records).where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("account_id"), "value", "timestamp", "partition", "offset")
    merge_latest(keyed, table, ["account_id"], ["timestamp", "partition", "offset"],
                 delete_when=F.col("value").isNull())


def recompute_tick_windows(new_ticks: DataFrame, history: DataFrame, table: str) -> None:
    """Recompute the one-minute windows of the days that ``new_ticks`` touch and
    overwrite only those days in ``table`` (partitioned by day)."""
    days = tk.valid_ticks(distinct_records(new_ticks)).select(utc_date("timestamp").alias("day")).distinct()
    valid = tk.with_window(tk.valid_ticks(distinct_records(history)), 60).withColumn("day", utc_date("window_start"))
    # One row per calendar day touched: small, but joined without a hint so the
    # planner picks the strategy from its measured size.
    affected = valid.join(days, "day", "left_semi")
    windows = tk.window_average(affected.drop("day")).withColumn("day", utc_date("window_start"))
    (windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def write_audit_lines(records: DataFrame, table: str) -> None:
    audit = F.concat_ws(" ", printable("topic"), F.col("partition").cast("string"),
                        F.col("offset").cast("string"), printable("value"))
    _write(distinct_records(records).select("partition", "offset", "timestamp", audit.alias("audit")), table)


def write_keyed_text(records: DataFrame, folder: str, encoding: str = "UTF-8") -> None:
    """'key:value' text files; each task writes its own uniquely named part file.

    UTF-8 by default.  The text writer ignores ``encoding`` for row content, so
    other encodings (such as UTF-16BE) go through the CSV writer on a single
    column with quoting, escaping and trimming turned off.
    """
    line = F.concat(printable("key"), F.lit(":"), printable("value"))
    lines = distinct_records(records).select(line.alias("value"))
    if encoding.upper().replace("-", "") == "UTF8":
        _write(lines, folder, fmt="text")
        return
    (lines.write.mode("overwrite").option("encoding", encoding).option("quote", "").option("escapeQuotes", "false")
     .option("sep", "\u0001").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("header", "false").csv(folder))


def append_line_records(files: DataFrame, topic: str, key: str = file_plans.DEFAULT_KEY) -> None:
    _write(lines_of_files(files).select(F.lit(key).alias("key"), "value", "path", "line_no"), topic)


def ingest_keyed_lines(files: DataFrame, table: str, quarantine: str) -> None:
    lines = lines_of_files(files).withColumn("_has_sep", F.col("value").contains(":"))
    kv = F.split(F.col("value"), ":", 2)
    _split_write(lines, F.col("_has_sep"),
                 ["path", "line_no", kv[0].alias("key"), kv[1].alias("value")],
                 ["path", "line_no", F.col("value").alias("raw_line")], table, quarantine)


def publish_and_audit_ledger(spark: SparkSession, entries: DataFrame, topic: str, audit: str) -> None:
    ledger.publish_ledger(spark, entries, topic)
    _write(ledger.transaction_audit(spark.read.parquet(topic)), audit)


def merge_landing_into_log(records: DataFrame, log_table: str) -> None:
    """Merge a landing batch into the exactly-once log (partitioned by partition and offset block)."""
    from tributary.sources.topics import append_new_records
    append_new_records(with_offset_block(records), log_table, ["topic", "partition", "offset"],
                       ["partition", "offset_block"])
