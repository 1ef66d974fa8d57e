"""Publishing typed ledger entries as JSON transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.sequences import dense_sequence
from tributary.session import scratch_path
from tributary.sources.topics import read_table, write_records

LEDGER_TABLE = "ledger_entries"
DEFAULT_PARTITIONS = 8


def transaction_records(entries: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Ledger entries as envelope rows keyed by account, with JSON values.

    Copies of an entry (whole-row repeats) are published once.  The topic partition is a hash of
    the key, and offsets count up densely within a partition in entry order.
    A null column is written as a JSON null.
    """
    unique = entries.distinct()
    value = F.to_json(F.struct(F.col("account_id").alias("AccountId"),
                               F.col("holder_name").alias("AccountHolderName"),
                               F.col("amount").alias("Amount"),
                               F.col("txn_time").alias("transactionTime")),
                      {"ignoreNullFields": "false"})
    rows = unique.select("entry_id", F.col("account_id").alias("key"), value.alias("value"),
                         F.pmod(F.xxhash64("account_id"), F.lit(partitions)).cast("int").alias("partition"),
                         F.coalesce(F.timestamp_millis("txn_time"), F.current_timestamp()).alias("timestamp"))
    numbered = dense_sequence(rows, ["partition"], "entry_id", "offset")
    return numbered.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp")


def publish_ledger(spark: SparkSession, entries: DataFrame, path: str, topic: str = "transactions") -> None:
    """Publish the entries as a topic folder partitioned by topic partition (replacing what was there)."""
    write_records(transaction_records(entries, topic), path, partition_by=["partition"], mode="overwrite")


def transaction_audit(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", "value")


def transaction_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries published as JSON records, read back from the start with their positions."""
    path = scratch_path(spark, "transactions-topic")
    publish_ledger(spark, read_table(spark, base_dir, LEDGER_TABLE), path)
    return spark.read.parquet(path).select("key", "value", "partition", "offset")
