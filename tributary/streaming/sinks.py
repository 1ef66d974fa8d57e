"""Idempotent ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.topics import append_new_records, with_offset_block


def log_appender(table: str, partition: str = "partition", offset: str = "offset",
                 id_cols: list[str] | None = None):
    """A batch function appending records not yet in ``table`` (exactly-once log)."""
    ids = id_cols or ["topic", partition, offset]

    def append(batch: DataFrame, batch_id: int) -> None:
        blocked = with_offset_block(batch, offset)
        append_new_records(blocked, table, ids, [partition, "offset_block"])
    return append


def batch_overwriter(table: str, transform=None, by: list[str] | None = None):
    """A batch function writing each batch to its own ``batch_id`` partition.

    A retried batch overwrites its own partition only, so the table holds each
    batch's output exactly once.  ``by`` names columns that cut the table first.  Readers take the rows of all batches (a
    changelog) or the latest row per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        (out.withColumn("batch_id", F.lit(batch_id).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*(by or []), "batch_id").parquet(table))
    return write


def snapshot_writer(folder: str, transform=None):
    """A batch function replacing the snapshot in ``folder`` (complete-mode output)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(folder)
    return write
