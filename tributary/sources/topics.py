"""Topic landings stored as Parquet folders of envelope rows.

A landing holds one row per delivered record: ``key, value, topic, partition,
offset, timestamp``.  Landings are at-least-once, so a record may appear several
times with the same ``(topic, partition, offset)``; :func:`distinct_records`
restores one row per record.  The exactly-once sink :func:`append_new_records`
merges later landings into a log table without creating repeats, which makes
re-running a batch (or a streaming micro-batch after a failure) harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

RECORD_ID = ["topic", "partition", "offset"]
# Records of one topic partition are grouped into blocks of this many offsets in
# log tables, so a merge touches only the blocks a batch lands in.
OFFSET_BLOCK = 1_000_000


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``base_dir``."""
    return os.path.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_topic_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing as a stream.

    ``path`` may be a folder of Parquet files or one Parquet file; a single file
    is streamed through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def distinct_records(df: DataFrame, keys: list[str] | None = None, identical_copies: bool = True) -> DataFrame:
    """One row per record: landing copies share ``(topic, partition, offset)``.

    Landings re-deliver whole rows, so by default copies are removed with
    ``distinct()``, a hash aggregate on the row.  Because copies are identical,
    ``df`` may also be any per-record projection of the landing that keeps the
    record id: projecting (and parsing, filtering) first means only the narrow
    result is shuffled.  With ``identical_copies=False`` one row per record id
    is kept with ``dropDuplicates``.
    """
    if identical_copies and keys is None:
        return df.distinct()
    keys = keys or [k for k in RECORD_ID if k in df.columns]
    return df.dropDuplicates(keys)


def with_offset_block(df: DataFrame, offset: str = "offset", block: int = OFFSET_BLOCK) -> DataFrame:
    return df.withColumn("offset_block", F.floor(F.col(offset) / F.lit(block)).cast("long"))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_records(batch: DataFrame, table: str, id_cols: list[str],
                       partition_cols: list[str]) -> None:
    """Append the records of ``batch`` that ``table`` does not hold yet.

    ``id_cols`` identify a record; ``partition_cols`` (a subset of the columns,
    typically the topic partition and its offset block) lay out the table, so
    the anti-join reads only the table partitions this batch touches (dynamic
    partition pruning).  Copies inside the batch are removed first.  Running the
    same batch twice leaves the table unchanged.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(id_cols)
    if _path_exists(spark, table):
        keys = list(dict.fromkeys(partition_cols + id_cols))
        stored = spark.read.schema(fresh.select(*keys).schema).parquet(table)  # a log may start with an empty batch
        present = touched_partitions(stored, fresh, partition_cols)
        fresh = fresh.join(present, on=keys, how="left_anti")
    fresh.write.mode("append").partitionBy(*partition_cols).parquet(table)


def touched_partitions(table: DataFrame, batch: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of ``table`` in the storage partitions that ``batch`` touches.

    The touched folders are listed and applied as one set filter on the
    partition columns, so the scan reads only those, however many they are.
    """
    def folder() -> F.Column:
        return F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in partition_cols)))

    touched = batch.select(folder().alias("folder")).distinct().collect()
    return table.where(folder().isin([row["folder"] for row in touched]))


def rows_before_batch(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """What a table written batch by batch (partitioned by ``batch_id``) held before a batch, whether or not that ran before."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not _path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).where(F.col("batch_id") < batch_id)


def write_records(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "append") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
