"""Keyed tables kept current by merging batches of changes.

A table is cut into parts.  A merge writes new versions only of the parts that its keys fall in, each version to a folder
of its own, and at last one row that names the folders the table now consists of.  Until that row is there, readers see the
version before, so a job may stop between any two writes.  A merge that runs again starts from the same earlier version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.sources.topics import _path_exists

DEFAULT_SHARDS = 64
POINTER = "folders map<string,string>, columns string, version long"
#: The folders that this process wrote, with the version that replaced them, if any.
_WRITTEN: dict[str, int | None] = {}


def hash_part(key: list[str], shards: int = DEFAULT_SHARDS) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(shards)).cast("string")


def _version(spark: SparkSession, table: str, before: int | None = None) -> tuple[int, dict[str, str], str | None]:
    """Number, folders by part and columns of the last version of ``table``, or of the last one ``before`` a number."""
    if not _path_exists(spark, f"{table}/versions"):
        return -1, {}, None
    known = spark.read.schema(POINTER).parquet(f"{table}/versions")
    row = known.where(F.col("version") < before if before is not None else F.lit(True)).orderBy(F.desc("version")).first()
    return (row["version"], row["folders"], row["columns"]) if row else (-1, {}, None)


def _rows(spark: SparkSession, table: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/data/{folder}" for folder in folders])


def _publish(rows: DataFrame, table: str, version: int, parts: list[str], earlier: dict[str, str]) -> DataFrame:
    """Store ``rows`` as the new state of ``parts`` and make that the current version; returns what was stored."""
    spark, schema = rows.sparkSession, rows.drop("part").schema
    folder = f"{version:012d}-{uuid.uuid4().hex[:8]}"
    if parts:
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/data/{folder}")
    new = {part: f"{folder}/part={part}" for part in parts}
    pointer = spark.createDataFrame([({**earlier, **new}, schema.json(), version)], POINTER).coalesce(1)
    pointer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{table}/versions")
    base = f"{table}/data/"
    _remove_replaced(spark, base, version)
    _WRITTEN.update({f: version for f in _WRITTEN if f.startswith(f"{base}{version:012d}-")})  # this merge ran before
    _WRITTEN.update({base + earlier[p]: version for p in parts if base + earlier.get(p, "") in _WRITTEN})
    _WRITTEN.update({base + path: None for path in new.values()})
    return _rows(spark, table, list(new.values()), schema)


def _remove_replaced(spark: SparkSession, base: str, version: int) -> None:
    """Remove what this process wrote and replaced before ``version``; a merge that runs again still finds its start."""
    for folder in [f for f, by in _WRITTEN.items() if f.startswith(base) and by is not None and by < version]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del _WRITTEN[folder]


def _touched(rows: DataFrame) -> list[str]:
    return [row["part"] for row in rows.select("part").distinct().collect()]


def merge_latest(changes: DataFrame, table: str, key: list[str], order_by: list[str],
                 delete_when: F.Column | None = None, shards: int = DEFAULT_SHARDS) -> None:
    """Merge ``changes`` into the keyed ``table``: per key the row greatest in
    ``order_by`` wins, the stored row winning ties (so replaying a batch changes
    nothing); a winner matching ``delete_when`` is kept as a tombstone, which
    :func:`read_keyed_table` hides.  Without changes the table stays as it is.
    """
    spark = changes.sparkSession
    cols = [*changes.columns, "_deleted"]
    incoming = changes.withColumn("_deleted", delete_when if delete_when is not None else F.lit(False))
    version, folders, _ = _version(spark, table)
    parts = _touched(incoming.select(hash_part(key, shards).alias("part")))
    stored = _rows(spark, table, [folders[part] for part in parts if part in folders], incoming.schema)
    both = incoming.withColumn("_stored", F.lit(0)).unionByName(stored.withColumn("_stored", F.lit(1)))
    values = [c for c in cols if c not in key]
    winner = F.max_by(F.struct(*values), F.struct(*order_by, "_stored"))
    merged = both.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in values])
    _publish(merged.select(*cols, hash_part(key, shards).alias("part")), table, version + 1, parts, folders)


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The live rows of a keyed table, as of its last merge."""
    _, folders, columns = _version(spark, table)
    if columns is None:
        raise ValueError(f"{table} is not a keyed table")
    rows = _rows(spark, table, list(folders.values()), StructType.fromJson(json.loads(columns)))
    return rows.where(~F.col("_deleted")).drop("_deleted") if "_deleted" in rows.columns else rows


def merge_add(increments: DataFrame, table: str, key: list[str], sums: list[str], batch_id: int,
              part: F.Column | None = None, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Add ``increments`` (one row per key) into the keyed ``table`` of running sums.

    The sums start from the version before ``batch_id``, so a batch that runs again gives the same table.  Returns the
    rows that this batch changed.  ``part`` says which part a key belongs to, as text that can name a folder; keys that
    change together should share one, as the rest of it is written again.
    """
    spark = increments.sparkSession
    part = part if part is not None else hash_part(key, shards)
    new = increments.select(*key, *[F.col(c).cast("long").alias(c) for c in sums], F.lit(batch_id).cast("long").alias("last_batch"))
    _, folders, _ = _version(spark, table, before=batch_id)
    parts = _touched(new.select(part.alias("part")))
    stored = _rows(spark, table, [folders[p] for p in parts if p in folders], new.schema)
    merged = new.unionByName(stored).groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("last_batch").alias("last_batch")).withColumn("part", part)
    return _publish(merged, table, batch_id, parts, folders).where(F.col("last_batch") == batch_id)
