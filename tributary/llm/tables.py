"""Reading input tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a table under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps, and tasks that run again after an executor was lost, read stored rows.
    """
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def computed_once(value: Column) -> Column:
    """Produce one row for ``value``, so that it is computed once however often later steps use it."""
    return F.explode(F.array(value))
