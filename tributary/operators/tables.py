"""Keyed tables built from changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str], values: list[str],
                  count_versions: bool = True) -> DataFrame:
    """Last write wins: per key, the ``values`` of the row greatest in ``order_by``.

    ``max_by`` aggregates partially on the map side, so a hot key costs one
    partial row per task.  Values are wrapped in a struct so that a null value
    (a deletion) is kept as the winner rather than skipped; callers drop
    deletions after this step.  ``versions`` (rows per key) is added when
    ``count_versions``; it counts repeats, so pass one row per record then.
    """
    win = F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.struct(*order_by))
    aggs = [win.alias("_latest")] + ([F.count(F.lit(1)).alias("versions")] if count_versions else [])
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.select(*keys, *[F.col("_latest")[v].alias(v) for v in values],
                      *(["versions"] if count_versions else []))


def first_by_key(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row smallest in ``order_by``."""
    win = F.min_by(F.struct(*[F.col(v).alias(v) for v in values]), F.struct(*order_by))
    agg = df.groupBy(*keys).agg(win.alias("_first"))
    return agg.select(*keys, *[F.col("_first")[v].alias(v) for v in values])
