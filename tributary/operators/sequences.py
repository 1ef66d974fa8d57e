"""Dense per-group sequence numbers without a single task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_BLOCK = 1_000_000


def dense_sequence(df: DataFrame, group: list[str], order: str, out: str, start: int = 0,
                   block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) within each group in ``order``.

    ``order`` is a unique integer per group.  Rows are cut into blocks of
    ``order`` values: counts per block give each block's base (a window over
    the blocks of a group), and a window over one block numbers its rows.
    """
    # A non-nullable block id keeps the two branches' inputs identical, so a
    # de-duplicating shuffle beneath them is shared.
    blk = df.withColumn("_blk", F.coalesce(F.floor(F.col(order) / F.lit(block)), F.lit(-1)))
    counts = blk.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    base = counts.select(*group, "_blk", F.coalesce(
        F.sum("_n").over(Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(order)) - 1
    return (blk.withColumn("_local", local).join(base, [*group, "_blk"], "inner")
            .withColumn(out, (F.col("_base") + F.col("_local") + F.lit(start)).cast("long"))
            .drop("_blk", "_local", "_base"))
