"""Order-dependent scans over topic partitions.

A topic partition is one ordered log, and at scale a single partition can hold
far more than one task should sort.  The scans here cut each partition into
blocks of consecutive offsets: a cheap aggregate per block gives the carry from
all earlier blocks (a window over at most offsets/block rows per partition),
and the exact running value inside a block is a window over one block only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import floor_time

SCAN_BLOCK = 100_000


def block_of(order: str = "offset", block: int = SCAN_BLOCK) -> F.Column:
    """The block of consecutive ``order`` values a row belongs to."""
    return F.floor(F.col(order) / F.lit(block))


def distinct_in_blocks(landing: DataFrame, group: list[str] | None = None, order: str = "offset",
                       block: int = SCAN_BLOCK) -> DataFrame:
    """Landing rows once each, hash-partitioned by (group, block) and carrying ``_blk``.

    Copies share their offset, so they land in the same block: one shuffle
    both removes them and places each block in one task for the block scans
    below, instead of one shuffle for each.
    """
    group = group or ["partition"]
    return landing.withColumn("_blk", block_of(order, block)).repartition(*group, "_blk").distinct()


def running_max_before(df: DataFrame, value: str, out: str, group: list[str] | None = None,
                       order: str = "offset", block: int = SCAN_BLOCK, source: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows earlier in ``order`` within
    ``group`` (null for the first row).  ``order`` must be a unique integer per group.

    ``source`` may give the same rows with repeats (such as the raw landing
    behind a de-duplicated ``df``): a maximum ignores repeats, so the block
    maxima are then taken from a narrow scan of it instead of a second pass
    over ``df``.
    """
    group = group or ["partition"]
    with_blk = df if "_blk" in df.columns else df.withColumn("_blk", block_of(order, block))
    blocks_from = (source if source is not None else df).select(*group, order, value)
    per_block = (blocks_from.withColumn("_blk", block_of(order, block))
                 .groupBy(*group, "_blk").agg(F.max(value).alias("_bmax")))
    carry = per_block.select(
        *group, "_blk",
        F.max("_bmax").over(Window.partitionBy(*group).orderBy("_blk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    local = F.max(value).over(Window.partitionBy(*group, "_blk").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    joined = with_blk.withColumn("_local", local).join(carry, [*group, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_local", "_carry")


def replay_until(records: DataFrame, end: str, group: list[str] | None = None,
                 cutoff_source: DataFrame | None = None) -> DataFrame:
    """Per partition, the offsets before the first record stamped at or after ``end``.

    The cutoff table has one row per topic partition.  Records after the cutoff
    are excluded even when their own time is before ``end``, as a consumer that
    stops at the first newer record would never see them.  ``cutoff_source``
    may be a narrow projection (repeats allowed) to compute the cut-offs from.
    """
    group = group or ["partition"]
    end_ts = F.to_timestamp(F.lit(end))
    cutoff = ((cutoff_source if cutoff_source is not None else records).where(F.col("timestamp") >= end_ts)
              .groupBy(*group).agg(F.min("offset").alias("_cutoff")))
    joined = records.join(cutoff, group, "left")
    return joined.where(F.col("_cutoff").isNull() | (F.col("offset") < F.col("_cutoff"))).drop("_cutoff")


def carried_totals(per_bucket: DataFrame, key: str, bucket: str, totals: dict[str, Callable],
                   span_seconds: int = 86400) -> DataFrame:
    """``key, bucket`` and, for each column of ``totals``, its total over the key's earlier buckets (null for the first).

    ``per_bucket`` has one row per key and time bucket, and ``totals`` names ``F.sum`` or ``F.max`` for each column.
    Totals are carried over whole spans first and then over the buckets of one span, so no task sorts all buckets of
    a frequent key.
    """
    spans = per_bucket.withColumn("_span", floor_time(bucket, span_seconds))
    per_span = spans.groupBy(key, "_span").agg(*[total(c).alias(c) for c, total in totals.items()])
    earlier_spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy(key, "_span").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = per_span.select(key, "_span", *[total(c).over(earlier_spans).alias(f"_far_{c}") for c, total in totals.items()])
    near = spans.select(key, bucket, "_span", *[total(c).over(earlier_buckets).alias(f"_near_{c}") for c, total in totals.items()])

    def combined(c: str, total: Callable) -> F.Column:
        far, close = F.col(f"_far_{c}"), F.col(f"_near_{c}")
        return F.greatest(far, close) if total is F.max else F.coalesce(far + close, far, close)

    return near.join(before, [key, "_span"]).select(key, bucket, *[combined(c, total).alias(c) for c, total in totals.items()])


def in_order(rows: DataFrame, key: str, order: list[str], values: list[str], out: str, latest_first: bool = False,
             span_seconds: int = 3600) -> DataFrame:
    """Add ``out``: a row's ``place`` among its key's rows (from 1), their number ``of``, and the ``values`` one place ``before``.

    ``order`` starts with a timestamp and leaves no ties; ``before`` is null for the first row.  With ``latest_first`` rows
    are taken from the last to the first.  Keys must not be null.  Rows are put in order within time spans, and only one row
    per span is carried on, so a frequent key is spread over tasks.
    """
    ordered, newest_of = (F.desc, F.min_by) if latest_first else (F.asc, F.max_by)
    spans = rows.withColumn("_span", floor_time(order[0], span_seconds))
    per_span = spans.groupBy(key, "_span").agg(
        F.count(F.lit(1)).alias("_n"), newest_of(F.struct(*values), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(key).orderBy(ordered("_span"))
    carried = per_span.select(
        key, "_span", F.lag("_last").over(across).alias("_far"), F.sum("_n").over(Window.partitionBy(key)).alias("_of"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(key, "_span").orderBy(*[ordered(c) for c in order])
    placed = spans.withColumns({"_near": F.lag(F.struct(*values)).over(inside), "_row": F.row_number().over(inside)})
    return placed.join(carried, [key, "_span"]).withColumn(out, F.struct(
        (F.col("_earlier") + F.col("_row")).alias("place"), F.col("_of").alias("of"),
        F.coalesce("_near", "_far").alias("before"))).drop("_span", "_near", "_row", "_far", "_of", "_earlier")
