"""Price ticks: typed prices, lateness against stream time, and window aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.prices import price_int, price_reason
from tributary.functions.time import bucket_end, floor_time
from tributary.operators.scans import running_max_before

# A window keeps accepting ticks until stream time passes its end by this much.
DEFAULT_GRACE_SECONDS = 86400
TICK_ORDER = ["timestamp", "partition", "offset"]


def with_price(ticks: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``symbol``, ``price`` (INT or null) and ``reject_reason``."""
    return ticks.withColumns({
        "symbol": F.col(key),
        "price": price_int(value),
        "reject_reason": price_reason(F.col(key), F.col(value)),
    })


def valid_ticks(ticks: DataFrame) -> DataFrame:
    return with_price(ticks).where(F.col("reject_reason").isNull())


def with_stream_time(records: DataFrame, group: list[str] | None = None,
                     landing: DataFrame | None = None) -> DataFrame:
    """Add ``stream_time``: the greatest record time at a smaller offset in the same partition.

    ``landing`` (the raw rows behind ``records``, repeats included) lets the
    per-block maxima come from a narrow column scan.
    """
    return running_max_before(records, "timestamp", "stream_time", group=group or ["partition"], source=landing)


def with_window(df: DataFrame, seconds: int, ts: str = "timestamp") -> DataFrame:
    start = floor_time(ts, seconds)
    return df.withColumn("window_start", start).withColumn("window_end", bucket_end(F.col("window_start"), seconds))


def too_late(window_end: str = "window_end", stream_time: str = "stream_time",
             grace_seconds: int = DEFAULT_GRACE_SECONDS) -> "F.Column":
    """True when the window ended more than the grace period before stream time."""
    limit = F.timestamp_micros(F.unix_micros(F.col(stream_time)) - F.lit(grace_seconds * 1_000_000))
    return F.coalesce(F.col(window_end) < limit, F.lit(False))


def kept_ticks(records: DataFrame, window_seconds: int, grace_seconds: int = DEFAULT_GRACE_SECONDS,
               landing: DataFrame | None = None) -> DataFrame:
    """Valid ticks with their window, minus those too late for it.

    Stream time is taken over all records of the partition, readable or not.
    """
    timed = with_window(with_stream_time(records, landing=landing), window_seconds)
    return valid_ticks(timed).where(~too_late(grace_seconds=grace_seconds))


def window_average(ticks: DataFrame) -> DataFrame:
    """Count, 64-bit total and truncated average per (symbol, window)."""
    return (ticks.groupBy("symbol", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("long")).alias("total"))
            .withColumn("avg_price", F.expr("total div n")))


def window_changelog(ticks: DataFrame) -> DataFrame:
    """The running count, total and average of each window after every tick.

    Groups are one symbol's ticks in one window, so their size is bounded by
    the tick rate, not by the length of the history.
    """
    w = (Window.partitionBy("symbol", "window_start").orderBy(*TICK_ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ticks.withColumns({"n": F.count(F.lit(1)).over(w), "total": F.sum(F.col("price").cast("long")).over(w)})
            .withColumn("avg_price", F.expr("total div n")))


def windowed_counts(ticks: DataFrame) -> DataFrame:
    """Ticks per (symbol, window): a windowed table of counts."""
    return ticks.groupBy("symbol", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


def windowed_sums(ticks: DataFrame) -> DataFrame:
    """64-bit price total per (symbol, window): a windowed table of sums."""
    return ticks.groupBy("symbol", "window_start", "window_end").agg(
        F.sum(F.col("price").cast("long")).alias("total"))


def join_windowed(counts: DataFrame, sums: DataFrame) -> DataFrame:
    """Join two windowed tables on (symbol, window) and divide: the truncated average.

    Computing both in one aggregate (:func:`window_average`) is cheaper; this
    join serves tables that were materialized separately.
    """
    keys = ["symbol", "window_start", "window_end"]
    return counts.join(sums, keys, "inner").withColumn("avg_price", F.expr("total div n"))


def unwindow(averages: DataFrame) -> DataFrame:
    """Drop the window from the key: records of (symbol, average price)."""
    return averages.select(F.col("symbol").alias("key"), F.col("avg_price").alias("value"),
                           F.col("window_end").alias("timestamp"))
