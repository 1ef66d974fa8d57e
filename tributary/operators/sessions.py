"""Sessions of continuous activity and silences between them.

Records in one time bucket as long as the gap are less than a gap apart, so a bucket never needs to be split.  Each
key's records are therefore first reduced to a row per bucket, on the map side too, and only those rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import MICROS_PER_SECOND, floor_time


def _apart(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def sessions(events: DataFrame, key: str, amount: str, gap_seconds: int, ts: str = "timestamp") -> DataFrame:
    """``key, session_start, session_end, n, total``: a record ``gap_seconds`` or more after the one before starts a session.

    ``total`` is the exact sum of ``amount``, a 64-bit integer.  Records with a null key are left out.
    """
    buckets = events.where(F.col(key).isNotNull()).groupBy(key, floor_time(ts, gap_seconds).alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(amount).cast("decimal(28,0)")).alias("_total"))
    in_order = Window.partitionBy(key).orderBy("_bucket")
    starts = F.coalesce(_apart(F.col("_first"), F.lag("_last").over(in_order)) >= gap_seconds * MICROS_PER_SECOND, F.lit(True))
    numbered = buckets.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("n"),
        F.sum("_total").cast("decimal(38,0)").alias("total")).drop("_session")


def silences(events: DataFrame, key: str, quiet_seconds: int, ts: str = "timestamp") -> DataFrame:
    """``key, silent_from, silent_until``: successive records of a key that are more than ``quiet_seconds`` apart.

    A key whose last record lies that far before the latest record of all is silent still: ``silent_until`` is null.
    """
    buckets = events.where(F.col(key).isNotNull()).groupBy(key, floor_time(ts, quiet_seconds).alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("silent_from"))
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket"))
    now = events.agg(F.max(ts)).scalar()
    spans = buckets.withColumn("silent_until", following).withColumn("_end", F.coalesce("silent_until", now))
    return spans.where(_apart(F.col("_end"), F.col("silent_from")) > quiet_seconds * MICROS_PER_SECOND).select(
        key, "silent_from", "silent_until")
