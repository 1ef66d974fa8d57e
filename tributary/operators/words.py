"""Word tokens of text lines and counts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.text import tokens_with_empty, words
from tributary.functions.time import floor_time
from tributary.operators.scans import carried_totals

OCCURRENCE_ORDER = ["timestamp", "partition", "offset", "pos"]


def token_occurrences(lines: DataFrame, with_empty: bool = True, value: str = "value") -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    tokens = tokens_with_empty(value) if with_empty else words(value)
    exploded = lines.select("*", F.posexplode(tokens).alias("_pos0", "token"))
    return exploded.withColumn("pos", (F.col("_pos0") + 1).cast("int")).drop("_pos0")


def count_tokens(occurrences: DataFrame, token: str = "token") -> DataFrame:
    return occurrences.groupBy(token).agg(F.count(F.lit(1)).alias("count"))


def running_counts(occurrences: DataFrame, token: str = "token", bucket_seconds: int = 60,
                   time: str = "timestamp", order: list[str] | None = None) -> DataFrame:
    """Add ``running_count``: the count of each token after every occurrence, in stream order.

    A frequent token would put all its occurrences into one window task, so
    occurrences are cut into buckets of ``time``.  Counts per (token, bucket)
    aggregate partially and are carried forward, and an exact window runs over
    one bucket at a time.  ``order`` must begin with ``time``.
    """
    # Read by both the bucket counts and the in-bucket window; when the lines
    # come from a de-duplicating aggregate both branches share its shuffle.
    # A non-nullable bucket keeps the optimizer from inferring a null filter
    # for the join below that would make the two branches' inputs differ.
    occ = occurrences.withColumn("_bucket", F.coalesce(floor_time(time, bucket_seconds), F.timestamp_micros(F.lit(0))))
    per_bucket = occ.groupBy(token, "_bucket").agg(F.count(F.lit(1)).alias("_carry"))
    carry = carried_totals(per_bucket, token, "_bucket", {"_carry": F.sum})
    local = F.row_number().over(Window.partitionBy(token, "_bucket").orderBy(*(order or OCCURRENCE_ORDER)))
    counted = occ.withColumn("_local", local).join(carry, [token, "_bucket"], "inner")
    return counted.withColumn("running_count", (F.coalesce("_carry", F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_carry")
