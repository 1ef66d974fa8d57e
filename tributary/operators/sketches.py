"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``),
which keeps an exact list of hashed coupons while a group is small and a
fixed-size register array (2^lg_k entries) once it grows, so small groups are
counted exactly and large ones within about 0.8 / sqrt(2^lg_k / 1.2).
Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).  All
aggregate partially on the map side.  Heavy hitters use a Misra-Gries summary of ``k``
counters per task, merged by summing: every estimate is at most the true count
and at least the true count minus ``N / (k + 1)`` (Agarwal et al., *Mergeable
Summaries*, PODS 2012), whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import ship_package

_SUMMARY_SCHEMA = "item string, cnt long, is_total boolean"


def _misra_gries(k: int, item_col: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch[item_col]
            total += len(items)
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(str), "cnt": counters.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [total], "is_total": [True]})],
                        ignore_index=True)
    return summarize


def heavy_hitters(df: DataFrame, item: str, support: float, k: int) -> DataFrame:
    """Items holding at least ``support`` of the rows of ``df`` (non-null ``item``).

    Returns ``item`` and ``cnt`` (an estimate within ``N / (k + 1)`` below the
    true count).  Every item at or above ``support * N`` is reported; an item is
    reported only if its true count is at least ``(support - 1/(k+1)) * N``.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(item).cast("string").alias(item)).where(F.col(item).isNotNull())
    # At most k + 1 rows per task; kept so the total and the merge share one pass.
    summaries = rows.mapInPandas(_misra_gries(k, item), _SUMMARY_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    total = summaries.where("is_total").agg(F.sum("cnt")).scalar()
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("cnt").alias("cnt"))
    threshold = (F.lit(support) - F.lit(1.0 / (k + 1))) * total
    return merged.where(F.col("cnt") >= threshold).select(F.col("item").alias(item), "cnt")


def distinct_estimate(c: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values (an aggregate expression)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
