"""Point-in-time aggregates: what had happened for a key strictly before each fact.

Facts (such as offers) and events (such as transactions) are put in one table
and cut into time buckets per key.  A window inside each (key, bucket) gives
the events earlier in the same bucket; per-bucket totals, aggregated map-side,
are carried forward over days and then over the buckets of a day.  A hot key is
spread over many buckets and tasks, and no fact-event pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tributary.functions.time import floor_time
from tributary.operators.scans import carried_totals


def _not_null(c: str, dtype: DataType) -> Column:
    """``c`` declared non-nullable (its rows are already filtered to non-null values)."""
    if isinstance(dtype, StringType):
        return F.coalesce(F.col(c), F.lit(""))
    if isinstance(dtype, NumericType):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype))
    return F.col(c)


def prior_activity(facts: DataFrame, events: DataFrame, key: str, sums: list[str],
                   fact_ts: str = "timestamp", event_ts: str = "timestamp",
                   bucket_seconds: int = 1) -> DataFrame:
    """Add to each fact ``prior_<m>`` (sum of event column ``m``) and ``prior_last``
    (latest event time) over the key's events stamped strictly before the fact.

    Events with the fact's exact time are not before it.  Sums are 0 and
    ``prior_last`` null when there are none.  A sum beyond 64 bits is null.
    """
    fact_cols = facts.columns
    kinds = {m: "decimal(20,0)" if dict(events.dtypes)[m] == "bigint" else "long" for m in sums}
    zero = {m: F.lit(0).cast(kinds[m]) for m in sums}
    f = facts.select(*[F.col(c) for c in fact_cols], F.col(key).alias("_k"), F.col(fact_ts).alias("_t"),
                     F.lit(0).alias("_tie"), F.lit(True).alias("_is_fact"),
                     *[v.alias(f"_m_{m}") for m, v in zero.items()], F.lit(None).cast("timestamp").alias("_ets"))
    e = events.select(*[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols],
                      F.col(key).alias("_k"), F.col(event_ts).alias("_t"), F.lit(1).alias("_tie"),
                      F.lit(False).alias("_is_fact"),
                      *[F.col(m).cast(kinds[m]).alias(f"_m_{m}") for m in sums], F.col(event_ts).alias("_ets"))
    # Both the in-bucket window and the bucket totals read these rows.  When
    # the events come from a de-duplicating aggregate, both branches share its
    # shuffle (Spark reuses the identical exchange), so the events are read and
    # cleaned once; the totals aggregate map-side before their own small shuffle.
    # Non-nullable join keys keep the optimizer from inferring null filters that
    # would make the two branches' inputs differ and defeat the shared shuffle.
    u = (f.unionByName(e).where(F.col("_k").isNotNull())
         .withColumns({"_k": _not_null("_k", facts.schema[key].dataType),
                       "_b": F.coalesce(floor_time("_t", bucket_seconds), F.timestamp_micros(F.lit(0)))}))

    inside = Window.partitionBy("_k", "_b").orderBy("_t", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    within = u.select(*fact_cols, "_k", "_b", "_is_fact",
                      *[F.coalesce(F.sum(f"_m_{m}").over(inside), F.lit(0)).alias(f"_w_{m}") for m in sums],
                      F.max("_ets").over(inside).alias("_w_last")).where("_is_fact").drop("_is_fact")

    per_bucket = u.groupBy("_k", "_b").agg(*[F.sum(f"_m_{m}").alias(f"_s_{m}") for m in sums],
                                           F.max("_ets").alias("_s_last"))
    carried = carried_totals(per_bucket, "_k", "_b", {**{f"_s_{m}": F.sum for m in sums}, "_s_last": F.max})
    carry = carried.select("_k", "_b", *[F.coalesce(f"_s_{m}", F.lit(0)).alias(f"_c_{m}") for m in sums],
                           F.col("_s_last").alias("_c_last"))
    joined = within.join(carry, ["_k", "_b"], "inner")
    return joined.select(*fact_cols, *[(F.col(f"_w_{m}") + F.col(f"_c_{m}")).try_cast("long").alias(f"prior_{m}")
                                       for m in sums],
                         F.greatest("_w_last", "_c_last").alias("prior_last"))


def latest_version(facts: DataFrame, versions: DataFrame, key: str, version: str, fact_ts: str = "timestamp",
                   bucket_seconds: int = 60) -> DataFrame:
    """Add to each fact the newest ``version`` of its key at or before its time, null where there is none.

    ``version`` is a struct whose fields order the versions, the first being ``timestamp``.  It should name a record rather
    than hold its payload.  The newest version is carried over time buckets, so neither a frequent key's history nor its
    facts end up in one task, and the versions may be too many to broadcast.
    """
    as_facts = facts.select(F.col(key).alias("_k"), F.col(fact_ts).alias("_t"), F.struct(*facts.columns).alias("_fact"))
    as_versions = versions.select(F.col(key).alias("_k"), F.col(version)["timestamp"].alias("_t"), F.col(version).alias("_v"))
    rows = as_facts.unionByName(as_versions, allowMissingColumns=True).withColumn("_b", floor_time("_t", bucket_seconds))
    carried = carried_totals(rows.groupBy("_k", "_b").agg(F.max("_v").alias("_before")), "_k", "_b", {"_before": F.max})
    inside = Window.partitionBy("_k", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_within", F.max("_v").over(inside)).where("_fact IS NOT NULL").join(carried, ["_k", "_b"])
    return found.select("_fact.*", F.coalesce("_within", "_before").alias(version))
