"""Joins of a record stream with a keyed table that changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(changes: DataFrame, key: str, order_by: list[str], ts: str = "timestamp",
                      value: str | None = None) -> DataFrame:
    """Each version of a keyed table with the interval it is current in.

    ``valid_from`` is the version's time and ``valid_to`` the next version's time
    (null for the current one).  Versions with equal times get empty intervals
    except the last in ``order_by``.  A row with a null ``value`` deletes the key:
    it ends the version before it and is no version itself.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    versions = changes.withColumns({"valid_from": F.col(ts), "valid_to": F.lead(ts).over(w)})
    return versions.where(F.col(value).isNotNull()) if value else versions


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_ts: str = "timestamp") -> DataFrame:
    """Inner join of each fact with the table version current at the fact's time.

    A version takes effect at its own time, so a fact at the same instant sees
    it.  ``versions`` comes from :func:`version_intervals`; each fact matches at
    most one version, so no per-fact aggregation or shuffle of the facts is
    needed when the table is broadcast.
    """
    right = versions
    cond = ((facts[key] == right[key]) & (right["valid_from"] <= facts[fact_ts])
            & (right["valid_to"].isNull() | (facts[fact_ts] < right["valid_to"])))
    return facts.join(right, cond, "inner").drop(right[key])


def lookup_join(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of each fact with the final table (one row per key)."""
    return facts.join(table, key, "inner")


def first_seen(changes: DataFrame, key: str, ts: str = "timestamp") -> DataFrame:
    return changes.groupBy(key).agg(F.min(ts).alias("first_time"))


def left_lookup(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of each fact with a keyed table."""
    return facts.join(table, key, "left")
