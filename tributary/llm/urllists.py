"""Which web captures were on a block list at the moment they were fetched.

List changes are dated, so the answer for a capture depends on its fetch time.  The changes of each entry become
validity intervals, and each capture is joined to the intervals of its host and the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import saved


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or final dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::[0-9]*)?(?:[/?#]|$)", 1))
    return F.when(host != "", host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list, domain, since, until`` from ``list, domain, listed, changed_at``.

    ``listed`` tells whether a change adds the domain to the list or takes it off.  An interval includes its start, and
    its end is the next change of the same entry, or null.  Of changes at the same time, one that adds wins.  Changes
    with a null are skipped.
    """
    dated = changes.select("list", F.lower("domain").alias("domain"), "listed", "changed_at").dropna()
    settled = dated.groupBy("list", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "domain").orderBy("changed_at"))
    return settled.withColumn("until", following).where("listed").select(
        "list", "domain", F.col("changed_at").alias("since"), "until")


def captures_on_lists(spark: SparkSession, captures: DataFrame, changes: DataFrame, id_col: str = "page_id",
                      url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``id_col, host, time_col, blocked, lists`` for each capture: the lists that had its host, or a domain above it, when fetched.

    ``lists`` is sorted, and empty if ``blocked`` is false.  A capture without a host or a fetch time is on no list.
    Captures without an id are left out, and of several captures with one id each has the lists of its own fetch time.
    """
    seen = captures.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                           F.col(time_col).alias("fetched_at")).where("id IS NOT NULL")
    intervals = saved(spark, validity_intervals(changes), "list-intervals")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    named = seen.where("host IS NOT NULL").select("id", "host", "fetched_at", F.explode(domains).alias("domain"))
    hits = named.join(intervals, "domain").where("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
    lists = hits.groupBy("id", "host", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return seen.join(lists, ["id", "host", "fetched_at"], "left").select(
        F.col("id").alias(id_col), "host", F.col("fetched_at").alias(time_col), F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
