"""Connected components of a link table, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import saved


def _distinct_state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, root`` for each end of a link (``a, b``): the smallest id that links lead to from it.  Roots are left out.

    Alternates two steps until nothing changes.  First each node hands its larger neighbours to the smallest node it
    knows, then it hands over its smaller ones.  Each step keeps at most one row per link, so a node with very many
    links stays a set of rows that the join can split, and the number of rounds grows with the logarithm of the size.
    """
    edges = saved(spark, links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    state = _distinct_state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = saved(spark, both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")),
                    "lowest")
        edges = saved(spark, both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .distinct(), "links")
        low = saved(spark, edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        handed = edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(spark, handed.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, state = state, _distinct_state(edges)
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))


def first_ancestors(spark: SparkSession, parents: DataFrame) -> DataFrame:
    """``id, root`` for each row of ``parents`` (``id, parent_id``): the ancestor that has no parent itself.

    Each id has one parent, smaller than itself.  In each round an id that hasn't reached its root yet jumps to where its
    present ancestor points, so jumps double in length.  Finished ids take no part in later rounds.
    """
    links = saved(spark, parents.select("id", F.col("parent_id").alias("up"), F.lit(False).alias("found")), "parents")
    tops = links.select(F.col("up").alias("id")).distinct().join(links, "id", "left_anti")
    known = saved(spark, tops.select("id", F.col("id").alias("up"), F.lit(True).alias("found")), "first-messages")
    finished, waiting = links.where("found").select("id", F.col("up").alias("root")), links
    while not waiting.isEmpty():
        ahead = known.unionByName(waiting).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("found").alias("last"))
        moved = saved(spark, waiting.select("id", "up").join(ahead, "up").select(
            "id", F.col("next").alias("up"), F.col("last").alias("found")), "ancestors")
        done, waiting = moved.where("found"), moved.where("NOT found")
        known = known.unionByName(done)
        finished = finished.unionByName(done.select("id", F.col("up").alias("root")))
    return finished
