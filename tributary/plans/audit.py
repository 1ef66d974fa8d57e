"""Landing audits across all topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.prices import price_int
from tributary.functions.text import comma_fields
from tributary.operators.transactions import parse_transactions
from tributary.plans.cards import card_landing
from tributary.sources.topics import distinct_records, read_table

LOG_TABLES = ["card_txns", "stock_ticks", "text_lines", "employee_lines", "location_lines"]


def _positions(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name).select("topic", "partition", "offset", "timestamp")


def offset_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, records present, missing offsets and re-deliveries."""
    rows = reduce(DataFrame.unionByName, [_positions(spark, base_dir, t) for t in LOG_TABLES])
    per_record = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("timestamp").alias("_ts"))
    agg = per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("_copies").alias("_rows"), F.max("_ts").alias("max_timestamp"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("_rows") - F.col("records")).alias("redelivered"), "max_timestamp")


def _validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of each topic with whether its ingest rule accepts it.

    Validity is decided where records are read; copies are removed from the
    narrow (topic, partition, offset, ok) rows.
    """
    cards = parse_transactions(card_landing(spark, base_dir), full=False).select(
        "topic", "partition", "offset", F.col("is_valid").alias("ok"))
    ticks = read_table(spark, base_dir, "stock_ticks").select(
        "topic", "partition", "offset", (F.col("key").isNotNull() & price_int("value").isNotNull()).alias("ok"))

    def fields_ok(name: str, n: int) -> DataFrame:
        ok = F.col("value").isNotNull() & (F.size(comma_fields("value")) == F.lit(n))
        return read_table(spark, base_dir, name).select("topic", "partition", "offset",
                                                        F.coalesce(ok, F.lit(False)).alias("ok"))

    narrow = [cards, ticks, fields_ok("employee_lines", 3), fields_ok("location_lines", 2)]
    return reduce(DataFrame.unionByName, [distinct_records(df) for df in narrow])


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: records, records its ingest rules accept, and records set aside."""
    agg = _validity(spark, base_dir).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce("ok", F.lit(False))).alias("valid"))
    return agg.withColumn("rejected", F.col("records") - F.col("valid"))


# Reference SQL (DuckDB dialect) for the offset audit.

OFFSET_GAPS_SQL = """
WITH rows AS (
  SELECT topic, "partition", "offset", "timestamp" FROM card_txns
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM stock_ticks
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_lines
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM employee_lines
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM location_lines),
per AS (SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts FROM rows GROUP BY 1, 2, 3)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       max(ts) AS max_timestamp
FROM per GROUP BY 1, 2
"""

LINE_AND_TICK_REJECT_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT topic, "partition", "offset",
                  coalesce(key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+')
                           AND try_cast(value AS INTEGER) IS NOT NULL, false) AS ok FROM stock_ticks),
e AS (SELECT DISTINCT topic, "partition", "offset",
             coalesce(len(string_split(regexp_replace(value, ',+$', ''), ',')) = 3, false) AS ok FROM employee_lines),
l AS (SELECT DISTINCT topic, "partition", "offset",
             coalesce(len(string_split(regexp_replace(value, ',+$', ''), ',')) = 2, false) AS ok FROM location_lines),
a AS (SELECT * FROM t UNION ALL SELECT * FROM e UNION ALL SELECT * FROM l)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS rejected
FROM a GROUP BY topic
"""
