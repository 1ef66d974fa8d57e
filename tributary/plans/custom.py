"""Queries that run user code: record processors, folds, scalar functions and keyed state.

Each is a small, realistic example of the entry point it exercises, built on
the same tables as the built-in jobs so the two can be checked against each other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tributary.operators import custom
from tributary.operators import ticks as tk
from tributary.operators.transactions import instalment_candidates, with_account
from tributary.plans.cards import card_landing
from tributary.plans.ticks import typed_ticks
from tributary.session import scratch_path
from tributary.sources.topics import distinct_records, read_table, table_path
from tributary.streaming import jobs, runner, sinks

# Instalment plans offered on a qualifying transaction, in months.
TENURE_MONTHS = (3, 6, 9, 12, 24)
PLAN_SCHEMA = ("source_partition int, source_offset long, account_id string, amount long, "
               "tenure_months int, monthly_instalment long")


def instalment_plans(record: dict) -> list[dict]:
    """Record code: one plan per tenure for a qualifying transaction (ceiling division)."""
    amount = int(record["amount"])
    return [{"source_partition": record["partition"], "source_offset": record["offset"],
             "account_id": record["account"], "amount": amount, "tenure_months": months,
             "monthly_instalment": -(-amount // months)} for months in TENURE_MONTHS]


def process_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instalment plans generated by record code for every qualifying transaction."""
    cands = with_account(instalment_candidates(card_landing(spark, base_dir)))
    once = distinct_records(cands.select("partition", "offset", "account", "amount"))
    return custom.process_records(once, instalment_plans, PLAN_SCHEMA)


FOLD_SCHEMA = ("symbol string, window_start timestamp, window_end timestamp, n long, total long, avg_price long")


def _start_fold() -> tuple[int, int]:
    return (0, 0)


def _add_tick(acc: tuple[int, int], tick: dict) -> tuple[int, int]:
    return (acc[0] + 1, acc[1] + int(tick["price"]))


def _average(acc: tuple[int, int]) -> dict:
    n, total = acc
    quotient = abs(total) // n
    return {"n": n, "total": total, "avg_price": quotient if total >= 0 else -quotient}


def fold_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute tick windows per symbol folded by user code: count, total, truncated average."""
    valid = typed_ticks(spark, base_dir).select("symbol", "price", *tk.TICK_ORDER)
    return custom.fold_by_key(valid, ["symbol"], tk.TICK_ORDER, FOLD_SCHEMA, initializer=_start_fold,
                              aggregator=_add_tick, finish=_average, window_seconds=60)


@pandas_udf(StringType())
def location_key(lines: pd.Series) -> pd.Series:
    """User key selector: the location id of an employee line ('' when malformed)."""
    parts = lines.str.rstrip(",").str.split(",")
    return parts.map(lambda p: p[2] if len(p) == 3 else "")


@pandas_udf(StringType())
def surname_first(lines: pd.Series) -> pd.Series:
    """User value mapper: 'last:first' of an employee line (':' when malformed)."""
    parts = lines.str.rstrip(",").str.split(",")
    return parts.map(lambda p: f"{p[1]}:{p[0]}" if len(p) == 3 else ":")


def map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee lines re-keyed by location id with 'last:first' values, by user scalar functions."""
    lines = distinct_records(read_table(spark, base_dir, "employee_lines")).where(F.col("value").isNotNull())
    mapped = custom.map_values(lines, value=surname_first("value"), key=location_key("value"))
    return mapped.select("partition", "offset", "timestamp", "key", "value")


def _exactly_once_log(spark: SparkSession, base_dir: str, table: str, schema=None) -> str:
    """Replay a landing into a fresh exactly-once log and return the log's path."""
    log = scratch_path(spark, f"{table}-log")
    landing = read_table(spark, base_dir, table)
    runner.finish(jobs.start_exactly_once_log(spark, table_path(base_dir, table), log, log + "-ckpt",
                                              schema=schema or landing.schema, available_now=True))
    return log


def process_with_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Durable per-word counts kept in keyed state by a stateful processor (keyed, non-null lines, each line once).

    A timer emits a word's count a second after its last input; the result is the last of these per word.
    """
    log = _exactly_once_log(spark, base_dir, "text_lines")
    out = scratch_path(spark, "word-counter")
    runner.finish_timers(runner.start(jobs.word_counter_stream(spark, log, settle_ms=1000), out + "-ckpt",
                                      sinks.batch_overwriter(out), output_mode="update", processing_time="0 seconds"))
    settled = spark.read.parquet(out).where(F.col("source") == "timer")
    return settled.groupBy("word").agg(F.max("count").alias("count"))


def live_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee and location topics joined live: each employee line with the location name current at its time."""
    emp_log = _exactly_once_log(spark, base_dir, "employee_lines")
    loc_log = _exactly_once_log(spark, base_dir, "location_lines")
    out = scratch_path(spark, "live-join")
    runner.finish(jobs.start_live_join(spark, emp_log, loc_log, out, out + "-ckpt", available_now=True))
    return spark.read.parquet(out).drop("batch_id")


# Reference SQL (DuckDB dialect) for the user-code queries with a fixed answer.

EMPLOYEES_REKEYED_BY_LOCATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM employee_lines WHERE value IS NOT NULL),
f AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM e)
SELECT "partition", "offset", "timestamp",
       CASE WHEN len(p) = 3 THEN p[3] ELSE '' END AS key,
       CASE WHEN len(p) = 3 THEN p[2] || ':' || p[1] ELSE ':' END AS value
FROM f
"""
