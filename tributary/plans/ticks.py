"""Queries over the price tick topic (``stock_ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.codec import printable
from tributary.functions.time import floor_time, millis_between
from tributary.operators import ticks as tk
from tributary.operators.scans import distinct_in_blocks
from tributary.operators.sessions import silences
from tributary.operators.tables import latest_by_key
from tributary.session import scratch_path
from tributary.sources.topics import distinct_records, read_table, table_path
from tributary.streaming import jobs, runner

TICK_TABLE = "stock_ticks"


def tick_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, base_dir, TICK_TABLE))


def typed_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ticks as typed rows, parsed where they are read, so that copies are removed from narrow rows."""
    valid = tk.valid_ticks(read_table(spark, base_dir, TICK_TABLE))
    return distinct_records(valid.select("partition", "offset", "symbol", "price", "timestamp"))


def tick_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks: symbol, 32-bit price and record time."""
    return typed_ticks(spark, base_dir)


def tick_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine side of tick ingest."""
    rejects = tk.with_price(read_table(spark, base_dir, TICK_TABLE)).where(F.col("reject_reason").isNotNull())
    return distinct_records(rejects.select("partition", "offset", "timestamp", "key", "value", "reject_reason"))


def _blocked_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks once each, already placed by (partition, offset block) for the stream-time scan."""
    return distinct_in_blocks(read_table(spark, base_dir, TICK_TABLE))


def _window_average(spark: SparkSession, base_dir: str, seconds: int) -> DataFrame:
    kept = tk.kept_ticks(_blocked_ticks(spark, base_dir), seconds, landing=read_table(spark, base_dir, TICK_TABLE))
    return tk.window_average(kept).select("symbol", "window_start", "window_end", "n", "total", "avg_price")


def stock_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute windows per symbol, late ticks accepted for one day past the window end."""
    return _window_average(spark, base_dir, 60)


def window_average_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each revision of the streaming minute averages of both tick topics, by delivery day.

    Runs the streaming job over the topics as they have landed; its first batch takes all delivery days at once.
    """
    run = scratch_path(spark, "window-revisions")
    landings = [table_path(base_dir, name) for name in (TICK_TABLE, "auction_ticks")]
    runner.finish(jobs.start_window_averages_by_stream_time(
        spark, landings, f"{run}/averages", f"{run}/changes", f"{run}/counted", f"{run}/times", f"{run}/checkpoint",
        available_now=True))
    return spark.read.parquet(f"{run}/changes").select("batch_date", "symbol", "window_start", "n", "total", "avg_price")


def stock_second_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same average over one-second windows."""
    return _window_average(spark, base_dir, 1)


def tick_window_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute windows over the whole history, every valid tick counted however late."""
    valid = tk.with_window(typed_ticks(spark, base_dir), 60)
    return tk.window_average(valid).select("symbol", "window_start", "window_end", "n", "total", "avg_price")


def tick_window_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intermediate window average, one row per accepted tick."""
    kept = tk.kept_ticks(_blocked_ticks(spark, base_dir), 60, landing=read_table(spark, base_dir, TICK_TABLE))
    return tk.window_changelog(kept).select("partition", "offset", "symbol", "window_start", "n", "total", "avg_price")


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records stamped earlier than a record before them in their partition."""
    timed = tk.with_window(tk.with_stream_time(_blocked_ticks(spark, base_dir),
                                               landing=read_table(spark, base_dir, TICK_TABLE)), 60)
    late = timed.where(F.col("timestamp") < F.col("stream_time"))
    return late.select(
        "partition", "offset", F.col("key").alias("symbol"), "timestamp", "stream_time",
        millis_between(F.col("stream_time"), F.col("timestamp")).alias("lag_ms"),
        F.when(tk.too_late(), F.lit("dropped")).otherwise(F.lit("accepted")).alias("status"))


def symbol_latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid price per symbol by record time."""
    valid = typed_ticks(spark, base_dir)
    latest = latest_by_key(valid, ["symbol"], tk.TICK_ORDER, ["price", "timestamp"])
    return latest.select("symbol", "price", "timestamp", F.col("versions").alias("ticks"))


def symbol_tick_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and invalid ticks per symbol, with the time range they cover."""
    priced = tk.with_price(read_table(spark, base_dir, TICK_TABLE)).where(F.col("symbol").isNotNull())
    ticks = distinct_records(priced.select("partition", "offset", "timestamp", "symbol", "price"))
    return ticks.groupBy("symbol").agg(
        F.count_if(F.col("price").isNotNull()).alias("valid"),
        F.count_if(F.col("price").isNull()).alias("invalid"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def symbol_silences(spark: SparkSession, base_dir: str, quiet_seconds: int = 3600) -> DataFrame:
    """Every silence of a symbol that lasts longer than ``quiet_seconds``; unreadable ticks are signs of life too."""
    ticks = read_table(spark, base_dir, TICK_TABLE).select(F.col("key").alias("symbol"), "timestamp")
    return silences(ticks, "symbol", quiet_seconds)


def record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit line per record: topic, partition, offset and value."""
    records = tick_records(spark, base_dir)
    audit = F.concat_ws(" ", printable("topic"), F.col("partition").cast("string"),
                        F.col("offset").cast("string"), printable("value"))
    return records.select("partition", "offset", "timestamp", audit.alias("audit"))


def symbol_hourly_ohlc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly open, high, low, close and tick count per symbol."""
    valid = typed_ticks(spark, base_dir).withColumn("hour_start", floor_time("timestamp", 3600))
    order = F.struct(*tk.TICK_ORDER)
    return valid.groupBy("symbol", "hour_start").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n"))


def keyed_text_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records as 'key:value' lines, null printed as the word null."""
    records = tick_records(spark, base_dir)
    line = F.concat(printable("key"), F.lit(":"), printable("value"))
    return records.select("partition", "offset", line.alias("line"))


# Reference SQL (DuckDB dialect) for the tick queries.

_TICKS_WITH_STREAM_TIME = """
WITH r AS (SELECT DISTINCT * FROM stock_ticks),
t AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
             coalesce(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL, false)
               AS price_ok
      FROM r)
"""


def _kept_ticks_sql(seconds: int) -> str:
    return _TICKS_WITH_STREAM_TIME + f""",
k AS (SELECT key AS symbol, try_cast(value AS INTEGER) AS price, "timestamp", "partition", "offset",
             to_timestamp(floor(epoch("timestamp") / {seconds}) * {seconds}) AS window_start,
             to_timestamp(floor(epoch("timestamp") / {seconds}) * {seconds} + {seconds}) AS window_end
      FROM t
      WHERE key IS NOT NULL AND price_ok
        AND (stream_time IS NULL
             OR to_timestamp(floor(epoch("timestamp") / {seconds}) * {seconds} + {seconds})
                >= stream_time - INTERVAL 1 DAY))
"""


def _window_average_sql(source: str) -> str:
    return source + """
SELECT symbol, window_start, window_end, count(*) AS n, CAST(sum(price) AS BIGINT) AS total,
       CAST(CASE WHEN sum(price) >= 0 THEN sum(price) // count(*) ELSE -((-sum(price)) // count(*)) END AS BIGINT)
         AS avg_price
FROM k GROUP BY symbol, window_start, window_end
"""


MINUTE_WINDOW_AVERAGE_SQL = _window_average_sql(_kept_ticks_sql(60))
SECOND_WINDOW_AVERAGE_SQL = _window_average_sql(_kept_ticks_sql(1))

MINUTE_WINDOW_RECOMPUTE_SQL = _window_average_sql("""
WITH r AS (SELECT DISTINCT * FROM stock_ticks),
k AS (SELECT key AS symbol, try_cast(value AS INTEGER) AS price,
             to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
             to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) AS window_end
      FROM r WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL)
""")

MINUTE_WINDOW_CHANGELOG_SQL = _kept_ticks_sql(60) + """,
c AS (SELECT "partition", "offset", symbol, window_start,
             count(*) OVER w AS n, CAST(sum(price) OVER w AS BIGINT) AS total
      FROM k WINDOW w AS (PARTITION BY symbol, window_start ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT "partition", "offset", symbol, window_start, n, total,
       CAST(CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT) AS avg_price
FROM c
"""

WINDOW_REVISIONS_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_ticks UNION SELECT DISTINCT * FROM auction_ticks),
t AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
             to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start
      FROM r),
d AS (SELECT key AS symbol, window_start, CAST(greatest(stream_time, "timestamp") AS DATE) AS batch_date,
             count(*) AS n, sum(CAST(value AS BIGINT)) AS total
      FROM t
      WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
        AND (stream_time IS NULL OR window_start + INTERVAL 1 MINUTE >= stream_time - INTERVAL 1 DAY)
      GROUP BY ALL),
c AS (SELECT batch_date, symbol, window_start, CAST(sum(n) OVER w AS BIGINT) AS n, CAST(sum(total) OVER w AS BIGINT) AS total
      FROM d WINDOW w AS (PARTITION BY symbol, window_start ORDER BY batch_date))
SELECT *, CAST(CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT) AS avg_price FROM c
"""

LATE_TICKS_SQL = _TICKS_WITH_STREAM_TIME + """
SELECT "partition", "offset", key AS symbol, "timestamp", stream_time,
       epoch_ms(stream_time) - epoch_ms("timestamp") AS lag_ms,
       CASE WHEN to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) < stream_time - INTERVAL 1 DAY
            THEN 'dropped' ELSE 'accepted' END AS status
FROM t WHERE "timestamp" < stream_time
"""

VALID_TICKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_ticks)
SELECT "partition", "offset", key AS symbol, try_cast(value AS INTEGER) AS price, "timestamp"
FROM r WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
"""

LATEST_PRICE_PER_SYMBOL_SQL = """
WITH v AS (""" + VALID_TICKS_SQL + """),
l AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
             count(*) OVER (PARTITION BY symbol) AS ticks FROM v)
SELECT symbol, price, "timestamp", ticks FROM l WHERE rn = 1
"""

TICK_COUNTS_PER_SYMBOL_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_ticks WHERE key IS NOT NULL),
v AS (SELECT *, coalesce(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL, false)
               AS ok FROM r)
SELECT key AS symbol, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM v GROUP BY 1
"""

TICK_AUDIT_LINES_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp",
       topic || ' ' || CAST("partition" AS VARCHAR) || ' ' || CAST("offset" AS VARCHAR) || ' ' || coalesce(value, 'null')
         AS audit
FROM stock_ticks
"""

HOURLY_OHLC_SQL = """
WITH v AS (""" + VALID_TICKS_SQL + """)
SELECT symbol, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start,
       first(price ORDER BY "timestamp", "partition", "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", "partition", "offset") AS close, count(*) AS n
FROM v GROUP BY 1, 2
"""

KEYED_TEXT_LINES_SQL = """
SELECT DISTINCT "partition", "offset", coalesce(key, 'null') || ':' || coalesce(value, 'null') AS line FROM stock_ticks
"""

HOUR_LONG_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT key AS symbol, "timestamp" AS silent_from FROM stock_ticks WHERE key IS NOT NULL),
n AS (SELECT *, lead(silent_from) OVER (PARTITION BY symbol ORDER BY silent_from) AS silent_until FROM t)
SELECT * FROM n
WHERE silent_from + INTERVAL 1 HOUR < coalesce(silent_until, (SELECT max("timestamp") FROM stock_ticks))
"""
