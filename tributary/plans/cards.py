"""Queries over the card transaction topic (``card_txns``).

The topic is a landing: a record may be stored several times with the same
``(topic, partition, offset)``, so every query starts from
:func:`~tributary.sources.topics.distinct_records`, a shuffle on the record id
that spreads evenly whatever the key skew.  Aggregations by account run after it
with partial (map-side) aggregation, so a hot account becomes one partial row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import MICROS_PER_SECOND, floor_time, parse_duration
from tributary.operators import transactions as tx
from tributary.operators.scans import carried_totals, running_max_before
from tributary.operators.sessions import sessions
from tributary.operators.words import running_counts
from tributary.sources.topics import distinct_records, read_table

CARD_TABLE = "card_txns"


def card_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card topic as landed, copies included.

    Payload parsing runs before the first shuffle, so a landing with fewer
    splits than cores is spread out first.
    """
    return read_table(spark, base_dir, CARD_TABLE)


def card_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per card record, every column kept."""
    return distinct_records(card_landing(spark, base_dir))


def transaction_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every readable transaction payload.

    Payloads are parsed where they are read; only the typed rows are shuffled
    to remove landing copies.
    """
    parsed = tx.parse_transactions(card_landing(spark, base_dir))
    return distinct_records(parsed.where("is_valid").select(
        "partition", "offset", "timestamp", "account_id", "holder_name", "amount", "transaction_time"))


def transaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine side of the ingest: unreadable records with a reason."""
    parsed = tx.parse_transactions(card_landing(spark, base_dir), full=False)
    return distinct_records(parsed.where(~F.col("is_valid")).select(
        "partition", "offset", "timestamp", F.col("value").alias("raw_value"), "reject_reason"))


def decode_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record key and value as text, with a flag for bytes that are not UTF-8."""
    return distinct_records(tx.decode_envelope(card_landing(spark, base_dir)))


def stream_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record once, bytes unchanged (the batch replay of the mirror stream)."""
    return distinct_records(card_landing(spark, base_dir).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "key", "value", "timestamp"))


def instalment_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions above the instalment threshold, key and payload bytes unchanged.

    The amount filter runs where records are read, so only candidates are
    shuffled to remove landing copies.
    """
    cands = tx.instalment_candidates(card_landing(spark, base_dir))
    return distinct_records(cands.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "key", "value", "timestamp", "amount"))


def dedup_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exactly-once log: one row per (topic, partition, offset)."""
    return card_records(spark, base_dir).select("key", "value", "topic", "partition", "offset", "timestamp")


def duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose key and value bytes repeat at other offsets (producer retries).

    A narrow pass over (hash of key and value, record id) finds the hashes seen
    at two or more records; only records with such a hash are grouped by their
    exact bytes, so payloads of the (many) unique records are never shuffled.
    """
    landing = card_landing(spark, base_dir).where(F.col("value").isNotNull()).withColumn(
        "_h", F.xxhash64(F.coalesce(F.col("key"), F.lit(bytearray())), F.col("key").isNull(), "value"))
    repeated = (distinct_records(landing.select("_h", "partition", "offset"))
                .groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h"))
    suspects = landing.join(repeated, "_h", "left_semi")
    records = distinct_records(suspects.select("key", "value", "partition", "offset", "timestamp"))
    return (records.groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_timestamp"))
            .where(F.col("copies") >= 2))


def partition_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, bytes and null keys per topic partition and hour."""
    narrow = card_landing(spark, base_dir).select(
        "partition", "offset", floor_time("timestamp", 3600).alias("hour_start"),
        F.octet_length("value").alias("_bytes"), F.col("key").isNull().alias("_null_key"))
    return (distinct_records(narrow).groupBy("partition", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if("_null_key").alias("null_keys")))


def _keyed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids of keyed records with the account and record time (narrow, one row per record)."""
    keyed = tx.with_account(card_landing(spark, base_dir)).where(F.col("key").isNotNull())
    return distinct_records(keyed.select("partition", "offset", "timestamp", "account"))


def account_transaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time record count per account key."""
    return _keyed_ids(spark, base_dir).groupBy(F.col("account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("records"))


def account_latest_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table view of the topic: latest record per account; a null value deletes it.

    Landing copies cannot change which record is latest, so no de-duplication
    is needed: ``max_by`` keeps one candidate per account in each task.
    """
    from tributary.operators.tables import latest_by_key
    records = tx.with_account(card_landing(spark, base_dir)).where(F.col("key").isNotNull())
    latest = latest_by_key(records, ["account"], ["timestamp", "partition", "offset"],
                           ["value", "timestamp", "partition", "offset"], count_versions=False)
    return latest.where(F.col("value").isNotNull()).select(
        F.col("account").alias("account_id"), "value", "timestamp", "partition", "offset")


def valid_card_amounts(spark: SparkSession, base_dir: str, *extra) -> DataFrame:
    """Valid records as narrow rows (record id, time, account, amount, extras), one per record."""
    valid = tx.valid_amounts(card_landing(spark, base_dir))
    return distinct_records(valid.select("partition", "offset", "timestamp", "account", "amount", *extra))


def account_hourly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total and truncated average of valid amounts per account and hour.

    A total beyond 64 bits is null; the average is exact all the same.
    """
    valid = valid_card_amounts(spark, base_dir).where(F.col("account").isNotNull())
    agg = (valid.groupBy(F.col("account").alias("account_id"), floor_time("timestamp", 3600).alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("n"), tx.exact_total("amount").alias("total")))
    return agg.select("account_id", "hour_start", "n", tx.as_long(F.col("total")).alias("total"),
                      F.expr("total div n").alias("avg_amount"))


def instalment_candidates_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: qualifying transactions, their total (null beyond 64 bits) and the latest one's time."""
    cands = valid_card_amounts(spark, base_dir).where(
        F.col("account").isNotNull() & (F.col("amount") > F.lit(tx.INSTALMENT_THRESHOLD)))
    return (cands.groupBy(F.col("account").alias("account_id"))
            .agg(F.count(F.lit(1)).alias("candidates"), tx.as_long(tx.exact_total("amount")).alias("total"),
                 F.max("timestamp").alias("last_time")))


def hourly_instalment_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: records landed, readable records, candidates and their total (null beyond 64 bits)."""
    parsed = tx.parse_transactions(card_landing(spark, base_dir), full=False)
    narrow = distinct_records(parsed.select("partition", "offset", floor_time("timestamp", 3600).alias("hour_start"),
                                            "is_valid", "amount"))
    is_cand = F.col("is_valid") & (F.col("amount") > F.lit(tx.INSTALMENT_THRESHOLD))
    return (narrow.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_valid").alias("valid"),
                 F.count_if(is_cand).alias("candidates"),
                 tx.as_long(F.coalesce(tx.exact_total(F.when(is_cand, F.col("amount"))), F.lit(0))).alias("candidate_total")))


def account_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each account's valid transactions grouped into sessions of continuous use, to spot bursts of spending."""
    valid = valid_card_amounts(spark, base_dir, "topic").withColumnRenamed("account", "account_id")
    return sessions(valid, "account_id", "amount", gap_seconds)


def account_counts_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count of each account after every record, in order of arrival.

    A record arrives at the greatest time seen so far in its topic partition, its own included.
    """
    records = distinct_records(tx.with_account(card_landing(spark, base_dir)).select(
        "topic", "partition", "offset", "timestamp", "account"))
    timed = running_max_before(records, "timestamp", "before", group=["topic", "partition"])
    keyed = timed.withColumn("arrival", F.greatest("timestamp", "before")).where(F.col("account").isNotNull())
    counted = running_counts(keyed, "account", time="arrival", order=["arrival", "partition", "offset", "topic"])
    return counted.select("topic", "partition", "offset", F.col("account").alias("account_id"),
                          F.col("running_count").alias("records"))


def topic_replay(spark: SparkSession, base_dir: str, end: str = "2025-06-15T00:00:00Z") -> DataFrame:
    """Each partition from its first offset up to the first record at or after ``end``.

    The cut-off per partition is a minimum, which landing copies cannot change,
    so it is taken from a narrow scan of the landing.
    """
    from tributary.operators.scans import replay_until
    landing = card_landing(spark, base_dir)
    replayed = replay_until(landing, end, cutoff_source=landing.select("partition", "offset", "timestamp"))
    return distinct_records(replayed.select("partition", "offset", "key", "value", "timestamp"))


def approx_distinct_accounts_hourly(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Per hour: exact keyed records and the estimated number of distinct account keys."""
    from tributary.operators.sketches import distinct_estimate
    keyed = _keyed_ids(spark, base_dir)
    agg = keyed.groupBy(floor_time("timestamp", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), distinct_estimate("account", lg_k).alias("_est"))
    return agg.select("hour_start", "records", F.least("_est", "records").cast("long").alias("accounts"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: valid amount count, approximate median and 95th percentile."""
    from tributary.functions.time import utc_date
    valid = valid_card_amounts(spark, base_dir)
    agg = valid.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_heavy_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts sending at least 1% of keyed records, counts within 0.1% of all records."""
    from tributary.operators.sketches import heavy_hitters
    hh = heavy_hitters(_keyed_ids(spark, base_dir), "account", support=0.01, k=1000)
    return hh.select(F.col("account").alias("account_id"), F.col("cnt").alias("records"))


def unusual_transactions(spark: SparkSession, base_dir: str, span: str = "7 days", factor: int = 5, min_records: int = 10) -> DataFrame:
    """Records whose amount is more than ``factor`` times the average of their account in the ``span`` before.

    Running totals up to a record's time, less those up to the start of its span, give its history.  They are carried per
    account and instant, so neither pairs of records nor whole accounts are put together.
    """
    seconds = parse_duration(span)
    valid = valid_card_amounts(spark, base_dir, "topic").where("account IS NOT NULL")
    moved = F.timestamp_micros(F.unix_micros("timestamp") - seconds * MICROS_PER_SECOND)
    amount, nothing = F.col("amount").cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)")
    points = valid.select("account", F.stack(F.lit(2), "timestamp", F.lit(1), amount, moved, F.lit(0), nothing).alias("at", "n", "total"))
    instants = points.groupBy("account", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    earlier = carried_totals(instants, "account", "at", {"n": F.sum, "total": F.sum}, span_seconds=3600).na.fill(0)
    at_end = earlier.select("account", F.col("at").alias("timestamp"), F.col("n").alias("_n"), F.col("total").alias("_total"))
    at_start = earlier.select("account", F.col("at").alias("_start"), F.col("n").alias("_n0"), F.col("total").alias("_total0"))
    judged = valid.withColumn("_start", moved).join(at_end, ["account", "timestamp"]).join(at_start, ["account", "_start"])
    return judged.withColumns({"prior_n": F.col("_n") - F.col("_n0"),
                               "prior_total": (F.col("_total") - F.col("_total0")).cast("decimal(38,0)")}).where(
        (F.col("prior_n") >= min_records)
        & (F.col("amount").cast("decimal(19,0)") * F.col("prior_n").cast("decimal(12,0)") > F.col("prior_total") * factor)).select(
        "topic", "partition", "offset", F.col("account").alias("account_id"), "timestamp", "amount", "prior_n", "prior_total")


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# queries whose result plain SQL states exactly.

DISTINCT_CARD_RECORDS_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, key, value, "timestamp"
FROM card_txns
"""

EXACTLY_ONCE_LOG_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM card_txns
"""

DECODED_ENVELOPE_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp",
       try(decode(key)) AS key_text, try(decode(value)) AS value_text,
       coalesce(try(decode(value)) IS NOT NULL, false) AS value_valid
FROM card_txns
"""

DUPLICATE_SUBMISSIONS_SQL = """
WITH r AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM card_txns WHERE value IS NOT NULL)
SELECT key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp
FROM r GROUP BY key, value HAVING count(*) >= 2
"""

PARTITION_HOURLY_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM card_txns)
SELECT "partition", to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM r GROUP BY 1, 2
"""

ACCOUNT_RECORD_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key FROM card_txns WHERE key IS NOT NULL)
SELECT decode(key) AS account_id, count(*) AS records FROM r GROUP BY 1
"""

LATEST_RECORD_PER_ACCOUNT_SQL = """
WITH r AS (SELECT DISTINCT * FROM card_txns WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM r)
SELECT decode(key) AS account_id, value, "timestamp", "partition", "offset" FROM l WHERE rn = 1 AND value IS NOT NULL
"""

REPLAY_UNTIL_MID_MONTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM card_txns),
c AS (SELECT "partition", min("offset") AS cut FROM r
      WHERE "timestamp" >= TIMESTAMPTZ '2025-06-15 00:00:00+00' GROUP BY 1)
SELECT r."partition", r."offset", r.key, r.value, r."timestamp"
FROM r LEFT JOIN c ON r."partition" = c."partition"
WHERE c.cut IS NULL OR r."offset" < c.cut
"""

ACCOUNT_COUNT_UPDATES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM card_txns),
a AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival FROM r)
SELECT topic, "partition", "offset", decode(key) AS account_id,
       count(*) OVER (PARTITION BY key ORDER BY arrival, "partition", "offset", topic ROWS UNBOUNDED PRECEDING) AS records
FROM a WHERE key IS NOT NULL
"""
