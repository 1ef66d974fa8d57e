"""Queries over the text line topic (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.codec import json_string_literal, json_string_value
from tributary.functions.text import words
from tributary.operators import sketches
from tributary.operators.words import count_tokens, running_counts, token_occurrences
from tributary.sources.topics import distinct_records, read_table

TEXT_TABLE = "text_lines"


def text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null lines, one row per record; the topic name is not carried."""
    lines = read_table(spark, base_dir, TEXT_TABLE).where(F.col("value").isNotNull())
    return distinct_records(lines.select("partition", "offset", "timestamp", "key", "value"))


def word_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final all-time counts per token, the empty token included."""
    return count_tokens(token_occurrences(text_records(spark, base_dir), with_empty=True))


def word_count_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per non-empty word over keyed lines, as decimal text."""
    lines = text_records(spark, base_dir).where(F.col("key").isNotNull())
    counts = count_tokens(token_occurrences(lines, with_empty=False))
    return counts.select(F.col("token").alias("word"), F.col("count").cast("string").alias("count"))


def word_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intermediate count: one row per token occurrence in stream order."""
    occ = token_occurrences(text_records(spark, base_dir), with_empty=True)
    return running_counts(occ).select("partition", "offset", "pos", "token", "running_count")


def top_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word."""
    counts = count_tokens(token_occurrences(text_records(spark, base_dir), with_empty=False))
    top = counts.orderBy(F.desc("count"), F.asc("token")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("token"))).cast("int")
    return top.select(rank.alias("rank"), F.col("token").alias("word"), "count")


def word_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per source tag (the record key)."""
    lines = text_records(spark, base_dir).where(F.col("key").isNotNull())
    occ = token_occurrences(lines, with_empty=False)
    return occ.groupBy(F.col("key").alias("source"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count"))


def source_keywords(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` words that best set each source apart: frequent there, and found in few other sources."""
    counts = word_counts_by_source(spark, base_dir)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("sources"))
    every = counts.agg(F.count_distinct("source")).scalar()
    scored = counts.join(spread, "word").withColumn("_every", every).where("sources < _every").withColumn(
        "score", F.col("count") * F.log(F.col("_every") / F.col("sources")))
    # Logarithms are rounded, so that scores tie which differ by a billionth or less, as equal ones by other factors may.
    best = Window.partitionBy("source").orderBy(F.round(F.log("score"), 9).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "source", "rank", "word", "count", "sources", "score")


def word_collocations(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` pairs of successive words that stand together far more often than chance explains, by log-likelihood ratio."""
    line = text_records(spark, base_dir).select(words("value").alias("w")).where(F.size("w") > 1)
    pairs = line.select(F.inline(F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first_word"),
                                              F.expr("slice(w, 2, size(w) - 1)").alias("second_word"))))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("_f"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("_s"))
    every = counts.agg(F.sum("count").cast("double")).scalar()
    known = counts.join(firsts, "first_word").join(seconds, "second_word").withColumn("_n", every)

    def part(cell: Column, first_total: Column, second_total: Column) -> Column:
        return F.when(cell > 0, cell * F.log(cell * F.col("_n") / first_total / second_total)).otherwise(0.0)

    both, first, second, total = (F.col(c).cast("double") for c in ("count", "_f", "_s", "_n"))
    score = 2 * (part(both, first, second) + part(first - both, first, total - second)
                 + part(second - both, total - first, second) + part(total - first - second + both, total - first, total - second))
    scored = known.where(both * total > first * second).withColumn("score", score)
    best = [F.round(F.log("score"), 9).desc(), F.asc("first_word"), F.asc("second_word")]
    rank = F.row_number().over(Window.orderBy(*best)).cast("int")
    return scored.orderBy(*best).limit(n).select(rank.alias("rank"), "first_word", "second_word", "count", "score")


def payload_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines carried as JSON string literals, and parsed back."""
    lines = text_records(spark, base_dir)
    encoded = lines.select("partition", "offset", json_string_literal("value").alias("encoded"))
    return encoded.withColumn("decoded", json_string_value("encoded"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Lines, word occurrences and estimated distinct words per source and overall.

    One pass with ``rollup``: the grand total row has a null source, so the
    group of null-key lines is dropped from the per-source rows.
    """
    lines = text_records(spark, base_dir)
    occ = lines.select(F.col("key").alias("source"), F.posexplode_outer(words("value")).alias("pos", "word"))
    agg = occ.rollup("source").agg(
        F.grouping("source").alias("_total"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.count("word").alias("words"),
        sketches.distinct_estimate("word", lg_k).alias("_est"))
    agg = agg.where((F.col("_total") == 1) | F.col("source").isNotNull())
    return agg.select("source", "lines", "words", F.least("_est", "words").cast("long").alias("distinct_words"))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words holding at least 0.5% of all occurrences, with estimated counts."""
    occ = token_occurrences(text_records(spark, base_dir), with_empty=False)
    hh = sketches.heavy_hitters(occ, "token", support=0.005, k=2000)
    return hh.select(F.col("token").alias("word"), F.col("cnt").alias("count"))


# Reference SQL (DuckDB dialect) for the text queries.

_LINES = """
WITH l AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM text_lines WHERE value IS NOT NULL)
"""
_TOKENS = """
CASE WHEN value = '' THEN ['']
     WHEN NOT regexp_matches(value, '[A-Za-z0-9_]') THEN []::VARCHAR[]
     WHEN regexp_matches(value, '^[^A-Za-z0-9_]') THEN list_concat([''], regexp_extract_all(value, '[A-Za-z0-9_]+'))
     ELSE regexp_extract_all(value, '[A-Za-z0-9_]+') END
"""

TOKEN_COUNTS_SQL = _LINES + f"""
, t AS (SELECT unnest({_TOKENS}) AS token FROM l)
SELECT token, count(*) AS count FROM t GROUP BY 1
"""

WORD_COUNTS_AS_TEXT_SQL = _LINES + """
, w AS (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM l WHERE key IS NOT NULL)
SELECT word, CAST(count(*) AS VARCHAR) AS count FROM w GROUP BY 1
"""

WORD_COUNTS_SQL = _LINES + """
, w AS (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM l WHERE key IS NOT NULL)
SELECT word, count(*) AS count FROM w GROUP BY 1
"""

RUNNING_TOKEN_COUNTS_SQL = _LINES + f"""
, t AS (SELECT "partition", "offset", "timestamp", {_TOKENS} AS toks FROM l),
o AS (SELECT "partition", "offset", "timestamp", unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM t)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token,
       count(*) OVER (PARTITION BY token ORDER BY "timestamp", "partition", "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM o
"""

TOP_100_WORDS_SQL = _LINES + """
, w AS (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM l),
c AS (SELECT word, count(*) AS count FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNTS_PER_SOURCE_SQL = _LINES + """
, w AS (SELECT key AS source, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM l WHERE key IS NOT NULL)
SELECT source, word, count(*) AS count FROM w GROUP BY 1, 2
"""

DISTINCTIVE_WORDS_SQL = "WITH c AS (" + WORD_COUNTS_PER_SOURCE_SQL + """),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS sources, (SELECT count(DISTINCT source) FROM c) AS every FROM c),
k AS (SELECT *, count * ln(every / sources) AS score FROM s WHERE sources < every),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank FROM k)
SELECT source, rank, word, count, sources, score FROM r WHERE rank <= 20
"""

WORD_PAIRS_SQL = _LINES + """
, t AS (SELECT regexp_extract_all(value, '[A-Za-z0-9_]+') AS w FROM l),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM t WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS count FROM p GROUP BY ALL),
k AS (SELECT *, count::DOUBLE AS a, sum(count) OVER (PARTITION BY first_word)::DOUBLE AS f,
             sum(count) OVER (PARTITION BY second_word)::DOUBLE AS s, (SELECT sum(count) FROM c)::DOUBLE AS n FROM c),
g AS (SELECT *, 2 * (a * ln(a * n / f / s) + CASE WHEN f > a THEN (f - a) * ln((f - a) * n / f / (n - s)) ELSE 0 END
                     + CASE WHEN s > a THEN (s - a) * ln((s - a) * n / (n - f) / s) ELSE 0 END
                     + CASE WHEN n - f - s + a > 0 THEN (n - f - s + a) * ln((n - f - s + a) * n / (n - f) / (n - s)) ELSE 0 END) AS score
      FROM k WHERE a * n > f * s)
SELECT CAST(row_number() OVER (ORDER BY round(ln(score), 9) DESC, first_word, second_word) AS INTEGER) AS rank,
       first_word, second_word, count, round(score, 5) AS score FROM g ORDER BY rank LIMIT 100
"""
