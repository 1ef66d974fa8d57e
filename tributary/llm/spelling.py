"""Spelling variants: words of a corpus that differ from a far more frequent word by one letter.

Of two words one edit apart, either the first halves agree and the edit lies in the second, or the other way round.  So
each word is looked up twice, once as written and once reversed: its first half must match exactly, and the rest may take
one error.  The vocabulary is an index of delimited words that narrows a range of suffix ranks with each further letter.
Words that start, or end, with the same letters share an index; no index holds the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import first_ancestors
from tributary.llm.tables import saved
from tributary.session import distribute_package

#: Maximal runs of these letters are words, once A to Z are lowered.  Each is one byte in Latin-1.
LETTERS = re.compile("[a-zÀ-ÿ]+")
CAPITALS = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
DELIMITER = 1
#: Words that share these first letters are looked up together, so the exact half can't be shorter.
SHARED_LETTERS = 3
INDEX_WORDS = 20_000
HELD_WORDS = 500_000


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order; the last code must be smaller than all others."""
    rank, width, count = codes.astype(np.int64), 1, len(codes)
    while True:
        ahead = np.zeros(count, dtype=np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank * (count + 257) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty(count, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == count - 1:
            return order
        width *= 2


class WordIndex:
    """Distinct words between delimiters.  A range of suffix ranks stands for all words with a given beginning."""

    def __init__(self, words: list[bytes]) -> None:
        text = b"".join(bytes([DELIMITER]) + word[::-1] for word in words) + bytes([DELIMITER, 0])
        codes = np.frombuffer(text, dtype=np.uint8)
        self.starts = np.flatnonzero(codes == DELIMITER)
        self.order = suffix_order(codes)
        self.before = codes[self.order - 1].astype(np.int64)
        self.size = len(codes)
        self.places = np.sort(self.before * self.size + np.arange(self.size))

    def extended(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after one more letter each; empty where no word goes on like that."""
        return (np.searchsorted(self.places, letters * self.size + low),
                np.searchsorted(self.places, letters * self.size + high))

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the given ranges, and each letter that a word of that range goes on with."""
        ranges, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = ranges // (self.size + 1), ranges % (self.size + 1)
        row, place = repeated(last - first)
        found = np.unique(row * 256 + self.before[first[row] + place])
        found = found[found % 256 > DELIMITER]
        begin = np.searchsorted(found // 256, np.arange(len(ranges) + 1))
        row, place = repeated(np.diff(begin)[which])
        return row, found[begin[which[row]] + place] % 256

    def word_numbers(self, low: np.ndarray) -> np.ndarray:
        """Which word each range of a whole delimited word stands for."""
        return np.searchsorted(self.starts, self.order[low])


def repeated(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row number as often as its length says, and a count from 0 within it."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def one_edit_apart(index: WordIndex, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries and of indexed words that share the query's first half and differ by one edit after it."""
    flat = np.frombuffer(b"".join(queries) + b"\0", dtype=np.uint8).astype(np.int64)
    size = np.array([len(query) for query in queries])
    start = np.cumsum(size) - size
    query, at = np.arange(len(queries)), 0
    low, high = index.extended(np.full(len(queries), DELIMITER), np.zeros(len(queries), np.int64), np.full(len(queries), index.size))
    states = []  # query, letters of it that are used up, and the range, all after one error
    while len(query):
        late = np.flatnonzero(at >= size[query] // 2)
        row, letter = index.next_letters(low[late], high[late])
        row = late[row]
        more = np.stack([query[row], np.full(len(row), at), *index.extended(letter, low[row], high[row])])
        states.append(more)
        instead = (at < size[query[row]]) & (letter != flat[start[query[row]] + at])
        states.append(more[:, instead] + np.array([[0], [1], [0], [0]]))
        going = at < size[query]
        skipped = late[going[late]]
        states.append(np.stack([query[skipped], np.full(len(skipped), at + 1), low[skipped], high[skipped]]))
        query, low, high = query[going], low[going], high[going]
        low, high = index.extended(flat[start[query] + at], low, high)
        query, low, high, at = query[low < high], low[low < high], high[low < high], at + 1
    query, used, low, high = np.concatenate(states, axis=1)
    found = []
    while len(query):
        ended = used == size[query]
        low, high = index.extended(np.where(ended, DELIMITER, flat[start[query] + used]), low, high)
        there = low < high
        done = ended & there
        found.append(np.stack([query[done], index.word_numbers(low[done])]))
        query, used, low, high = (x[there & ~ended] for x in (query, used + 1, low, high))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.int64)
    return pairs[0], pairs[1]


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    """Look up all words of a group among its indexed ones; all are as written, or all are reversed."""
    words = [word.encode("latin-1") for word in group["text"]]
    held = np.flatnonzero(group["indexed"])
    query, found = one_edit_apart(WordIndex([words[i] for i in held]), words)
    text = group["text"].to_numpy()
    return pd.DataFrame({"text": text[query], "near": text[held[found]], "reversed": group["reversed"].iloc[0]})


def word_counts(spark: SparkSession, docs: DataFrame, text_col: str = "text", least_letters: int = 6) -> DataFrame:
    """``word, n``: how often each word of at least so many letters occurs."""
    distribute_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            kept = [(word, n) for word, n in counts.items() if len(word) >= least_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                text = text or ""
                counts.update(LETTERS.findall(text.lower() if text.isascii() else text.translate(CAPITALS)))
                if len(counts) > HELD_WORDS:
                    yield rows()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of distinct ``words`` that one inserted, deleted or replaced letter turns into each other."""
    sides = words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("text")))).alias("side")).select("side.*")
    sides = sides.withColumn("start", F.substring("text", 1, SHARED_LETTERS))
    groups = saved(spark, sides.groupBy("reversed", "start").agg(F.count("*").alias("n")), "word-starts")
    total = groups.agg(F.sum("n")).first()[0] or 0
    buckets = max(64, -(-total // INDEX_WORDS))
    # Words with a frequent start are indexed in several parts, and each is looked up in all of these.
    parts = F.ceil(F.col("n") / INDEX_WORDS).cast("int")
    rows = sides.join(groups.withColumn("parts", parts), ["reversed", "start"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "reversed", "text", (F.expr("pmod(xxhash64(text), parts)") == F.col("part")).alias("indexed"),
        F.pmod(F.xxhash64("reversed", "start", "part"), F.lit(buckets)).alias("bucket"))
    found = rows.groupBy("bucket", "reversed").applyInPandas(_near_words, "text string, near string, reversed boolean")
    as_written = [F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("text", "word"), ("near", "near"))]
    return found.select(*as_written).distinct()


def spelling_variants(spark: SparkSession, docs: DataFrame, text_col: str = "text", least_letters: int = 6,
                      least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per frequent word: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters up to U+00FF, A to Z lowered, that have ``least_letters`` and occur ``least_count`` times.
    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them (of equals, the first in code-point
    order) if it occurs at least ``times`` as often as the word, else null, and ``form_n`` is its count.  ``root`` follows
    the forms to the last.  Null and empty texts have no words, repeated rows count again, other columns are ignored, and
    an empty table gives an empty result.
    """
    words = saved(spark, word_counts(spark, docs, text_col, least_letters).where(F.col("n") >= least_count), "words")
    pairs = near_words(spark, words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    strong = -F.col("best.less") >= times * F.col("n")
    forms = saved(spark, words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.near")).alias("form"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = first_ancestors(spark, forms.where("form IS NOT NULL").select(F.col("word").alias("id"), F.col("form").alias("parent_id")))
    return forms.join(roots.withColumnRenamed("id", "word"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
