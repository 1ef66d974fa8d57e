"""Passages that documents share, found without comparing documents and removed where an earlier one has them.

A window is a fixed number of consecutive words.  Each window names one anchor, the 25 words inside it with the smallest
hash, so equal windows name equal anchors.  Anchors are few and tell which stretches can repeat at all; only windows of
those are then counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.shingles import hashed_windows, hashed_words, split_words
from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

WINDOW_WORDS = 50


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of the window that starts at each word; empty for texts shorter than a window."""
    width = window // 2
    parts = hashed_windows(hashes, width)
    if len(hashes) < window:
        return parts[:0]
    return np.lib.stride_tricks.sliding_window_view(parts, window - width + 1).min(axis=1)


def covered_words(starts: np.ndarray, words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.zeros(words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, words), -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """``id_col, n_words, n_removed, kept`` for each document, without passages that a smaller id has.

    A word goes if it lies in a run of ``window`` words that also begins in a document with a smaller id.  Runs are judged
    on the input, not on what is left of it.  ``kept`` joins the other words by single spaces.  A null text has no words.
    Rows without an id are left out, and rows that repeat an id count as one document but give a row each.
    """
    distribute_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    kind = dict(docs.dtypes)["id"]

    def numbers(ids: pa.Array, lists: list[np.ndarray]) -> list[pa.Array]:
        at = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        return [ids.take(pa.array(at, pa.int64())), pa.array(np.concatenate(lists).view(np.int64) if lists else [], pa.int64())]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(hashed_words(split_words(text.as_py())), window)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(numbers(batch.column("id"), found), ["id", "anchor"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                keys, places = [], []
                for text, shared in zip(part.column("text"), part.column("anchors"), strict=True):
                    hashes = hashed_words(split_words(text.as_py()))
                    repeated = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
                    at = np.flatnonzero(np.isin(window_anchors(hashes, window), repeated))
                    keys.append(hashed_windows(hashes, window)[at])
                    places.append(at)
                columns = numbers(part.column("id"), keys)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(places), pa.int64())], ["id", "key", "at"])

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = split_words(text.as_py())
                cover = covered_words(np.array(starts.as_py() or [], dtype=np.int64), len(words), window)
                total.append(len(words))
                gone.append(int(cover.sum()))
                kept.append(b" ".join(w for w, c in zip(words, cover, strict=True) if not c).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    own = saved(spark, docs.mapInArrow(anchors, f"id {kind}, anchor long"), "anchors")
    shared = saved(spark, own.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").select("anchor"), "shared-anchors")
    marked = saved(spark, own.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors")), "marked")
    places = saved(spark, docs.join(marked, "id").select("id", "text", "anchors").mapInArrow(
        windows, f"id {kind}, key long, at long"), "windows")
    first = saved(spark, places.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").select("key", "first"), "first-owners")
    repeats = saved(spark, places.join(first, "key").where("id > first").groupBy("id").agg(F.collect_set("at").alias("starts")),
                    "repeats")
    return docs.join(repeats, "id", "left").select("id", "text", "starts").mapInArrow(
        removed, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of what is left."""
    return without_repeats(spark, read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
