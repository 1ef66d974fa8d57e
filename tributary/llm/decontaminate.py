"""Benchmark passages in documents, found by q-gram lemma filtering.

A passage within ``k`` edits of an item of ``m`` characters shares at least ``m + 1 - q * (k + 1)`` q-grams with it, all
on neighbouring diagonals (position in the text less position in the item).  Shared q-grams are therefore counted in
overlapping bands of diagonals.  Regions that reach the bound are verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.grams import folded_codes, gram_hashes
from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

Q = 12
#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Items are searched for in blocks of about this many characters, so that what is broadcast stays small.
BLOCK_CHARS = 1_000_000
#: Shared q-grams that are counted at a time; repeated characters can share very many with an item.
PAIRS_AT_ONCE = 4_000_000
_TABLE_BITS = 22


def edit_budget(length: int) -> int:
    """The most edits for an item of this length, less where the q-gram bound would be empty."""
    return max(0, min(int(EDIT_RATE * length), length // Q - 1))


def banded_ends(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int]:
    """The fewest edits between ``item`` and a part of ``text`` that starts at most ``2 * budget`` in, and where it ends.

    Only alignments that stay within ``budget`` diagonals of their start are looked at.
    """
    width = 4 * budget + 1
    steps = np.arange(width)
    padded = np.full(len(item) + width, np.iinfo(np.uint32).max, dtype=np.uint32)
    padded[budget:budget + min(len(text), len(item) + width - budget)] = text[:len(item) + width - budget]
    # cost[j]: row i of the alignment, ending before padded[i + j]
    cost = np.where((steps >= budget) & (steps <= 3 * budget), 0, len(item))
    for i, code in enumerate(item):
        replace = cost + (padded[i:i + width] != code)
        skip = np.append(cost[1:], len(item)) + 1
        best = np.minimum(replace, skip)
        cost = np.minimum.accumulate(best - steps) + steps
    at = int(np.argmin(cost))
    return int(cost[at]), len(item) + at - budget


@dataclass
class ItemIndex:
    """The q-grams of a block of items: sorted hashes, each with the item and position it comes from.

    ``short`` has the items without a q-gram: by length and characters, their numbers.
    """

    ids: list
    items: list[np.ndarray]
    budgets: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    known: np.ndarray
    short: dict[int, dict[bytes, list[int]]]

    @cached_property
    def least(self) -> int:
        """The fewest shared q-grams that are enough for any item."""
        return min((len(codes) + 1 - Q * (int(k) + 1) for codes, k in zip(self.items, self.budgets, strict=True) if len(codes) >= Q),
                   default=1)

    @cached_property
    def longest(self) -> int:
        return max(len(codes) for codes in self.items)

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> ItemIndex:
        items = [folded_codes(text) for text in texts]
        hashes = [gram_hashes(codes, (Q,))[Q] for codes in items]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        known = np.zeros(1 << _TABLE_BITS, dtype=bool)
        known[grams >> np.uint32(32 - _TABLE_BITS)] = True
        short: dict[int, dict[bytes, list[int]]] = {}
        for i, codes in enumerate(items):
            if 0 < len(codes) < Q:
                short.setdefault(len(codes), {}).setdefault(codes.tobytes(), []).append(i)
        return cls(ids, items, np.array([edit_budget(len(codes)) for codes in items]), grams[order],
                   np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order],
                   np.concatenate([np.arange(len(h)) for h in hashes])[order], known, short)

    def shared(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of each q-gram that the text shares with an item, in pieces of bounded size."""
        hashes = gram_hashes(codes, (Q,))[Q]
        at = np.flatnonzero(self.known[hashes >> np.uint32(32 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.grams, hashes[at], side) for side in ("left", "right"))
        ends = np.cumsum(high - low)
        if not len(ends) or ends[-1] < self.least:
            return
        cuts = np.unique(np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)))
        for part in np.split(np.arange(len(at)), cuts):
            counts = high[part] - low[part]
            which = np.repeat(low[part] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield self.owner[which], np.repeat(at[part], counts) - self.place[which]

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item and first diagonal of each band with as many shared q-grams as the edit budget asks for."""
        span = len(codes) + self.longest + 2
        bands = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * 2
        for owner, diagonal in self.shared(codes):
            wide = self.budgets[owner] + 1
            for shift in (0, 1):  # Each run of budget + 1 diagonals lies whole in a band of one of the two grids.
                band = (diagonal + wide * shift) // (2 * wide) + self.longest
                keys, counts = np.unique(owner * span + band, return_counts=True)
                if len(bands[shift][0]):
                    keys, where = np.unique(np.concatenate([bands[shift][0], keys]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([bands[shift][1], counts])).astype(np.int64)
                bands[shift] = keys, counts
        found = set()
        for shift, (keys, counts) in enumerate(bands):
            enough = counts >= self.least
            for key, count in zip(keys[enough], counts[enough], strict=True):
                item, number = divmod(int(key), span)
                wide = int(self.budgets[item]) + 1
                if count >= len(self.items[item]) + 1 - Q * wide:
                    found.add((item, (number - self.longest) * 2 * wide - wide * shift))
        yield from sorted(found)

    def short_passages(self, text: str, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Items without a q-gram where they stand as whole words, unchanged."""
        for length, items in self.short.items():
            wanted = [gram_hashes(np.frombuffer(item, dtype=np.uint32), (length,))[length][0] for item in items]
            last = 0
            for start in np.flatnonzero(np.isin(gram_hashes(codes, (length,))[length], wanted)).tolist():
                end = start + length
                same = items.get(codes[start:end].tobytes(), ())
                if same and start >= last and not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum():
                    last = end
                    yield from ((item, start, end, 0) for item in same)

    def passages(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``item, start, end, edits`` of each verified passage; of overlapping ones of an item, the closest."""
        codes = folded_codes(text)
        best: list[tuple[int, int, int, int]] = []
        for item, diagonal in self.regions(codes):
            own, budget = self.items[item], int(self.budgets[item])
            begin = max(0, diagonal - budget)
            same = codes[begin:diagonal + 3 * budget + 2 + len(own)].tobytes().find(own.tobytes())
            if same >= 0 and same % 4 == 0:
                best.append((item, begin + same // 4, begin + same // 4 + len(own), 0))
                continue
            # The passage starts within the band of 2 * (budget + 1) diagonals or budget beside it.
            for first in (diagonal, diagonal + budget + 1):
                origin = max(0, first - budget)
                edits, end = banded_ends(own, codes[origin:], 2 * budget + 1)
                if edits > budget:
                    continue
                end = min(origin + end, len(codes))
                _, back = banded_ends(own[::-1], codes[max(0, end - len(own) - budget):end][::-1], budget)
                best.append((item, max(0, end - back), end, edits))
        kept: list[tuple[int, int, int, int]] = []
        for item, start, end, edits in sorted(set(best), key=lambda x: (x[0], x[3], x[1])):
            if all(item != i or end <= s or start >= e for i, s, e, _ in kept):
                kept.append((item, start, end, edits))
        return [*kept, *self.short_passages(text or "", codes)]


def _item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of the items that have a text, a block at a time."""
    ids, texts, size = [], [], 0
    for row in items.where("length(text) > 0").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield ItemIndex.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex.of(ids, texts)


def benchmark_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, item_id, start, end, edits`` for each passage of a document that repeats a benchmark item.

    ``items`` has ``item_id`` and ``text``.  A passage may differ from its item by an edit for each 20 characters; A to Z
    count as lower case and all white space as spaces.  ``start`` and ``end`` are code points, the end exclusive.  Items
    of fewer than 12 characters are found only as whole words; null and empty texts match nothing, rows without an id are left out, and rows that repeat an id
    are searched one by one.  Without items or documents the result is empty.
    """
    distribute_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    kind, item_kind = dict(rows.dtypes)["id"], dict(items.dtypes)["item_id"]
    schema = f"id {kind}, item_id {item_kind}, start long, end long, edits long"
    found = spark.createDataFrame([], schema)

    def search(shared):
        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                hits = [(i, *hit) for i, text in enumerate(batch.column("text")) for hit in index.passages(text.as_py())]
                doc, item, start, end, edits = zip(*hits, strict=True) if hits else ((), (), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc, pa.int64())), pa.array([index.ids[i] for i in item]).cast(pa.int64())
                     if item_kind == "bigint" else pa.array([index.ids[i] for i in item]),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int64())],
                    ["id", "item_id", "start", "end", "edits"])
        return passages

    for index in _item_blocks(items):
        shared = spark.sparkContext.broadcast(index)
        found = found.unionByName(saved(spark, rows.mapInArrow(search(shared), schema), "benchmark-passages"))
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      least_chars: int = Q) -> DataFrame:
    """The documents without those that hold a benchmark passage; all columns stay, and so do rows without an id.

    Items shorter than ``least_chars``, such as the answer "yes", do not count: clean texts have them too.
    """
    long_enough = items.where(F.length("text") >= least_chars)
    return docs.join(benchmark_passages(spark, docs, long_enough, id_col).select(id_col).distinct(), id_col, "left_anti").select(
        *docs.columns)


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents repeat items of the benchmark, whole or with few edits."""
    return benchmark_passages(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
