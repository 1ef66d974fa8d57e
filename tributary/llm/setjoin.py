"""Similarity join of word-shingle sets, with one way for small sets and another for large ones.

Two sets are similar only if they share a number of shingles that follows from their sizes.  A small set lists all its
subsets of that size: sets that meet in one are similar, so linking each to the first is enough.  A large set has too many
subsets; it is found through inverted lists of its rarest shingles.  The size at which the second way gets cheaper is
worked out from the list lengths and the numbers of subsets.

Lists are kept short by order: similar sets must meet within their rarest shingles, at places that their sizes allow.
In a list, all members are compared with one of them first, and then only members that are still in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import smallest_reachable
from tributary.llm.shingles import mixed, shingle_set
from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

#: Cells of the frequency table, one byte each where it is broadcast, whatever the size of the corpus.
CELLS = 1 << 22
SLICES = 64
#: Bits of a filter that is broadcast to leave rows out before they are shuffled.
FILTER_BITS = 1 << 27
#: Sets above this size are never cut into subsets; a set of this size has about ten thousand.
LARGEST_SMALL = 22
#: So many comparisons with one document are made by one task at most.
COMPARISONS = 500


def needed_overlap(size: int, other: int, percent: int) -> int:
    """How many shingles sets of these sizes must share."""
    return -(-percent * (size + other) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def prefix_length(size: int, percent: int) -> int:
    """Similar sets share a shingle among so many of the rarest of each."""
    return size - -(-percent * size // 100) + 1 if size else 0


def subset_count(size: int, percent: int) -> int:
    return sum(comb(size, needed_overlap(size, other, percent)) for other in partner_sizes(size, percent))


@lru_cache(maxsize=None)
def _left_out(size: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(size), count)), dtype=np.int64).reshape(comb(size, count), count)


def subset_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each partner size, a key for each subset that a similar set of that size may share."""
    size, values = len(shingles), mixed(shingles)
    for other in partner_sizes(size, percent):
        gone = _left_out(size, size - needed_overlap(size, other, percent))
        pair = np.uint64(min(size, other) * 1024 + max(size, other))
        yield other, mixed(mixed(values.sum(dtype=np.uint64) - values[gone].sum(axis=1, dtype=np.uint64)) + pair)


def _frequency_table(spark: SparkSession, docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles of each cell occur in all documents, on a logarithmic scale of one byte."""
    per_slice = CELLS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(CELLS, dtype=np.uint32), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append((shingle_set(text.as_py(), width) % np.uint64(CELLS)).astype(np.int64))
                held += len(waiting[-1])
                if held >= CELLS:
                    counts += np.bincount(np.concatenate(waiting), minlength=CELLS).astype(np.uint32)
                    waiting, held = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=CELLS).astype(np.uint32)
        for k, part in enumerate(counts.reshape(SLICES, per_slice)):
            packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = pa.decompress(part.as_py(), decompressed_size=4 * per_slice, codec="zstd", asbytes=True)
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
        for k, total in totals.items():
            level = np.floor(2 * np.log2(total + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([level.tobytes()], pa.binary())],
                                             ["slice", "counts"])

    kind = "slice int, counts binary"
    table = np.zeros(CELLS, dtype=np.uint8).reshape(SLICES, per_slice)
    for row in docs.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        table[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return table.reshape(-1)


def _rarest_first(spark: SparkSession, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, size, same, first, whole``: the size and a digest of each document's set, the rarest shingles of its prefix, and
    all of a set that may be cut into subsets."""
    distribute_package(spark)
    levels = spark.sparkContext.broadcast(_frequency_table(spark, docs, width))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, first, whole = [], [], [], []
            for text in batch.column("text"):
                own = shingle_set(text.as_py(), width)
                level = levels.value[(own % np.uint64(CELLS)).astype(np.int64)]
                order = np.argsort(level, kind="stable")[:prefix_length(len(own), percent)]
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                first.append(own[order].view(np.int64))
                whole.append(own.view(np.int64) if len(own) <= LARGEST_SMALL else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(whole, pa.list_(pa.int64()))],
                ["id", "size", "same", "first", "whole"])

    return docs.select("id", "text").mapInArrow(
        sets, f"id {dict(docs.dtypes)['id']}, size long, same binary, first array<long>, whole array<long>")


def _filter_of(spark: SparkSession, hashes: DataFrame) -> Broadcast[bytes]:
    """A compressed bitmap in which :func:`_may_hold` finds each value of the only column, and few others."""
    bit = F.pmod(hashes[0], F.lit(FILTER_BITS)) + 1
    bits = hashes.distinct().select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    table = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return spark.sparkContext.broadcast(pa.compress(table.tobytes(), codec="zstd", asbytes=True))


def _unpacked(held: Broadcast[bytes]) -> np.ndarray:
    return np.frombuffer(pa.decompress(held.value, decompressed_size=FILTER_BITS // 8, codec="zstd"), dtype=np.uint8)


def _may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % FILTER_BITS
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _without_own_shingles(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """``sets`` with null in place of most shingles that no other document has in its prefix.

    Reads ``sets`` twice.  Nearly all of their shingles are such, so storing them would take far more room than the rest.
    """
    shared = sets.select(F.explode("first").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    held = _filter_of(spark, shared.select("shingle"))

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _unpacked(held)
        for batch in batches:
            first = batch.column("first")
            shingles = first.values.to_numpy(zero_copy_only=False)
            rest = pa.ListArray.from_arrays(first.offsets, pa.array(shingles, pa.int64(), mask=~_may_hold(table, shingles)))
            yield batch.set_column(batch.schema.get_field_index("first"), "first", rest)

    return sets.mapInArrow(clear, sets.schema)


def _with_ids(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of these ids, and few others."""
    held = _filter_of(spark, ids.select(F.xxhash64("id")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _unpacked(held)
        for batch in batches:
            found = _may_hold(table, batch.column("hash").to_numpy())
            yield batch.select(["id", "text"]).filter(pa.array(found, pa.bool_()))

    return docs.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(keep, f"id {dict(docs.dtypes)['id']}, text string")


def _similar(spark: SparkSession, docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full sets are similar enough.

    The text of ``a`` travels once for every :data:`COMPARISONS` partners, ahead of theirs.
    """
    docs = _with_ids(spark, docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARISONS).cast("int").alias("parts"))
    ahead = tasks.join(docs.withColumnRenamed("id", "a"), "a").select(
        "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"), F.lit(0).alias("turn"), "text")
    partners = pairs.join(tasks, "a").join(docs.withColumnRenamed("id", "b"), "b").select(
        "a", F.expr("CAST(pmod(xxhash64(b), parts) AS int)").alias("part"), "b", F.lit(1).alias("turn"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, []
        for batch in batches:
            keep = []
            for a, part, turn, text in zip(*(batch.column(c).to_pylist() for c in ("a", "part", "turn")), batch.column("text")):
                shingles = shingle_set(text.as_py(), width)
                if turn == 0:
                    own = [shingles] if (a, part) != at else own + [shingles]
                    at = (a, part)
                keep.append(turn == 1 and any(
                    (100 + percent) * len(np.intersect1d(one, shingles, assume_unique=True)) >= percent * (len(one) + len(shingles))
                    for one in own))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    rows = ahead.unionByName(partners).repartition("a", "part").sortWithinPartitions("a", "part", "turn")
    kind = dict(docs.dtypes)["id"]
    return rows.mapInArrow(compare, f"a {kind}, b {kind}")


def _small_set_links(spark: SparkSession, single: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among small sets: of all that share a subset, each to the first whose size makes them similar."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, whole in enumerate(batch.column("whole")):
                own = whole.values.to_numpy().view(np.uint64)
                for other, keys in subset_keys(own, percent):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(np.full(len(keys), i))), pa.array(keys.view(np.int64)),
                         pa.array(np.full(len(keys), len(own) <= other))], ["id", "subset", "lesser"])

    rows = single.select("id", "whole").mapInArrow(
        subsets, f"id {dict(single.dtypes)['id']}, subset long, lesser boolean")
    rows = saved(spark, rows, "subsets")
    first = rows.groupBy("subset").agg(F.min(F.when(F.col("lesser"), F.col("id"))).alias("a"), F.count("*").alias("n")).where(
        "n > 1 AND a IS NOT NULL").drop("n")
    return rows.join(first, "subset").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def _largest_small(lists: DataFrame, percent: int) -> int:
    """The set size up to which subsets cost less than scanning the inverted ``lists``, each ``n`` long."""
    scans = {row["size"]: (row["sets"], row["steps"]) for row in lists.where(F.col("size") <= LARGEST_SMALL).groupBy("size").agg(
        F.count_distinct("id").alias("sets"), F.sum("n").alias("steps")).collect()}
    best, saving, total = 0, 0, 0
    for size in range(1, LARGEST_SMALL + 1):
        sets, steps = scans.get(size, (0, 0))
        total += steps - sets * subset_count(size, percent)
        if total >= saving:
            best, saving = size, total
    return best


def similar_set_components(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Documents are linked if their sets of ``width``-word shingles (A to Z lower-cased) have a Jaccard similarity of at
    least ``percent`` per cent; every such link counts.  ``component_id`` is the smallest id that links lead to.  A text
    with fewer words is one shingle; a null text or one without words has none and is linked with nothing.  Rows without an
    id are left out.  Rows that repeat an id give one row each, and what is linked with one of them is linked with all.
    Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sets = saved(spark, _without_own_shingles(spark, _rarest_first(spark, docs, width, percent)), "shingle-sets")
    classes = saved(spark, sets.where("size > 0").groupBy("same").agg(F.min("id").alias("a"), F.count("*").alias("copies")), "equal-sets")
    copies = classes.where("copies > 1").select("same", "a")

    def one_of_each(rows: DataFrame) -> DataFrame:
        return rows.join(classes.select(F.col("a").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id", "same"])

    entries = saved(spark, one_of_each(sets).select(
        "id", "size", F.posexplode("first").alias("place", "shingle")).where("shingle IS NOT NULL"), "places")
    shared = saved(spark, entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared-shingles")
    lists = saved(spark, entries.join(shared, "shingle"), "inverted-lists")
    # The member for which a shared shingle comes earliest has the fewest of its own, so it is similar to most others.
    members = lists.join(lists.groupBy("shingle").agg(F.min(F.struct("place", "id", "size")).alias("hub")), "shingle")
    small = _largest_small(lists, percent)

    def possible(other: str):
        return F.expr(f"{100 + percent} * least(size - place, {other}size - {other}place) >= {percent} * (size + {other}size) "
                      f"AND greatest(size, {other}size) > {small}")

    by_subset = _small_set_links(spark, one_of_each(sets.where(F.col("size") <= small)), percent)
    by_list = members.where("id <> hub.id").where(possible("hub.")).select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
    first = saved(spark, by_subset.unionByName(by_list).distinct(), "first-pairs")
    equal = sets.select("id", "same").join(copies, "same").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    links = saved(spark, _similar(spark, docs, first, width, percent).unionByName(equal), "first-links")
    roots = smallest_reachable(spark, links)

    placed = lists.join(roots, "id", "left").select("shingle", "id", "size", "place", F.coalesce("root", "id").alias("root"))
    open_lists = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    placed = saved(spark, placed.join(open_lists.select("shingle"), "shingle"), "open-lists")
    others = placed.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "place", "root")))
    rest = placed.join(others, "shingle").where("id < other_id AND root <> other_root").where(possible("other_"))
    rest = rest.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    tested = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = saved(spark, rest.join(tested, ["a", "b"], "left_anti"), "remaining-pairs")
    more = saved(spark, _similar(spark, docs, rest, width, percent), "remaining-links")
    if not more.isEmpty():
        roots = smallest_reachable(spark, links.unionByName(more))
    return sets.join(roots, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def document_set_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 distinct five-word shingles."""
    return similar_set_components(spark, read_table(spark, base_dir, "documents"))
