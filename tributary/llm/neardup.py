"""Near-duplicate documents by min-max hashing of word shingles.

Under each random permutation of the shingles both the smallest and the largest value are kept, so a signature needs
half as many hash evaluations as with minima alone.  Signatures are cut into bands; documents that share a band are
candidates, and every link is confirmed on the full shingle sets.

Documents with the same shingle set form one class and are represented by one of them.  Large groups are linked without
comparing all pairs: in each band first to the member that shares most bands with others, and then only members that are
still in different components are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import smallest_reachable
from tributary.llm.shingles import mixed, shingle_set
from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

#: Each permutation gives two signature values and each band has two permutations.  Two documents at a similarity of
#: 0.8 miss each other with a probability of 3 in a million, at 0.85 of 2 in a hundred million.
PERMUTATIONS = 48
PERMUTATIONS_PER_BAND = 2
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, size=PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of a non-empty set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        values = np.multiply.outer(_MULTIPLIERS, shingles[start:start + 4096])
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.stack([low, high], axis=1).reshape(-1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band, different between bands."""
    bands = signature.reshape(-1, 2 * PERMUTATIONS_PER_BAND)
    total = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        total = mixed(total + column)
    return total.view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of shingles fell on it.

    Two sets differ in at least as many shingles as their bits differ in.
    """
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & 1023, minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(spark: SparkSession, docs: DataFrame, width: int) -> DataFrame:
    """``id, size, same, bands, parity``: the number of shingles, a digest of the whole set, band keys and parity bits."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, parity = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(min_max_signature(shingles)) if len(shingles) else None)
                parity.append(parity_bits(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
                ["id", "size", "same", "bands", "parity"])

    distribute_package(spark)
    return docs.select("id", "text").mapInArrow(
        sketch, f"id {dict(docs.dtypes)['id']}, size long, same binary, bands array<long>, parity array<long>")


def _confirmed(spark: SparkSession, docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=256)(lambda text: shingle_set(text, width))
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                one, other = known(left.as_py()), known(right.as_py())
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    both = left.join(docs.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    kind = dict(docs.dtypes)["id"]
    return both.select("a", "b", "left", "right").mapInArrow(compare, f"a {kind}, b {kind}")


def _possible_pairs(spark: SparkSession, docs: DataFrame, sketches: DataFrame, members: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """Pairs ``a, b`` of members (``band, id, size, root``) of a band with different roots that can be similar enough.

    A large group of edited copies holds many that are near each other, but not near enough.  Comparing them all would
    take the square of their number.  Instead, each set is ordered from its rarest shingle on: two sets that are similar
    enough must meet in the first few, and for most edited copies those are shared with nobody.  Parity bits then rule out
    pairs that differ too much.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                own = shingle_set(text.as_py(), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.full(len(own), i))), pa.array(own.view(np.int64))], ["id", "shingle"])

    apart = saved(spark, members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                  .where("low <> high").select("band"), "unsettled-bands")
    unsettled = saved(spark, members.join(apart, "band").select("id", "size", "root").distinct(), "unsettled")
    rows = saved(spark, docs.join(unsettled, "id", "left_semi").select("id", "text").mapInArrow(
        shingles, f"id {dict(docs.dtypes)['id']}, shingle long"), "shingles")
    counts = saved(spark, rows.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    first = saved(spark, rows.join(counts, "shingle").withColumn("place", place).where("n > 1").join(
        unsettled.join(sketches.select("id", "parity"), "id"), "id").where(
        f"place <= size - ({percent} * size + 99) div 100 + 1"), "rarest-shingles")
    # The smaller set of a pair must have one of the shared shingles even earlier.
    whole = 100 + percent
    small = first.where(f"place <= size - (2 * {percent} * size + {whole - 1}) div {whole} + 1")
    large = first.select("shingle", *(F.col(c).alias(f"large_{c}") for c in ("id", "size", "root", "parity")))
    apart_by = " + ".join(f"bit_count(parity[{i}] ^ large_parity[{i}])" for i in range(16))
    return small.join(large, "shingle").where("root <> large_root").where(
        f"(size < large_size OR size = large_size AND id < large_id) AND 100 * size >= {percent} * large_size "
        f"AND {whole} * ({apart_by}) <= {100 - percent} * (size + large_size)").select(
        F.least("id", "large_id").alias("a"), F.greatest("id", "large_id").alias("b")).distinct()


def near_duplicate_components(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``width``-word shingles (A to Z lower-cased) have a Jaccard similarity of at
    least ``percent`` per cent.  ``component_id`` is the smallest id that links lead to, and that document is kept.  A
    text with fewer words is one shingle; a null text or one without words has none, and is linked with nothing.  Rows
    without an id are left out.  Rows that repeat an id give one row each.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = saved(spark, _sketches(spark, docs, width), "sketches")
    classes = saved(spark, sketches.where("size > 0").groupBy("same").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    single = sketches.where("size > 0").join(classes.select(F.col("first").alias("id"), "same"), ["id", "same"])
    slots = single.select("id", "size", F.explode("bands").alias("band")).distinct()
    crowded = saved(spark, slots.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "shared-bands")
    slots = saved(spark, slots.join(crowded, "band"), "band-members")

    weight = saved(spark, slots.groupBy("id").agg(F.sum(F.log("members")).alias("weight")), "weights")
    hubs = saved(spark, slots.join(weight, "id").groupBy("band").agg(
        F.max(F.struct("weight", "id", "size")).alias("hub")).select("band", F.col("hub.id").alias("hub"),
                                                                     F.col("hub.size").alias("hub_size")), "hubs")

    first = saved(spark, slots.join(hubs, "band").where("id <> hub").where(f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)").select(
        F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "hub-pairs")
    links = saved(spark, _confirmed(spark, docs, first, width, percent), "hub-links")
    roots = smallest_reachable(spark, links)

    labelled = slots.join(roots, "id", "left").select("band", "id", "size", F.coalesce("root", "id").alias("root"))
    rest = _possible_pairs(spark, docs, sketches, labelled, width, percent)
    tested = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = saved(spark, rest.join(tested, ["a", "b"], "left_anti"), "remaining-pairs")
    more = saved(spark, _confirmed(spark, docs, rest, width, percent), "remaining-links")
    if not more.isEmpty():
        roots = smallest_reachable(spark, links.unionByName(more))

    copies = classes.where("copies > 1").select("same", "first")
    found = sketches.select("id", "size", "same").join(copies, "same", "left").withColumn(
        "first", F.coalesce("first", "id")).join(roots.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("root", "first")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                        (component == F.col("id")).alias("kept"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 distinct three-word shingles, and the one of each that stays."""
    return near_duplicate_components(spark, read_table(spark, base_dir, "documents"), width=3, percent=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, and all others; all columns stay, and so do rows without an id."""
    groups = near_duplicate_components(spark, docs, id_col, text_col, width, percent)
    dropped = saved(spark, groups.where("NOT kept").select(id_col).distinct(), "dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
