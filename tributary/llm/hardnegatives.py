"""Hard negatives for training embeddings: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products.  Candidates are stored as bit planes: one byte holds the same bit of eight
dimensions.  For each anchor and each eight dimensions a table has the sums of all 256 subsets of the anchor's components,
so a byte looks up the share of eight dimensions at once, and shifting and adding the planes gives the full score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import saved
from tributary.session import distribute_package

#: Rows in one block of candidates, and anchors that are scored with it at a time.
BLOCK_ROWS = 2048
BLOCK_ANCHORS = 256
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes, groups, rows``: the bits of a table of integers in two's complement, eight dimensions to a byte."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    count = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(((values >> b) & 1).astype(np.uint8), axis=1).T for b in range(count)])


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """``groups, 256``: the sum of each subset of eight neighbouring components."""
    groups = np.pad(anchor, (0, -len(anchor) % 8)).reshape(-1, 8)
    return groups @ _BITS.T


def plane_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of one anchor with all rows of ``planes``."""
    total = np.zeros(planes.shape[2], dtype=np.int64)
    for b in range(len(planes) - 1, -1, -1):
        plane = sum(np.take(table, index) for table, index in zip(sums, planes[b]))
        total = 2 * total + (plane if b < len(planes) - 1 else -plane)  # the highest bit is negative
    return total


def _packed(batches):
    """Candidates in blocks: ids, labels and bit planes of up to :data:`BLOCK_ROWS` rows."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            rows = part.column("vector")
            planes = bit_planes(rows.flatten().to_numpy().reshape(part.num_rows, -1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([part.column("label").to_pylist()], pa.list_(pa.int64())), pa.array([planes.shape[0]], pa.int32()),
                 pa.array([planes.tobytes()], pa.binary())], ["candidates", "ids", "labels", "bits", "planes"])
            number += 1


def _best_partners(blocks: DataFrame, anchors: DataFrame, wanted: Callable, out: str) -> DataFrame:
    """``wanted(anchor, ids, labels, scores)`` for each anchor and each block, with rows from the highest score down.

    Every block of candidates meets every block of anchors, in a task of their own.
    """
    count = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    part = F.pmod(F.xxhash64("id"), F.lit(count))
    groups = anchors.groupBy(part.alias("part")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    grid = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))).join(groups, "part")
    names = [field.split()[0] for field in out.split(", ")]

    def search(table: pa.Table) -> pa.Table:
        found = []
        for row in table.to_pylist():
            ids, labels = np.array(row["ids"]), np.array(row["labels"])
            planes = np.frombuffer(row["planes"], dtype=np.uint8).reshape(row["bits"], -1, len(ids))
            for anchor in row["anchors"]:
                scores = plane_scores(planes, subset_sums(np.array(anchor["vector"], dtype=np.int64)))
                order = np.lexsort((ids, -scores))
                found += wanted(anchor, ids[order], labels[order], scores[order])
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    return grid.groupBy("part", "candidates").applyInArrow(search, out)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", scale: int = 256, positives: int = 5,
                   negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that are anchors.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of these integers.  An anchor's
    positives are the ``positives`` highest-scoring other rows of its label.  For each, the ``negatives`` highest-scoring
    rows of other labels are returned that score no more than the positive and at least ``percent`` per cent of it.  Of
    equal scores the smaller id comes first.

    Ids and labels are integers.  Rows without an id or a label, without a vector, or with a missing, infinite or undefined
    component take no part.  Vectors shorter than the longest count as ending in zeros.  Of rows that share an id the one with
    the smallest label and vector counts.  Other columns are ignored, and an empty table gives an empty result.
    """
    distribute_package(spark)
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("anchor"),
        F.transform(number, lambda x: F.floor(x * scale)).alias("vector"))
    whole = saved(spark, whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    length = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    even = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    blocks = saved(spark, whole.select("id", "label", even.alias("vector")).mapInArrow(
        _packed, "candidates long, ids array<long>, labels array<long>, bits int, planes binary"), "bit-planes")
    anchors = whole.where("anchor").select("id", "label", "vector")

    def same_label(anchor, ids, labels, scores):
        at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))[:positives]
        return [(anchor["id"], int(ids[i]), int(scores[i])) for i in at]

    def other_label(anchor, ids, labels, scores):
        found, other = [], labels != anchor["label"]
        for positive in anchor["positives"]:
            top = positive["score"]
            at = np.flatnonzero(other & (percent * top <= 100 * scores) & (scores <= top))[:negatives]
            found += [(anchor["id"], positive["partner"], top, int(ids[i]), int(scores[i])) for i in at]
        return found

    near = _best_partners(blocks, anchors, same_label, "id long, partner long, score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "partner"))
    near = saved(spark, near.withColumn("place", place).where(F.col("place") <= positives), "positives")
    known = anchors.join(near.groupBy("id").agg(F.collect_list(F.struct("partner", "score")).alias("positives")), "id")
    far = _best_partners(blocks, known, other_label, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return far.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
