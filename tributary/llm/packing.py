"""Packing tokenised documents into fixed-size training sequences with a controlled source mixture.

Sources are queues served by deficit round-robin: for each sequence a source earns its share of the tokens and sends them,
cutting a document where the share ends.  A source that earns less than a useful piece keeps its deficit over several
sequences until it has one.  Served tokens depend only on their place in their own queue, so Spark deals all queues into
lots of sequences at once from running totals, and deficits carry over from lot to lot.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, saved
from tributary.session import distribute_package

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Sequences packed by one task at a time: about half a million tokens.
SEQUENCES_PER_LOT = 512
#: A source waits until it has earned so many tokens.
LEAST_PIECE = 32
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's marker between texts, which has an id of its own wherever it stands.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How this vocabulary cuts text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 500_000


class _Unsplittable(Exception):
    """A space before more white space: the text can't be encoded word by word."""


class _SpacedWords(dict):
    """The ids of ``" " + word`` as bytes.  A token never reaches over a space that a visible character follows."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Unsplittable
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Byte-pair ids of whole texts as little-endian unsigned 16-bit numbers."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens=SPECIAL_TOKENS,
                                          mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})
        self.spaced = _SpacedWords(self._encode)

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u2").tobytes()

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self.spaced.__getitem__, words))
        except _Unsplittable:
            return self._encode(text)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TextEncoder:
    return TextEncoder(ranks)


def tokenised(spark: SparkSession, docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``row, id, source, ids, tokens`` for rows of ``id, source, text``; ids end with :data:`END_ID`, two bytes each.

    ``row`` tells rows apart that share an id.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())  # one vocabulary, under a megabyte
    distribute_package(spark)
    end = np.array([END_ID], dtype="<u2").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = _encoder(ranks.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder(text.as_py() or "") + end for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(ids)), pa.int64()), part.column("id"), part.column("source"),
                     pa.array(ids, pa.binary()), pa.array([len(x) // 2 for x in ids], pa.int64())],
                    ["row", "id", "source", "ids", "tokens"])
                row += len(ids)

    kinds = dict(docs.dtypes)
    return docs.select("id", "source", "text").mapInArrow(
        encode, f"row long, id {kinds['id']}, source string, ids binary, tokens long")


def queue_places(spark: SparkSession, queue: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """``row, at, total, lots`` for each row of ``queue`` (``row, id, source, tokens``).

    ``at`` counts the tokens before the row in the queue of its source, ``total`` those of the whole queue, and ``lots``
    says how many lots the queue is dealt to.  ``shares`` gives the target proportion of each source; left out, each gets
    its proportion of all tokens, and all queues end together.  A source without a share in ``shares`` is served as if it
    had the smallest one given.
    """
    buckets = max(256, queue.count() // 10_000)
    key = F.xxhash64("id")
    queue = queue.withColumn("bucket", F.pmod(key, F.lit(buckets))).withColumn("key", key)
    by_bucket = saved(spark, queue.groupBy("source", "bucket").agg(F.sum("tokens").alias("size")), "bucket-tokens")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    totals = by_bucket.groupBy("source").agg(F.sum("size").alias("total"))
    lot_tokens = SEQUENCES_PER_LOT * SEQUENCE_TOKENS
    lots = F.lit(-(-(by_bucket.agg(F.sum("size")).first()[0] or 0) // lot_tokens))
    if shares:
        share = F.lit(min(shares.values()))
        for name, value in shares.items():
            share = F.when(F.col("source") == name, F.lit(value)).otherwise(share)
        lots = F.ceil(F.col("total") / (share * lot_tokens))
    starts = saved(spark, by_bucket.withColumn("before", before).join(totals, "source").select(
        "source", "bucket", "before", "total", lots.cast("long").alias("lots")), "queue-starts")
    served = F.col("before") + F.sum("tokens").over(Window.partitionBy("source", "bucket").orderBy("key", "id", "row"))
    return queue.join(starts, ["source", "bucket"]).select("row", (served - F.col("tokens")).alias("at"), "total", "lots")


def dealt_to_lots(placed: DataFrame) -> DataFrame:
    """``lot, at, start, ids`` beside a document's other columns: its share of each lot that its tokens fall in.

    A queue is cut into slots of equal size, give or take a token, one for each of its lots; a queue too short for that
    has fewer slots, spread over the lots.
    """
    def slot_of(place: str) -> str:
        return f"IF({place} < longer * (least + 1), {place} DIV (least + 1), longer + ({place} - longer * (least + 1)) DIV least)"

    slots = placed.withColumn("slots", F.expr(f"least(lots, greatest(1, total DIV {LEAST_PIECE}))")).withColumns(
        {"least": F.expr("total DIV slots"), "longer": F.expr("total % slots")})
    cut = slots.withColumn("slot", F.expr(f"explode(sequence({slot_of('at')}, {slot_of('(at + tokens - 1)')}))"))
    begin = F.expr("greatest(at, slot * least + least(slot, longer))")
    end = F.expr("least(at + tokens, (slot + 1) * least + least(slot + 1, longer))")
    return cut.withColumns({"begin": begin, "end": end}).select(
        F.expr("slot * lots DIV slots").alias("lot"), "source", F.col("begin").alias("at"), "id", F.col("tokens").alias("doc_tokens"),
        F.expr("begin - at").alias("start"),
        F.expr("substring(ids, CAST(2 * (begin - at) + 1 AS int), CAST(2 * (end - begin) AS int))").alias("ids"))


def sequence_shares(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the queues' shares of each sequence begin, counted over all queues one after another, and their sequences.

    ``tokens`` is the length of each queue.
    """
    total, count = int(tokens.sum()), -(-int(tokens.sum()) // SEQUENCE_TOKENS)
    earned = tokens[:, None] * (np.arange(count) * SEQUENCE_TOKENS / total)
    saved_up = -(-tokens // np.maximum(1, tokens // LEAST_PIECE))
    step = np.where(tokens * (SEQUENCE_TOKENS / total) >= LEAST_PIECE, 1, saved_up)[:, None]
    ahead = step * (np.arange(len(tokens))[:, None] * 0.618 % 1)  # small queues send in different sequences
    sent = np.minimum(np.floor((earned + ahead) / step).astype(np.int64) * step, tokens[:, None])
    return (sent + (np.cumsum(tokens) - tokens)[:, None]).reshape(-1), np.tile(np.arange(count), len(tokens))


def _pack_lot(lot: pa.Table) -> pa.Table:
    """Lay the shares of all sequences end to end and cut at every full sequence."""
    lot = lot.sort_by([("source", "ascending"), ("at", "ascending")])
    data = lot.column("ids").combine_chunks()
    sizes = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    ids = np.frombuffer(b"".join(data.to_pylist()), "<u2")
    rows = np.cumsum(sizes) - sizes
    queue = pc.rank(lot.column("source"), tiebreaker="dense").to_numpy().astype(np.int64) - 1
    shares, sequences = sequence_shares(np.bincount(queue, weights=sizes).astype(np.int64))
    begin = np.unique(np.concatenate([rows, shares[shares < len(ids)]]))
    size = np.diff(begin, append=len(ids))
    order = np.argsort(sequences[np.searchsorted(shares, begin, side="right") - 1], kind="stable")
    begin, size = begin[order], size[order]
    laid = np.cumsum(size) - size
    place = np.unique(np.concatenate([laid, np.arange(0, len(ids), SEQUENCE_TOKENS)]))
    part = np.searchsorted(laid, place, side="right") - 1
    begin, size = begin[part] + place - laid[part], np.diff(place, append=len(ids))
    row = np.searchsorted(rows, begin, side="right") - 1
    wide = ids[np.repeat(begin - place, size) + np.arange(len(ids))].astype("<u4")
    ends = np.append(place, len(ids)).astype(np.int32) * 4
    columns = {
        "id": lot.column("id").take(pa.array(row)), "start": lot.column("start").to_numpy()[row] + begin - rows[row], "length": size,
        "ids": pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(ends), pa.py_buffer(wide)]),
        "doc_tokens": lot.column("doc_tokens").to_numpy()[row],
        "sequence_id": (lot.column("lot")[0].as_py() << 32) + place // SEQUENCE_TOKENS, "offset": place % SEQUENCE_TOKENS}
    return pa.table(columns)


def packed_pieces(spark: SparkSession, docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source",
                  shares: dict[str, float] | None = None) -> DataFrame:
    """Every token of every document, placed in a sequence of at most :data:`SEQUENCE_TOKENS` tokens.

    One row per piece: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``, where ``ids`` holds the piece's
    token ids as little-endian unsigned 32-bit numbers.  Each sequence holds the target mixture while the queues last.
    Sequences are full, except the last one of each lot, so padding is about a thousandth.  A null or empty text is its end token alone.  A null source is a source of
    its own.  Rows without an id are left out, and rows that repeat an id are packed
    one after another.  Other columns are ignored, and an empty table gives an empty result.
    """
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                        F.col(text_col).alias("text")).where("id IS NOT NULL")
    tokens = saved(spark, tokenised(spark, named, tokenizer_dir), "tokens")
    places = saved(spark, queue_places(spark, tokens.select("row", "id", "source", "tokens"), shares), "queue-places")
    kind = dict(tokens.dtypes)["id"]
    packed = dealt_to_lots(tokens.join(places, "row")).groupBy("lot").applyInArrow(
        _pack_lot, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    pieces = packed_pieces(spark, read_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
