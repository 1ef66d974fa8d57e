"""Secrets in texts: fixed patterns, and random-looking strings told apart by two character Markov models.

One model is trained on random strings, the other on ordinary identifiers.  A long run of key characters counts as a
secret if the first explains it better than the second by a log-likelihood ratio for each character, which is set on
identifiers held out from the training.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read_table
from tributary.session import distribute_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that the models look at.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Runs that ordinary identifiers are learned from.
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
KINDS = ("assign", "access", "hex", "random")
#: Pairs of characters count as seen so often already, shared out as in both models together, so that rare ones decide little.
PRIOR_PAIRS = 40.0
#: Held-out strings are at least so long.  At most this part of the ordinary ones may be called random.
HELD_OUT_LENGTH = 10
FALSE_ALARMS = 0.001
#: A random string is also at least this much likelier a character, as a natural logarithm, under the model of random strings.
LEAST_RATIO = 0.9


def fixed_spans(text: str) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of each match of the fixed patterns, in code points."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def overlap_test(spans: list[tuple[int, str, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a stretch (start, end) overlaps any of ``spans``, which are sorted by start."""
    starts = [start for start, _, _ in spans]
    reach = list(accumulate((end for _, _, end in spans), max))

    def overlaps(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return earlier > 0 and reach[earlier - 1] > start

    return overlaps


def labelled_strings(text: str) -> Iterator[tuple[str, int]]:
    """Values that the fixed patterns take for secrets (1), and the other identifiers of a text (0)."""
    spans = fixed_spans(text)
    if not spans:
        yield from ((value, 0) for value in IDENTIFIER.findall(text))
        return
    for start, kind, end in spans:
        value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
        yield value, 1
    overlaps = overlap_test(spans)
    for m in IDENTIFIER.finditer(text):
        if not overlaps(*m.span()):
            yield m[0], 0


def transitions(value: str) -> np.ndarray:
    """Pairs of neighbouring characters, letters in lower case, as numbers below 128 * 128.

    Code joins ordinary words by capitals; read in lower case, only the seams between them look unusual.
    """
    codes = np.frombuffer(value.lower().encode("ascii", "replace"), dtype=np.uint8).astype(np.int64) & 127
    return codes[:-1] * 128 + codes[1:]


@dataclass
class RandomStringModel:
    """``ratios``: for each pair of characters, the log-likelihood of the second after the first, random less ordinary.
    ``least`` is the mean of these from which a string counts as random."""

    ratios: np.ndarray
    least: float

    def score(self, value: str) -> float:
        return float(self.ratios[transitions(value)].mean())

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """All spans of a text: those of the fixed patterns, and random strings that overlap none of them."""
        fixed = fixed_spans(text)
        overlaps = overlap_test(fixed)
        more = [(m.start(), "random", m.end()) for m in CANDIDATE.finditer(text)
                if not overlaps(*m.span()) and self.score(m[0]) >= self.least]
        return sorted(fixed + more, key=lambda span: (span[0], KINDS.index(span[1])))


def held_out(value: str) -> bool:
    return crc32(value.encode()) % 4 == 0


def fit_random_strings(spark: SparkSession, docs: DataFrame, text_col: str = "text") -> RandomStringModel:
    """Train both Markov models on the strings that the fixed patterns label in all documents.

    A quarter of the strings is held out to set the limit.  Where nothing is labelled a secret, no string counts as random.
    """
    distribute_package(spark)
    texts = docs.select(text_col)

    def strings(batch: pa.RecordBatch) -> Counter[tuple[str, int]]:
        return Counter(chain.from_iterable(labelled_strings(text.as_py() or "") for text in batch.column(0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 128 * 128), dtype=np.int64)
        for batch in batches:
            for (value, label), n in strings(batch).items():
                if not held_out(value):
                    np.add.at(counts[label], transitions(value), n)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts.reshape(-1)[seen])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * 128 * 128)
    counts[found["pair"]] = found["n"]
    counts = counts.reshape(2, 128, 128)
    if not counts[1].any():
        return RandomStringModel(np.zeros(128 * 128), np.inf)
    after = (counts / np.maximum(1, counts.sum(axis=(1, 2), keepdims=True))).sum(axis=(0, 1)) + 1e-3
    counts += PRIOR_PAIRS * after / after.sum()
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    model = RandomStringModel((random - ordinary).reshape(-1), np.inf)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Counter()
        for batch in batches:
            for (value, label), n in strings(batch).items():
                if label == 0 and len(value) >= HELD_OUT_LENGTH and held_out(value):
                    scores[round(model.score(value), 2)] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(scores), pa.float64()), pa.array(list(scores.values()), pa.int64())], ["score", "n"])

    limit = texts.mapInArrow(score, "score double, n long").agg(
        F.percentile("score", F.lit(1 - FALSE_ALARMS), F.col("n"))).first()[0]
    return RandomStringModel(model.ratios, max(LEAST_RATIO, limit or 0.0))


def secret_spans(spark: SparkSession, docs: DataFrame, model: RandomStringModel, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for each row; ``spans`` lists ``kind, start, end`` in code points, the end exclusive.

    Spans are ordered by start, then kind.  A null text counts as empty and has none.
    """
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(model)  # 128 * 128 numbers

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for s, k, e in shared.value.spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, spans array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    docs = read_table(spark, base_dir, "documents")
    spans = secret_spans(spark, docs, fit_random_strings(spark, docs))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return spans.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), number("random"))
