"""Entry points for user code: record processors, folds and scalar functions.

Built-in jobs use column expressions.  These entry points run user Python in
Arrow batches (``mapInArrow``) for logic that has no
column form; Spark still partitions and shuffles the work.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tributary.functions.time import bucket_end, floor_time
from tributary.session import ship_package

RecordFn = Callable[[dict[str, Any]], Iterable[dict[str, Any]]]


def process_records(df: DataFrame, fn: RecordFn, output_schema: str, columns: list[str] | None = None) -> DataFrame:
    """Run stateless record code: ``fn(record)`` yields any number of output records.

    ``record`` is a dict of the selected ``columns``; each yielded dict must
    carry the fields of ``output_schema``.  Records are handed over in Arrow
    batches, one Python worker per task.
    """
    ship_package(df.sparkSession)
    cols = columns or df.columns
    fields = to_arrow_schema(StructType.fromDDL(output_schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row for rec in batch.to_pylist() for row in fn(rec)]
            yield pa.RecordBatch.from_pylist(out, schema=fields)

    return df.select(*cols).mapInArrow(run, output_schema)


def _folds(batches: Iterator[pa.RecordBatch], group: list[str], start: Callable[[dict[str, Any]], Any],
           step: Callable[[Any, dict[str, Any]], Any], row: Callable[[Any], dict[str, Any]],
           fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold records that are sorted by ``group``; ``row`` gives the output fields of a finished fold."""
    current, acc = None, None
    for batch in batches:
        out = []
        for rec in batch.to_pylist():
            key = tuple(rec[g] for g in group)
            if key == current:
                acc = step(acc, rec)
                continue
            if current is not None:
                out.append({**dict(zip(group, current)), **row(acc)})
            current, acc = key, start(rec)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=fields)
    if current is not None:
        yield pa.RecordBatch.from_pylist([{**dict(zip(group, current)), **row(acc)}], schema=fields)


def fold_by_key(df: DataFrame, keys: list[str], order_by: list[str], output_schema: str,
                initializer: Callable[[], Any] | None = None,
                aggregator: Callable[[Any, dict[str, Any]], Any] | None = None,
                reducer: Callable[[Any, Any], Any] | None = None, value: str | None = None,
                finish: Callable[[Any], dict[str, Any]] | None = None,
                window_seconds: int | None = None, ts: str = "timestamp",
                merge: Callable[[Any, Any], Any] | None = None, span_seconds: int = 3600) -> DataFrame:
    """Fold each key's records (per time window when ``window_seconds`` is given).

    Either ``initializer`` and ``aggregator(acc, record)``, or ``reducer(a, b)``
    over column ``value`` starting from the first value.  Records of a group
    are folded in ``order_by`` order.  ``finish(acc)`` turns the result into the
    output fields beyond the group columns.

    Rows are hash-partitioned by group and sorted within each partition, then
    folded in one pass over Arrow batches, so the cost is per record rather
    than per group, and a group never has to fit in memory at once.  Records with
    a null key are left out.

    Without ``merge`` a group is folded in one task.  With it, the records of each ``span_seconds`` are folded on their own,
    so a frequent key is spread over tasks, and ``merge(earlier, later)`` joins these folds in order.  ``order_by`` must then
    start with ``ts``, and folds must be small and picklable.
    """
    if (reducer is None) == (aggregator is None):
        raise ValueError("give either initializer and aggregator, or reducer")
    if merge and order_by[0] != ts:
        raise ValueError(f"folds can only be merged in the order of {ts}")
    ship_package(df.sparkSession)
    group = list(keys)
    data = df.dropna(subset=group)
    if window_seconds:
        data = data.withColumn("window_start", floor_time(ts, window_seconds)).withColumn(
            "window_end", bucket_end(F.col("window_start"), window_seconds))
        group += ["window_start", "window_end"]
    if reducer:
        start, step = (lambda rec: rec[value]), (lambda acc, rec: reducer(acc, rec[value]))
    else:
        start, step = (lambda rec: aggregator(initializer(), rec)), aggregator
    if merge:
        parts, fold = [*group, "_span"], (start, step)
        data = data.withColumn("_span", floor_time(ts, span_seconds))
        partial = StructType([*[data.schema[c] for c in parts], StructField("_fold", BinaryType())])
        partial_fields = to_arrow_schema(partial)
        data = data.repartition(*parts).sortWithinPartitions(*parts, *order_by).mapInArrow(
            lambda batches: _folds(batches, parts, *fold, lambda acc: {"_fold": pickle.dumps(acc)}, partial_fields), partial)
        order_by = ["_span"]
        start, step = (lambda rec: pickle.loads(rec["_fold"])), (lambda acc, rec: merge(acc, pickle.loads(rec["_fold"])))
    finish = finish or (lambda acc: {"value": acc})
    fields = to_arrow_schema(StructType.fromDDL(output_schema))
    return data.repartition(*group).sortWithinPartitions(*group, *order_by).mapInArrow(
        lambda batches: _folds(batches, group, start, step, finish, fields), output_schema)


def map_values(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Replace the record value (and optionally the key) with user expressions.

    Any column expression works, including a ``pandas_udf`` call; the other
    columns (partition, offset, timestamp) are kept for ordering downstream.
    """
    ship_package(df.sparkSession)
    cols = {"value": value}
    if key is not None:
        cols["key"] = key
    return df.withColumns(cols)


def join_values(left: DataFrame, right: DataFrame, on: str, joiner: Column, how: str = "inner") -> DataFrame:
    """Join two keyed tables and combine their values with a user expression ``joiner``."""
    return left.join(right, on, how).withColumn("value", joiner)
