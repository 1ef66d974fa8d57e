"""Text files as records.

A folder of text files is read as one row per file (``path``, ``content``) and
split into lines by :func:`lines_of_files`.  Lines end at ``\\n``, ``\\r\\n`` or
``\\r``; a final line break does not start another line, an empty file has no
lines, and blank lines are records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import file_lines

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# The drop-folder convention: files named file-source* are picked up, and a
# name ending in 'done' marks a file that was already handled.
SOURCE_PREFIX = "file-source"
DONE_SUFFIX = "done"


def read_text_files(spark: SparkSession, folder: str, recursive: bool = False,
                    glob: str | None = None) -> DataFrame:
    """Whole files of a folder as rows of ``path`` and ``content``."""
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(folder, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_text_lines(spark: SparkSession, folder: str, recursive: bool = False, glob: str | None = None) -> DataFrame:
    """Lines of the files in a folder as (``path``, ``line_no``, ``value``), large files split across tasks.

    Each task reads a byte range of one file; line breaks are '\\n', '\\r\\n' or
    '\\r', a final break starts no line and blank lines are records.  Line
    numbers come from the position inside the range plus the number of lines
    in the file's earlier ranges (a small per-range count table), so no task
    holds a whole file.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value")
    per_block = lines.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_block.select("path", "_block", "_first",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    numbered = lines.join(bases, ["path", "_block"], "inner")
    return numbered.select("path", (F.col("_base") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"),
                           "value")


def read_text_files_stream(spark: SparkSession, folder: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream of (``path``, ``content``); each file is read once.

    The binary file source hands over each file whole (the streaming text
    source would split it into lines); content is decoded as UTF-8.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select("path", F.col("content").cast("string").alias("content"))


def lines_of_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per line: the file's columns, ``line_no`` (1-based) and ``value``."""
    exploded = files.select("*", F.posexplode(file_lines(content)).alias("_i", "value"))
    return exploded.withColumn("line_no", (F.col("_i") + 1).cast("long")).drop("_i", content)


def file_name(path: str | F.Column = "path") -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)\z", 1)


def is_drop_file(path: str | F.Column, folder: str) -> F.Column:
    """True for a file directly inside ``folder`` whose name starts with the source
    prefix and does not end with 'done' (both case-sensitive)."""
    p = F.col(path) if isinstance(path, str) else path
    folder = folder.rstrip("/")
    name = file_name(p)
    directly_inside = p.startswith(folder + "/") & ~F.substring(p, len(folder) + 2, 2**31 - 1).contains("/")
    return directly_inside & name.startswith(SOURCE_PREFIX) & ~name.endswith(DONE_SUFFIX)


def split_keyed_line(line: str | F.Column = "value") -> F.Column:
    """'key:value' split at the first colon into a two-element array (null without a colon)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.contains(":"), F.split(c, ":", 2))
