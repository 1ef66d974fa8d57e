"""Queries over a drop folder of text files (``source_files``: path, content, modified)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.codec import printable
from tributary.sources.files import file_name, is_drop_file, lines_of_files, split_keyed_line
from tributary.sources.topics import read_table

FILES_TABLE = "source_files"
# The constant key a line-loading producer puts on every line record.
DEFAULT_KEY = "myKey"


def source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILES_TABLE).select("path", "content")


def text_file_ingest(spark: SparkSession, base_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every line of every file under one constant key, blank lines included."""
    lines = lines_of_files(source_files(spark, base_dir))
    return lines.select(F.lit(key).alias("key"), "value", "path", "line_no")


def keyed_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """'key:value' lines split at their first colon; lines without one are left out."""
    lines = lines_of_files(source_files(spark, base_dir)).withColumn("_kv", split_keyed_line("value"))
    return lines.where(F.col("_kv").isNotNull()).select(
        "path", "line_no", F.col("_kv")[0].alias("key"), F.col("_kv")[1].alias("value"))


def keyed_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine side: lines without a separator."""
    lines = lines_of_files(source_files(spark, base_dir))
    return lines.where(~F.col("value").contains(":")).select("path", "line_no", "value")


def file_relay(spark: SparkSession, base_dir: str, folder: str = "inbox") -> DataFrame:
    """Lines of the drop files directly in ``folder``, as the text sink writes them."""
    files = source_files(spark, base_dir).where(is_drop_file("path", folder))
    lines = lines_of_files(files)
    return lines.select(file_name("path").alias("file_name"), "line_no", "value",
                        F.concat(printable(F.lit(None).cast("string")), F.lit(":"), printable("value"))
                        .alias("sink_line"))


# Reference SQL (DuckDB dialect) for the file queries.

_FILE_LINES = """
WITH f AS (SELECT path, string_split_regex(content, '\\r\\n|\\r|\\n') AS parts FROM source_files),
g AS (SELECT path, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM f),
x AS (SELECT path, unnest(lines) AS value, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no FROM g)
"""

CONSTANT_KEY_LINES_SQL = _FILE_LINES + """
SELECT 'myKey' AS key, value, path, line_no FROM x
"""

KEYED_LINES_SQL = _FILE_LINES + """
SELECT path, line_no, substr(value, 1, strpos(value, ':') - 1) AS key, substr(value, strpos(value, ':') + 1) AS value
FROM x WHERE strpos(value, ':') > 0
"""

DROP_FOLDER_SINK_LINES_SQL = _FILE_LINES + """
SELECT regexp_extract(path, '[^/]*$') AS file_name, line_no, value, 'null:' || value AS sink_line
FROM x
WHERE starts_with(path, 'inbox/') AND strpos(substr(path, 7), '/') = 0
  AND starts_with(regexp_extract(path, '[^/]*$'), 'file-source')
  AND NOT suffix(regexp_extract(path, '[^/]*$'), 'done')
"""
