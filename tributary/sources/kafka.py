"""Kafka topics as envelope rows, for clusters that have the Kafka connector.

Spark's Kafka source already yields ``key, value, topic, partition, offset,
timestamp`` (plus ``timestampType``), which is the envelope every operator
here reads, so a deployment on a broker only swaps the source and sink.  The
connector is not part of every Spark distribution; these functions fail with
Spark's own error when it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import ENVELOPE_COLUMNS


def _options(bootstrap_servers: str, topics: str, starting: str | None, ending: str | None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topics}
    if starting:
        opts["startingOffsets"] = starting
    if ending:
        opts["endingOffsets"] = ending
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topics: str, starting: str = "earliest",
               ending: str = "latest") -> DataFrame:
    """A bounded read of one or more topics (comma-separated) as envelope rows."""
    df = spark.read.format("kafka").options(**_options(bootstrap_servers, topics, starting, ending)).load()
    return df.select(*ENVELOPE_COLUMNS)


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topics as a stream of envelope rows; progress is kept in the query checkpoint."""
    reader = spark.readStream.format("kafka").options(**_options(bootstrap_servers, topics, starting, None))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*ENVELOPE_COLUMNS)


def to_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Key and value columns as the bytes or text a Kafka sink accepts."""
    return df.select(F.col(key).alias("key"), F.col(value).alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append records (``key``, ``value``) to a topic (at-least-once)."""
    (to_records(df).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
