"""Avro container files with a declared schema.

Spark's Avro data source is addressed by its class name, which works whether
or not the short name ``avro`` is registered.  Writing with ``avroSchema``
embeds that schema (defaults, enums, unions) in every file; reading with a
newer ``avroSchema`` resolves each file's writer schema against it, so fields
the writer lacked take their declared defaults.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tributary.streaming import runner

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# The employee value schema with its defaults and status symbols, under a long key.
EMPLOYEE_FIELDS = [
    {"name": "firstName", "type": "string"},
    {"name": "nickName", "type": ["null", "string"], "default": None},
    {"name": "lastName", "type": "string"},
    {"name": "age", "type": "int", "default": -1},
    {"name": "emails", "type": {"type": "array", "items": "string"}, "default": []},
    {"name": "phoneNumber", "type": ["null", {
        "type": "record", "name": "PhoneNumber",
        "fields": [
            {"name": "areaCode", "type": "string"},
            {"name": "countryCode", "type": "string", "default": ""},
            {"name": "prefix", "type": "string"},
            {"name": "number", "type": "string"},
        ]}]},
    {"name": "status", "type": {"type": "enum", "name": "Status",
                                "symbols": ["RETIRED", "SALARY", "HOURLY", "PART_TIME"]},
     "default": "SALARY"},
]


def keyed_record_schema(fields: list[dict], name: str = "EmployeeRecord",
                        namespace: str = "tributary.employee") -> str:
    """An Avro record schema (JSON) of a long ``key`` followed by ``fields``."""
    return json.dumps({"type": "record", "name": name, "namespace": namespace,
                       "fields": [{"name": "key", "type": "long"}] + fields})


EMPLOYEE_RECORD_SCHEMA = keyed_record_schema(EMPLOYEE_FIELDS)

# The same record with the time of its update.
EMPLOYEE_UPDATE_SCHEMA = keyed_record_schema(
    [{"name": "updated_at", "type": {"type": "long", "logicalType": "timestamp-micros"}}, *EMPLOYEE_FIELDS], "EmployeeUpdate")


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    return reader.load(path)


def start_avro_sink(records: DataFrame, path: str, schema_json: str, checkpoint: str, available_now: bool = False,
                    name: str | None = None) -> StreamingQuery:
    """Publish a stream as Avro files; the sink's own log lists the files of finished batches, so a stop repeats nothing."""
    return runner.start(records, checkpoint, available_now=available_now, name=name, sink_format=AVRO_FORMAT, path=path,
                        options={"avroSchema": schema_json})


def read_avro_stream(spark: SparkSession, path: str, schema: StructType, schema_json: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Avro files as they appear; ``schema`` has the columns of the reader schema ``schema_json``."""
    reader = spark.readStream.format(AVRO_FORMAT).schema(schema).option("avroSchema", schema_json)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
