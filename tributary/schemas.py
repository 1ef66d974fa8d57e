"""Record schemas shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# The landing envelope of a topic whose key and value are raw bytes.
BINARY_ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# The landing envelope of a topic whose key and value were written as text.
TEXT_ENVELOPE = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

PHONE_NUMBER = StructType([
    StructField("areaCode", StringType()),
    StructField("countryCode", StringType()),
    StructField("prefix", StringType()),
    StructField("number", StringType()),
])

# The nested employee record (value of the employee topic), keyed by a long id.
EMPLOYEE_RECORD = StructType([
    StructField("key", LongType()),
    StructField("firstName", StringType()),
    StructField("nickName", StringType()),
    StructField("lastName", StringType()),
    StructField("age", IntegerType()),
    StructField("emails", ArrayType(StringType())),
    StructField("phoneNumber", PHONE_NUMBER),
    StructField("status", StringType()),
])

# The same with the time of the update.
EMPLOYEE_UPDATE = StructType([EMPLOYEE_RECORD["key"], StructField("updated_at", TimestampType()), *EMPLOYEE_RECORD.fields[1:]])

# Allowed employee status symbols, in the order the record schema declares them.
EMPLOYEE_STATUSES = ["RETIRED", "SALARY", "HOURLY", "PART_TIME"]
