"""Queries over staff records and their Avro publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.staff import EMPLOYEE_COLUMNS, EMPLOYEE_FIELDS, accepted, conform, latest_per_key
from tributary.session import scratch_path
from tributary.sources.avro import EMPLOYEE_RECORD_SCHEMA, read_avro, write_avro
from tributary.sources.topics import read_table, table_path
from tributary.streaming import jobs, runner

STAFF_TABLE = "staff_records"


def staff_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STAFF_TABLE)


def conform_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staff record with defaults filled, or the reason it is refused."""
    return conform(staff_records(spark, base_dir)).select(*EMPLOYEE_COLUMNS, "updated_at", "reject_reason")


def staff_directory_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current directory: latest conforming record per employee key."""
    rows = accepted(staff_records(spark, base_dir)).select(*EMPLOYEE_COLUMNS, "updated_at")
    return latest_per_key(rows).select(*EMPLOYEE_COLUMNS, "updated_at")


def publish_employees_avro(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Write conforming records as Avro under the employee schema, keyed by a long."""
    write_avro(accepted(records).select(*EMPLOYEE_COLUMNS), path, EMPLOYEE_RECORD_SCHEMA)


def avro_employee_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conforming staff records published as Avro and read back with the reader schema."""
    path = scratch_path(spark, "employees-avro")
    publish_employees_avro(spark, staff_records(spark, base_dir), path)
    return read_avro(spark, path, EMPLOYEE_RECORD_SCHEMA).select(*EMPLOYEE_COLUMNS)


def current_changes(changelog: DataFrame) -> DataFrame:
    """The last row that the change log has of each update."""
    return changelog.groupBy("key", "updated_at").agg(F.max_by(F.struct("changed"), "batch_id").alias("_w")).select(
        "key", "updated_at", "_w.changed")


def staff_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields each update of an employee changed: staff records published as an Avro stream, and read as one."""
    path = scratch_path(spark, "staff-changes")
    for query in jobs.start_staff_publication(spark, table_path(base_dir, STAFF_TABLE), f"{path}/topic", f"{path}/rejected",
                                              f"{path}/publication", available_now=True):
        runner.finish(query)
    runner.finish(jobs.start_staff_changes(spark, f"{path}/topic", f"{path}/updates", f"{path}/changes", f"{path}/reader",
                                           available_now=True))
    return current_changes(spark.read.parquet(f"{path}/changes"))


# Reference SQL (DuckDB dialect) for staff conformance.

_CONFORMED = """
WITH r AS (SELECT *, CASE WHEN firstName IS NULL THEN 'missing_first_name'
                          WHEN lastName IS NULL THEN 'missing_last_name'
                          WHEN status IS NOT NULL AND status NOT IN ('SALARY', 'HOURLY', 'PART_TIME', 'RETIRED')
                            THEN 'bad_status'
                          WHEN phoneNumber IS NOT NULL AND (phoneNumber.areaCode IS NULL OR phoneNumber.prefix IS NULL
                                                            OR phoneNumber.number IS NULL) THEN 'incomplete_phone'
                     END AS reject_reason
           FROM staff_records),
c AS (SELECT key, firstName, nickName, lastName,
             CASE WHEN reject_reason IS NULL THEN coalesce(age, -1) ELSE age END AS age,
             CASE WHEN reject_reason IS NULL THEN coalesce(emails, []::VARCHAR[]) ELSE emails END AS emails,
             CASE WHEN reject_reason IS NULL AND phoneNumber IS NOT NULL
                  THEN struct_pack(areaCode := phoneNumber.areaCode,
                                   countryCode := coalesce(phoneNumber.countryCode, ''),
                                   prefix := phoneNumber.prefix, number := phoneNumber.number)
                  ELSE phoneNumber END AS phoneNumber,
             CASE WHEN reject_reason IS NULL THEN coalesce(status, 'SALARY') ELSE status END AS status,
             updated_at, reject_reason
      FROM r)
"""

CONFORMED_STAFF_SQL = _CONFORMED + """
SELECT key, firstName, nickName, lastName, age, emails, phoneNumber, status, updated_at, reject_reason FROM c
"""

ACCEPTED_EMPLOYEES_SQL = _CONFORMED + """
SELECT key, firstName, nickName, lastName, age, emails, phoneNumber, status FROM c WHERE reject_reason IS NULL
"""

_CHANGED = ", ".join(f"CASE WHEN count(DISTINCT {{'v': a.{c}}}) > 1 THEN '{c}' END" for c in EMPLOYEE_FIELDS)

FIELD_CHANGES_SQL = _CONFORMED + f"""
, a AS (SELECT * FROM c WHERE reject_reason IS NULL),
u AS (SELECT key, updated_at, lag(updated_at) OVER (PARTITION BY key ORDER BY updated_at) AS before
      FROM (SELECT DISTINCT key, updated_at FROM a)),
f AS (SELECT u.key, u.updated_at, u.before, [{_CHANGED}] AS names
      FROM u JOIN a ON a.key = u.key AND (a.updated_at = u.updated_at OR a.updated_at = u.before) GROUP BY ALL)
SELECT key, updated_at, CASE WHEN before IS NOT NULL THEN list_filter(names, lambda x: x IS NOT NULL) END AS changed FROM f
"""
