"""Comma-separated console lines parsed by position.

A line is split on ',' after dropping its trailing commas; with the expected
number of fields it is valid, otherwise every field is '' (so malformed lines
of two topics still meet on the blank id, as the original consumer did).  No
quoting and no trimming: ``'Ed,Orr, 1'`` has location id ``' 1'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import comma_fields
from tributary.operators.joins import asof_join, version_intervals

EMPLOYEE_FIELDS = ["first_name", "last_name", "loc_id"]
LOCATION_FIELDS = ["loc_id", "loc_name"]
LOCATION_ORDER = ["timestamp", "offset", "partition", "topic"]


def parse_fields(lines: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    """Add one column per name and ``is_valid``; null lines are dropped."""
    parsed = (lines.where(F.col(value).isNotNull())
              .withColumn("_parts", comma_fields(value))
              .withColumn("is_valid", F.size("_parts") == F.lit(len(names))))
    return parsed.withColumns({
        name: F.when(F.col("is_valid"), F.get(F.col("_parts"), i)).otherwise(F.lit(""))
        for i, name in enumerate(names)}).drop("_parts")


def parse_employees(lines: DataFrame) -> DataFrame:
    return parse_fields(lines, EMPLOYEE_FIELDS)


def parse_locations(lines: DataFrame) -> DataFrame:
    return parse_fields(lines, LOCATION_FIELDS)


def employee_value(last: str = "last_name", first: str = "first_name", name: str = "loc_name") -> F.Column:
    """The enriched value 'last:first:location name'."""
    return F.concat_ws(":", F.col(last), F.col(first), F.col(name))


def location_versions(locations: DataFrame) -> DataFrame:
    """``loc_id, loc_name, valid_from, valid_to`` for each name of a location; a null name deletes the location."""
    versions = version_intervals(locations.select(*LOCATION_FIELDS, *LOCATION_ORDER), "loc_id", LOCATION_ORDER, value="loc_name")
    return versions.select("loc_id", "loc_name", "valid_from", "valid_to")


def employees_at_locations(employees: DataFrame, locations: DataFrame) -> DataFrame:
    """Parsed employee lines enriched with the location name current at their time; without one, a line is left out."""
    joined = asof_join(employees, location_versions(locations), "loc_id")
    return joined.select(F.col("partition").alias("emp_partition"), F.col("offset").alias("emp_offset"),
                         "loc_id", employee_value().alias("value"), "timestamp")
