"""Queries over the employee arrival lines and the location changelog.

The location table is a dimension: its size is bounded by the number of
locations, not by the volume of employee records, so Spark can broadcast its
versions and the employee records then never shuffle for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.time import utc_date
from tributary.operators import joins
from tributary.operators.lines import (LOCATION_ORDER, employee_value, employees_at_locations, location_versions, parse_employees,
                                       parse_locations)
from tributary.operators.scans import carried_totals, in_order
from tributary.operators.tables import latest_by_key
from tributary.sources.topics import distinct_records, read_table

EMPLOYEE_TABLE = "employee_lines"
LOCATION_TABLE = "location_lines"


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed employee lines, one row per record; only what the jobs use is shuffled to remove copies."""
    lines = read_table(spark, base_dir, EMPLOYEE_TABLE).select("partition", "offset", "timestamp", "value")
    return parse_employees(distinct_records(lines))


def locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_locations(distinct_records(read_table(spark, base_dir, LOCATION_TABLE)))


def employee_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee lines as first name, last name and location id, malformed lines flagged."""
    return employees(spark, base_dir).select(
        "partition", "offset", "timestamp", "first_name", "last_name", "loc_id", "is_valid")


def location_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location lines as id and name, malformed lines flagged."""
    return locations(spark, base_dir).select("partition", "offset", "timestamp", "loc_id", "loc_name", "is_valid")


def current_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location table: latest name per id, last write wins, with its version count."""
    latest = latest_by_key(locations(spark, base_dir), ["loc_id"], LOCATION_ORDER, ["loc_name", "timestamp"])
    return latest.select("loc_id", "loc_name", F.col("timestamp").alias("updated_at"), "versions")


def lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee line joined with the final location table."""
    table = latest_by_key(locations(spark, base_dir), ["loc_id"], LOCATION_ORDER, ["loc_name"], count_versions=False)
    joined = joins.lookup_join(employees(spark, base_dir), table, "loc_id")
    return joined.select(F.col("partition").alias("emp_partition"), F.col("offset").alias("emp_offset"),
                         "loc_id", employee_value().alias("value"))


def location_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each location with the interval in which it was current.

    Of lines of a location with the same time only the last is ever current.
    """
    return location_versions(locations(spark, base_dir)).where("valid_to IS NULL OR valid_from < valid_to")


def employee_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee record enriched with the location name current at its time."""
    return employees_at_locations(employees(spark, base_dir), locations(spark, base_dir))


def unmatched_employee_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee records the time-aware join drops: their location came later, or never."""
    first = joins.first_seen(locations(spark, base_dir), "loc_id")
    emps = employees(spark, base_dir)
    joined = joins.left_lookup(emps, first, "loc_id")
    unmatched = joined.where(F.col("first_time").isNull() | (F.col("timestamp") < F.col("first_time")))
    reason = F.when(F.col("first_time").isNull(), F.lit("never")).otherwise(F.lit("later"))
    return unmatched.select("partition", "offset", "timestamp", "loc_id", reason.alias("reason"))


def location_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that define or rename a location, with the name before and after."""
    valid = locations(spark, base_dir).where("is_valid")
    w = Window.partitionBy("loc_id").orderBy(*LOCATION_ORDER)
    with_prev = valid.withColumns({"old_name": F.lag("loc_name").over(w), "_first": F.row_number().over(w) == 1})
    changed = with_prev.where(F.col("_first") | (F.col("old_name") != F.col("loc_name")))
    return changed.select("loc_id", "timestamp", "offset", "old_name", F.col("loc_name").alias("new_name"))


def location_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct employees per location by each employee's most recent line."""
    emps = employees(spark, base_dir).where("is_valid")
    current = latest_by_key(emps, ["first_name", "last_name"], ["timestamp", "partition", "offset"], ["loc_id"],
                            count_versions=False)
    table = latest_by_key(locations(spark, base_dir).where("is_valid"), ["loc_id"], LOCATION_ORDER,
                          ["loc_name"], count_versions=False)
    joined = joins.lookup_join(current, table, "loc_id")
    return joined.groupBy("loc_id", "loc_name").agg(F.count(F.lit(1)).alias("headcount"))



def _arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid employee lines with their record id, one row per record; an employee is a first and a last name."""
    lines = parse_employees(read_table(spark, base_dir, EMPLOYEE_TABLE)).where("is_valid")
    return distinct_records(lines.select("topic", "partition", "offset", "timestamp", "loc_id",
                                         F.struct("first_name", "last_name").alias("employee")))


def employee_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who was at which location, from when until when: a stay is a run of an employee's lines with one location."""
    order = ["timestamp", "partition", "offset", "topic"]
    lines = in_order(_arrivals(spark, base_dir), "employee", order, ["loc_id"], "line")
    moves = lines.where("line.before IS NULL OR line.before.loc_id <> loc_id").withColumn("place", F.col("line.place"))
    stays = in_order(moves, "employee", order, ["timestamp", "place"], "next", latest_first=True)
    end = F.coalesce("next.before.place", F.col("line.of") + 1)
    return stays.select("topic", "partition", "offset", "employee.first_name", "employee.last_name", "loc_id",
                        F.col("timestamp").alias("arrived_at"), F.col("next.before.timestamp").alias("left_at"),
                        (end - F.col("place")).alias("lines"))


def location_daily_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most employees present at once, per location and UTC day, and since when.

    Arrivals and departures are summed per instant, and the headcount is carried from one instant to the next.  Each day
    starts with an instant at midnight that changes nothing, so days without a move have a headcount too.
    """
    lines = _arrivals(spark, base_dir)
    last_day = lines.agg(utc_date(F.max("timestamp"))).scalar()
    days = lines.groupBy("loc_id").agg(utc_date(F.min("timestamp")).alias("first")).withColumn("last", last_day).select(
        "loc_id", F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select("loc_id", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("at"), F.lit(0).alias("change"))
    moves = employee_stays(spark, base_dir).select(
        "loc_id", F.stack(F.lit(2), "arrived_at", F.lit(1), "left_at", F.lit(-1)).alias("at", "change")).where("at IS NOT NULL")
    changes = moves.unionByName(midnights).groupBy("loc_id", "at").agg(F.sum("change").alias("change"))
    before = carried_totals(changes, "loc_id", "at", {"change": F.sum}, span_seconds=3600).withColumnRenamed("change", "before")
    present = changes.join(before, ["loc_id", "at"]).withColumn("peak", F.coalesce("before", F.lit(0)) + F.col("change"))
    return present.where("peak > 0").groupBy("loc_id", utc_date("at").alias("day")).agg(
        F.max("peak").alias("peak"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_from"))


# Reference SQL (DuckDB dialect) for the employee and location queries.

_PARSED_LINES = """
WITH e0 AS (SELECT DISTINCT * FROM employee_lines WHERE value IS NOT NULL),
e1 AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM e0),
emp AS (SELECT "partition", "offset", "timestamp", len(f) = 3 AS is_valid,
               CASE WHEN len(f) = 3 THEN f[1] ELSE '' END AS first_name,
               CASE WHEN len(f) = 3 THEN f[2] ELSE '' END AS last_name,
               CASE WHEN len(f) = 3 THEN f[3] ELSE '' END AS loc_id FROM e1),
l0 AS (SELECT DISTINCT * FROM location_lines WHERE value IS NOT NULL),
l1 AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM l0),
loc AS (SELECT "partition", "offset", "timestamp", len(f) = 2 AS is_valid,
               CASE WHEN len(f) = 2 THEN f[1] ELSE '' END AS loc_id,
               CASE WHEN len(f) = 2 THEN f[2] ELSE '' END AS loc_name FROM l1),
final_loc AS (SELECT loc_id, loc_name, "timestamp", versions FROM (
                SELECT *, row_number() OVER (PARTITION BY loc_id ORDER BY "timestamp" DESC, "offset" DESC) AS rn,
                       count(*) OVER (PARTITION BY loc_id) AS versions FROM loc) WHERE rn = 1)
"""

PARSED_EMPLOYEES_SQL = _PARSED_LINES + """
SELECT "partition", "offset", "timestamp", first_name, last_name, loc_id, is_valid FROM emp
"""

PARSED_LOCATIONS_SQL = _PARSED_LINES + """
SELECT "partition", "offset", "timestamp", loc_id, loc_name, is_valid FROM loc
"""

LOCATION_TABLE_SQL = _PARSED_LINES + """
SELECT loc_id, loc_name, "timestamp" AS updated_at, versions FROM final_loc
"""

EMPLOYEES_WITH_FINAL_LOCATION_SQL = _PARSED_LINES + """
SELECT e."partition" AS emp_partition, e."offset" AS emp_offset, e.loc_id,
       e.last_name || ':' || e.first_name || ':' || f.loc_name AS value
FROM emp e JOIN final_loc f ON e.loc_id = f.loc_id
"""

EMPLOYEES_WITH_LOCATION_AS_OF_SQL = _PARSED_LINES + """,
j AS (SELECT e."partition" AS emp_partition, e."offset" AS emp_offset, e.loc_id, e.first_name, e.last_name,
             e."timestamp", l.loc_name,
             row_number() OVER (PARTITION BY e."partition", e."offset" ORDER BY l."timestamp" DESC, l."offset" DESC) AS rn
      FROM emp e JOIN loc l ON e.loc_id = l.loc_id AND l."timestamp" <= e."timestamp")
SELECT emp_partition, emp_offset, loc_id, last_name || ':' || first_name || ':' || loc_name AS value, "timestamp"
FROM j WHERE rn = 1
"""

EMPLOYEES_WITHOUT_LOCATION_SQL = _PARSED_LINES + """,
first_seen AS (SELECT loc_id, min("timestamp") AS first_time FROM loc GROUP BY 1)
SELECT e."partition", e."offset", e."timestamp", e.loc_id,
       CASE WHEN f.first_time IS NULL THEN 'never' ELSE 'later' END AS reason
FROM emp e LEFT JOIN first_seen f ON e.loc_id = f.loc_id
WHERE f.first_time IS NULL OR e."timestamp" < f.first_time
"""

LOCATION_RENAMES_SQL = _PARSED_LINES + """,
v AS (SELECT *, lag(loc_name) OVER (PARTITION BY loc_id ORDER BY "timestamp", "offset") AS old_name,
             row_number() OVER (PARTITION BY loc_id ORDER BY "timestamp", "offset") AS rn
      FROM loc WHERE is_valid)
SELECT loc_id, "timestamp", "offset", old_name, loc_name AS new_name FROM v WHERE rn = 1 OR old_name <> loc_name
"""

HEADCOUNT_PER_LOCATION_SQL = _PARSED_LINES + """,
cur AS (SELECT first_name, last_name, loc_id FROM (
          SELECT *, row_number() OVER (PARTITION BY first_name, last_name
                                       ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
          FROM emp WHERE is_valid) WHERE rn = 1),
fin AS (SELECT loc_id, loc_name FROM (
          SELECT *, row_number() OVER (PARTITION BY loc_id ORDER BY "timestamp" DESC, "offset" DESC) AS rn
          FROM loc WHERE is_valid) WHERE rn = 1)
SELECT c.loc_id, f.loc_name, count(*) AS headcount FROM cur c JOIN fin f ON c.loc_id = f.loc_id GROUP BY 1, 2
"""

_STAYS = """
WITH e AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", string_split(regexp_replace(value, ',+$', ''), ',') AS f
           FROM employee_lines WHERE value IS NOT NULL),
a AS (SELECT topic, "partition", "offset", "timestamp", f[1] AS first_name, f[2] AS last_name, f[3] AS loc_id FROM e WHERE len(f) = 3),
m AS (SELECT *, loc_id IS DISTINCT FROM lag(loc_id) OVER w AS moved FROM a
      WINDOW w AS (PARTITION BY first_name, last_name ORDER BY "timestamp", "partition", "offset", topic)),
r AS (SELECT *, sum(moved::INT) OVER (PARTITION BY first_name, last_name ORDER BY "timestamp", "partition", "offset", topic) AS run FROM m),
n AS (SELECT first_name, last_name, run, count(*) AS lines FROM r GROUP BY ALL),
s AS (SELECT topic, "partition", "offset", first_name, last_name, loc_id, "timestamp" AS arrived_at,
             lead("timestamp") OVER (PARTITION BY first_name, last_name ORDER BY run) AS left_at, lines
      FROM r JOIN n USING (first_name, last_name, run) WHERE moved)
"""

STAYS_SQL = _STAYS + "SELECT * FROM s"

# The headcount can only reach its peak at midnight or when somebody arrives.
DAILY_PEAKS_SQL = _STAYS + """
, d AS (SELECT loc_id, unnest(generate_series(date_trunc('day', min("timestamp")), (SELECT max("timestamp") FROM a), INTERVAL 1 DAY)) AS instant
        FROM a GROUP BY 1),
i AS (SELECT loc_id, instant FROM d UNION SELECT loc_id, arrived_at FROM s),
h AS (SELECT i.loc_id, i.instant, count(*) AS headcount FROM i JOIN s ON s.loc_id = i.loc_id AND s.arrived_at <= i.instant
      AND (s.left_at IS NULL OR i.instant < s.left_at) GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY loc_id, date_trunc('day', instant) ORDER BY headcount DESC, instant) AS r FROM h)
SELECT loc_id, CAST(instant AS DATE) AS day, headcount AS peak, instant AS peak_from FROM p WHERE r = 1
"""
