"""Conformance of staff records to the nested employee schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.scans import in_order
from tributary.schemas import EMPLOYEE_STATUSES

EMPLOYEE_COLUMNS = ["key", "firstName", "nickName", "lastName", "age", "emails", "phoneNumber", "status"]
EMPLOYEE_FIELDS = EMPLOYEE_COLUMNS[1:]


def reject_reason() -> F.Column:
    """The first rule a staff record breaks, or null."""
    phone = F.col("phoneNumber")
    return (F.when(F.col("firstName").isNull(), F.lit("missing_first_name"))
            .when(F.col("lastName").isNull(), F.lit("missing_last_name"))
            .when(F.col("status").isNotNull() & ~F.col("status").isin(*EMPLOYEE_STATUSES), F.lit("bad_status"))
            .when(phone.isNotNull() & (phone["areaCode"].isNull() | phone["prefix"].isNull()
                                       | phone["number"].isNull()), F.lit("incomplete_phone")))


def conform(records: DataFrame) -> DataFrame:
    """Add ``reject_reason``; accepted rows get the schema defaults, rejected rows stay as they are."""
    flagged = records.withColumn("reject_reason", reject_reason())
    ok = F.col("reject_reason").isNull()
    phone = F.col("phoneNumber")
    return flagged.withColumns({
        "age": F.when(ok, F.coalesce("age", F.lit(-1))).otherwise(F.col("age")),
        "emails": F.when(ok, F.coalesce("emails", F.array().cast("array<string>"))).otherwise(F.col("emails")),
        "status": F.when(ok, F.coalesce("status", F.lit("SALARY"))).otherwise(F.col("status")),
        "phoneNumber": F.when(ok & phone.isNotNull(),
                              phone.withField("countryCode", F.coalesce(phone["countryCode"], F.lit(""))))
                        .otherwise(phone),
    })


def accepted(records: DataFrame) -> DataFrame:
    return conform(records).where(F.col("reject_reason").isNull()).drop("reject_reason")


def latest_per_key(rows: DataFrame, key: str = "key", version: str = "updated_at",
                   tie: str | None = None) -> DataFrame:
    """Per key, the row with the greatest ``version`` (then ``tie``, if given)."""
    cols = [c for c in rows.columns if c != key]
    order = F.struct(F.col(version), F.col(tie)) if tie else F.col(version)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return rows.groupBy(key).agg(best.alias("_w")).select(key, *[F.col("_w")[c].alias(c) for c in cols])


def value_ranges(records: DataFrame) -> DataFrame:
    """``key, updated_at`` and, for each field, its ``low`` and ``high`` value as structs, which may hold null."""
    return records.select("key", "updated_at", *[
        F.struct(F.struct(c).alias("low"), F.struct(c).alias("high")).alias(c) for c in EMPLOYEE_FIELDS])


def merged_ranges(ranges: DataFrame, flag: str | None = None) -> DataFrame:
    """One row per key and update time, whose ranges cover those of its rows; ``flag`` is true if it is in any of them."""
    return ranges.groupBy("key", "updated_at").agg(
        *[F.struct(F.min(f"{c}.low").alias("low"), F.max(f"{c}.high").alias("high")).alias(c) for c in EMPLOYEE_FIELDS],
        *([F.max(flag).alias(flag)] if flag else []))


def changed_fields(ranges: DataFrame, flag: str | None = None) -> DataFrame:
    """``key, updated_at, changed``: the fields with more than one value in an update and the one before, in schema order.

    ``ranges`` has one row per key and update time.  ``changed`` is null for the first update of a key.  With ``flag``, only
    updates are returned for which it is true, or for the update before.
    """
    flags = [flag] if flag else []
    updates = in_order(ranges, "key", ["updated_at"], [*EMPLOYEE_FIELDS, *flags], "at")
    if flag:
        updates = updates.where(F.col(flag) | F.coalesce(F.col(f"at.before.{flag}"), F.lit(False)))

    def one_value(c: str) -> F.Column:
        low = F.col(f"{c}.low")
        return (low == F.col(f"{c}.high")) & (low == F.col(f"at.before.{c}.low")) & (low == F.col(f"at.before.{c}.high"))

    names = F.array_compact(F.array(*[F.when(~one_value(c), F.lit(c)) for c in EMPLOYEE_FIELDS]))
    return updates.select("key", "updated_at", F.when(F.col("at.before").isNotNull(), names).alias("changed"))
