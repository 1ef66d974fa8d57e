"""Credit limits that account files give, and the accounts that spend beyond them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.transactions import exact_total
from tributary.plans.cards import valid_card_amounts
from tributary.plans.files import FILES_TABLE
from tributary.sources.files import is_drop_file, lines_of_files
from tributary.sources.topics import read_table

LIMIT_LINE = r"^([^:]+):limit:([0-9]+)\z"


def credit_limits(files: DataFrame) -> DataFrame:
    """``account_id, credit_limit``: the latest limit of each account, from lines such as ``A7:limit:500``.

    ``files`` has ``path, content, modified``.  The last line of the latest file counts.  Other lines, and limits beyond
    64 bits, are ignored.
    """
    lines = lines_of_files(files).select(
        "modified", "path", "line_no", F.regexp_extract("value", LIMIT_LINE, 1).alias("account_id"),
        F.regexp_extract("value", LIMIT_LINE, 2).try_cast("bigint").alias("credit_limit"))
    return lines.where("credit_limit IS NOT NULL").groupBy("account_id").agg(
        F.max_by("credit_limit", F.struct("modified", "path", "line_no")).alias("credit_limit"))


def accounts_over_limit(spark: SparkSession, base_dir: str, folder: str = "inbox") -> DataFrame:
    """Accounts whose valid card amounts of a UTC month add up to more than their current limit."""
    files = read_table(spark, base_dir, FILES_TABLE).select("path", "content", "modified").where(is_drop_file("path", folder))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    spent = valid_card_amounts(spark, base_dir, "topic").where("account IS NOT NULL").groupBy(
        F.col("account").alias("account_id"), F.trunc(day, "month").alias("month")).agg(exact_total("amount").alias("total"))
    return spent.join(credit_limits(files), "account_id").where("total > credit_limit").select(
        "account_id", "month", "total", "credit_limit")
