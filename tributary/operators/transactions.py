"""Card transaction records: typed fields, validity and instalment candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.codec import utf8_text
from tributary.functions.payloads import (TRANSACTION_FIELDS, drop_payload, integer_field, payload_field,
                                          string_field, with_payload)

# Amounts strictly above this qualify a transaction for an instalment offer.
INSTALMENT_THRESHOLD = 2000


def parse_transactions(df: DataFrame, value: str = "value", full: bool = True) -> DataFrame:
    """Add ``is_valid``, ``reject_reason`` and ``amount`` (plus, when ``full``,
    ``account_id``, ``holder_name`` and ``transaction_time``) from the JSON payload.

    With ``full=False`` only the amount is read from the payload, which is all a
    filter on the amount needs.
    """
    fields = TRANSACTION_FIELDS if full else ["Amount"]
    parsed = with_payload(df, value=value, fields=fields, prefix="_p")
    cols = {
        "is_valid": F.col("_p_valid"),
        "reject_reason": F.col("_p_reason"),
        "amount": F.when(F.col("_p_valid"), integer_field(payload_field("_p", "Amount"))),
    }
    if full:
        cols.update({
            "account_id": F.when(F.col("_p_valid"), string_field(payload_field("_p", "AccountId"))),
            "holder_name": F.when(F.col("_p_valid"), string_field(payload_field("_p", "AccountHolderName"))),
            "transaction_time": F.when(F.col("_p_valid"), integer_field(payload_field("_p", "transactionTime"))),
        })
    return drop_payload(parsed.withColumns(cols), "_p")


def with_account(df: DataFrame, key: str = "key") -> DataFrame:
    """The account id: the record key decoded as UTF-8 text."""
    return df.withColumn("account", F.col(key).cast("string"))


def valid_amounts(records: DataFrame) -> DataFrame:
    """Valid records with their amount and the record key as account."""
    return with_account(parse_transactions(records, full=False)).where("is_valid")


def exact_total(amount: Column | str) -> Column:
    """The sum of 64-bit amounts as a decimal, which many extreme amounts can't overflow."""
    return F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,0)"))


def as_long(total: Column) -> Column:
    """A decimal total as a 64-bit integer; null if it is out of range."""
    return total.try_cast("bigint")


def instalment_candidates(records: DataFrame, threshold: int = INSTALMENT_THRESHOLD) -> DataFrame:
    """Valid transactions whose amount is strictly above ``threshold``.

    Key and value bytes are carried unchanged; only the amount is parsed.
    """
    parsed = parse_transactions(records, full=False)
    return parsed.where(F.col("is_valid") & (F.col("amount") > F.lit(threshold)))


def decode_envelope(records: DataFrame) -> DataFrame:
    return records.select(
        "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False)).alias("value_valid"),
    )
