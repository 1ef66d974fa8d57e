"""Strict reading of JSON transaction payloads.

A payload is valid when its bytes are UTF-8 text holding exactly one JSON object
(white space around it allowed, nothing else) whose ``Amount`` is an integer
literal in 64-bit range.  A field given twice counts by its last occurrence.

Spark's JSON reader stops after the first complete value and ignores what
follows, so the text is parsed twice under two different wrappers:
``[text]`` must hold exactly one element and ``{"v": text}`` must parse without
a corrupt record.  Text after the object cannot close both wrappers, so the
pair detects trailing text exactly.  Fields are read as VARIANT, which keeps the
JSON token type (a quoted or fractional amount is not an integer literal) and
lets the last occurrence of a repeated field win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.codec import utf8_text

# Field names of the transaction payload, in the order producers write them.
TRANSACTION_FIELDS = ["AccountId", "AccountHolderName", "Amount", "transactionTime"]

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def _payload_schema(fields: list[str]) -> str:
    inner = ", ".join(f"`{f}`: variant" for f in fields)
    return f"struct<v: struct<{inner}>, _corrupt: string>"


def _variant_type(c: Column) -> Column:
    return F.schema_of_variant(c)


def integer_field(c: Column) -> Column:
    """A VARIANT field as BIGINT when it is an in-range JSON integer literal, else null."""
    return F.when(_variant_type(c) == F.lit("BIGINT"), F.variant_get(c, "$", "bigint"))


def string_field(c: Column) -> Column:
    """A VARIANT field as text when it is a JSON string, else null."""
    return F.when(_variant_type(c) == F.lit("STRING"), F.variant_get(c, "$", "string"))


def with_payload(df: DataFrame, value: str = "value", fields: list[str] | None = None,
                 amount_field: str = "Amount", prefix: str = "_p") -> DataFrame:
    """Add the parsed payload columns needed to decide validity.

    Adds ``{prefix}_text`` (decoded text), ``{prefix}_obj`` (the parsed fields as
    VARIANTs), ``{prefix}_valid`` and ``{prefix}_reason``.  ``fields`` lists the
    payload fields to keep; the amount field is always read.
    """
    fields = list(dict.fromkeys([amount_field] + (fields or [])))
    text_col, obj_col, n_col = f"{prefix}_text", f"{prefix}_obj", f"{prefix}_n"
    text = F.col(text_col)
    df = df.withColumn(text_col, utf8_text(value))
    # The parse is produced by a one-row generator: filters on its output
    # cannot be pushed below it, so each payload is parsed exactly once instead
    # of once per reference in a pushed-down predicate.
    def read(names: list[str]) -> Column:
        return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _payload_schema(names), _JSON_OPTIONS)

    def each_alone(whole: Column) -> Column:
        """A field that can't be read, such as an object with a repeated key, must not spoil the others."""
        apart = {f: read([f]) for f in fields}
        return F.when(whole["_corrupt"].isNull(), whole).otherwise(F.struct(
            F.struct(*[apart[f]["v"][f].alias(f) for f in fields]).alias("v"), apart[amount_field]["_corrupt"].alias("_corrupt")))

    payload = read(fields) if len(fields) == 1 else F.transform(F.array(read(fields)), each_alone)[0]
    parsed = F.struct(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias(n_col),
        payload.alias(obj_col))
    df = df.select("*", F.inline(F.array(parsed)))
    obj, n = F.col(obj_col), F.col(n_col)
    amount = obj["v"][amount_field]
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(text.isNull(), F.lit("invalid_utf8"))
        .when(F.trim(text) == F.lit(""), F.lit("empty_value"))
        .when(~text.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
        .when(n.isNull() | (n != F.lit(1)) | obj["_corrupt"].isNotNull() | obj["v"].isNull(),
              F.lit("malformed_json"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(F.is_variant_null(amount), F.lit("null_amount"))
        .when(_variant_type(amount) != F.lit("BIGINT"), F.lit("amount_not_integer"))
    )
    return df.withColumns({f"{prefix}_reason": reason}).withColumn(
        f"{prefix}_valid", F.col(f"{prefix}_reason").isNull())


def payload_field(prefix: str, field: str) -> Column:
    return F.col(f"{prefix}_obj")["v"][field]


def drop_payload(df: DataFrame, prefix: str = "_p") -> DataFrame:
    return df.drop(f"{prefix}_text", f"{prefix}_obj", f"{prefix}_n", f"{prefix}_reason", f"{prefix}_valid")
