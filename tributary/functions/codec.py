"""Conversions between record bytes and typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Bytes decoded as UTF-8; null when the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(_col(raw).cast("string"))


def is_utf8(raw: Column | str) -> Column:
    """True when the bytes are non-null valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(_col(raw).cast("string")), F.lit(False))


def utf8_bytes(text: Column | str) -> Column:
    return F.encode(_col(text), "UTF-8")


def long_to_bytes(n: Column | str) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("long")), 16, "0"))


def bytes_to_long(raw: Column | str) -> Column:
    """8 big-endian bytes back to a 64-bit integer."""
    return F.conv(F.hex(_col(raw)), 16, -10).cast("long")


def printable(c: Column | str) -> Column:
    """Text as string concatenation prints it: a null becomes the word 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def json_string_literal(text: Column | str) -> Column:
    """Text as one JSON string literal, quotes included (no schema wrapper)."""
    wrapped = F.to_json(F.array(_col(text)))
    # to_json of a one-element array is '["..."]'; drop the brackets.
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def json_string_value(literal: Column | str) -> Column:
    """Parse a JSON string literal back to its text."""
    return F.from_json(F.concat(F.lit("["), _col(literal), F.lit("]")), "array<string>").getItem(0)
