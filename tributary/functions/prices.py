"""Price text: an optional sign and ASCII digits that fit a 32-bit signed integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PATTERN = r"^[+-]?[0-9]+\z"


def price_int(text: Column | str) -> Column:
    """The price as INT, or null when the text is not a valid price."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("int"))


def price_reason(symbol: Column, text: Column) -> Column:
    """Why a tick cannot be read, or null when it can."""
    return (F.when(symbol.isNull(), F.lit("null_symbol"))
            .when(text.isNull(), F.lit("null_price"))
            .when(~text.rlike(PRICE_PATTERN), F.lit("not_an_integer"))
            .when(text.try_cast("int").isNull(), F.lit("out_of_range")))
