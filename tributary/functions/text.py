"""Tokens, delimited fields and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII letters, digits and underscore; anything else separates.
WORD_PATTERN = r"[A-Za-z0-9_]+"
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str) -> Column:
    """The maximal runs of word characters, in order; never empty strings."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def tokens_with_empty(line: Column | str) -> Column:
    """Tokens as a split on runs of non-word characters yields them.

    An empty line gives one empty token, a line without word characters gives
    none, and a line that starts with a separator gets one leading empty token.
    """
    line = _col(line)
    leading = F.when(line.rlike(r"^[^A-Za-z0-9_]"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .otherwise(F.when(line.rlike(WORD_PATTERN), F.concat(leading, words(line)))
                       .otherwise(F.array().cast("array<string>"))))


def comma_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line after dropping its trailing commas."""
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1)


def file_lines(content: Column | str) -> Column:
    """Lines of a text file; a final line break does not start another line."""
    parts = F.split(_col(content), LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
