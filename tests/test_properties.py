"""Property checks of the column functions against plain-Python definitions, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.functions.codec import bytes_to_long, json_string_literal, json_string_value, long_to_bytes
from tributary.functions.prices import price_int
from tributary.functions.text import comma_fields, file_lines, tokens_with_empty, words

# Generated text mixes word characters, separators, commas, line breaks, signs and non-ASCII letters.
ALPHABET = st.sampled_from(list("aZ09_ ,.-'\t\r\n+é日") + ["ß", " "])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _split_like_java(line: str, pattern: str) -> list[str]:
    """String.split semantics: trailing empty strings removed, an empty input gives ['']."""
    if line == "":
        return [""]
    parts = re.split(pattern, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _apply(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r.out for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


@SETTINGS
@given(lines=LINES)
def test_tokens_match_split_semantics(spark, lines):
    assert _apply(spark, lines, tokens_with_empty("v")) == [_split_like_java(s, r"[^A-Za-z0-9_]+") for s in lines]
    assert _apply(spark, lines, words("v")) == [re.findall(r"[A-Za-z0-9_]+", s) for s in lines]


@SETTINGS
@given(lines=LINES)
def test_comma_fields_match_split_semantics(spark, lines):
    assert _apply(spark, lines, comma_fields("v")) == [re.sub(r",+\Z", "", s).split(",") for s in lines]


@SETTINGS
@given(lines=LINES)
def test_file_lines(spark, lines):
    def reference(content):
        parts = re.split(r"\r\n|\r|\n", content)
        return parts[:-1] if parts[-1] == "" else parts
    assert _apply(spark, lines, file_lines("v")) == [reference(s) for s in lines]


@SETTINGS
@given(values=st.lists(st.one_of(st.integers(-2**40, 2**40).map(str), st.text(alphabet=ALPHABET, max_size=6),
                                  st.from_regex(r"\A[+-]?0*[0-9]{1,11}\Z")), min_size=1, max_size=40))
def test_prices(spark, values):
    def reference(s):
        if re.fullmatch(r"[+-]?[0-9]+", s) and -2**31 <= int(s) < 2**31:
            return int(s)
        return None
    assert _apply(spark, values, price_int("v")) == [reference(s) for s in values]


@SETTINGS
@given(values=st.lists(st.text(st.characters(blacklist_categories=("Cs",)), max_size=20), min_size=1, max_size=40))
def test_json_literal_round_trip(spark, values):
    assert _apply(spark, values, json_string_value(json_string_literal("v"))) == values


@SETTINGS
@given(values=st.lists(st.integers(-2**63, 2**63 - 1), min_size=1, max_size=40))
def test_eight_byte_counts_round_trip(spark, values):
    assert _apply(spark, values, bytes_to_long(long_to_bytes("v")), "v long") == values
    encoded = _apply(spark, values, long_to_bytes("v"), "v long")
    assert [bytes(b) for b in encoded] == [v.to_bytes(8, "big", signed=True) for v in values]
