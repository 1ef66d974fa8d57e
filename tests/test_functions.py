"""Column functions on small hand-made inputs, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions.codec import (bytes_to_long, json_string_literal, json_string_value, long_to_bytes,
                                       printable, utf8_text)
from tributary.functions.prices import price_int
from tributary.functions.text import comma_fields, file_lines, tokens_with_empty, words
from tributary.functions.time import floor_time, utc_date


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_tokens(spark):
    cases = [("The the the.", ["The", "the", "the"], ["The", "the", "the"]),
             ("\tA b", ["", "A", "b"], ["A", "b"]),
             ("", [""], []),
             ("...", [], []),
             ("it's x_1 a-b", ["it", "s", "x_1", "a", "b"], ["it", "s", "x_1", "a", "b"]),
             ("café", ["caf"], ["caf"]),
             ("日本 go", ["", "go"], ["go"])]
    for line, with_empty, plain in cases:
        assert _one(spark, line, tokens_with_empty("v")) == with_empty, line
        assert _one(spark, line, words("v")) == plain, line


def test_comma_fields(spark):
    assert _one(spark, "Di,Fox,1,,", comma_fields("v")) == ["Di", "Fox", "1"]
    assert _one(spark, "Ed,Orr, 1", comma_fields("v")) == ["Ed", "Orr", " 1"]
    assert _one(spark, "a,,b", comma_fields("v")) == ["a", "", "b"]
    assert len(_one(spark, ",,", comma_fields("v"))) == 1
    assert _one(spark, "x\n,", comma_fields("v")) == ["x\n"]


def test_file_lines(spark):
    assert _one(spark, "a\r\nb\rc\n", file_lines("v")) == ["a", "b", "c"]
    assert _one(spark, "a\n\n", file_lines("v")) == ["a", ""]
    assert _one(spark, "", file_lines("v")) == []
    assert _one(spark, "last", file_lines("v")) == ["last"]
    assert _one(spark, "\n", file_lines("v")) == [""]


def test_prices(spark):
    good = {"+007": 7, "-3": -3, "2147483647": 2147483647, "-2147483648": -2147483648, "0001": 1}
    bad = ["2147483648", " 12", "12 ", "1.5", "", "abc", "+", "1e3", None]
    for text, value in good.items():
        assert _one(spark, text, price_int("v")) == value
    for text in bad:
        assert _one(spark, text, price_int("v")) is None, text


def test_codec(spark):
    assert _one(spark, -2, F.hex(long_to_bytes("v")), "v long") == "FFFFFFFFFFFFFFFE"
    assert _one(spark, -2, bytes_to_long(long_to_bytes("v")), "v long") == -2
    assert _one(spark, 123456789, bytes_to_long(long_to_bytes("v")), "v long") == 123456789
    assert _one(spark, bytearray(b"\xff\xfe"), utf8_text("v"), "v binary") is None
    assert _one(spark, bytearray(b""), utf8_text("v"), "v binary") == ""
    assert _one(spark, None, printable("v")) == "null"
    assert _one(spark, 'a"b', json_string_literal("v")) == '"a\\"b"'
    for text in ['a"b', "back\\slash", "tab\tnew\nline", "ünï ☃", ""]:
        assert _one(spark, text, json_string_value(json_string_literal("v"))) == text


def test_time_buckets(spark):
    ts = dt.datetime(2025, 6, 1, 10, 59, 59, 999000)
    assert _one(spark, ts, floor_time("v", 60), "v timestamp") == dt.datetime(2025, 6, 1, 10, 59)
    assert _one(spark, ts, floor_time("v", 3600), "v timestamp") == dt.datetime(2025, 6, 1, 10, 0)
    assert _one(spark, ts, utc_date("v"), "v timestamp") == dt.date(2025, 6, 1)


def test_kafka_envelope_matches_the_landing_envelope():
    from tributary.schemas import BINARY_ENVELOPE, ENVELOPE_COLUMNS
    from tributary.sources import kafka
    assert [f.name for f in BINARY_ENVELOPE.fields] == ENVELOPE_COLUMNS
    assert kafka._options("h:9092", "a,b", "earliest", None) == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "a,b", "startingOffsets": "earliest"}


def test_command_line_runs_a_query(data_root, scratch):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{scratch}/out"
    env = {**os.environ, "PYTHONPATH": root}
    subprocess.run([sys.executable, "-m", "tributary", "symbol_tick_counts", f"{data_root}/sf0.001", out,
                    "--master", "local[2]"], check=True, env=env, cwd=scratch, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    import pyarrow.parquet as pq
    assert pq.read_table(out).num_rows > 0


def test_drop_folder_selection(spark):
    from tributary.sources.files import file_name, is_drop_file, split_keyed_line
    paths = {"inbox/file-source-1": True, "inbox/file-source.txt": True, "inbox/file-source-1.done": False,
             "inbox/file-source-undone": False, "inbox/file-source-2.DONE": True, "inbox/File-Source-3": False,
             "inbox/other.txt": False, "inbox/sub/file-source-4": False, "other/inbox/file-source-5": False,
             "inbox/file-source with space": True}
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.ok, r.name) for r in df.select("path", is_drop_file("path", "inbox").alias("ok"),
                                                     file_name("path").alias("name")).collect()}
    assert {p: ok for p, (ok, _) in got.items()} == paths
    assert got["inbox/sub/file-source-4"][1] == "file-source-4"
    assert _one(spark, "a:b:c", split_keyed_line("v")) == ["a", "b:c"]
    assert _one(spark, ":x", split_keyed_line("v")) == ["", "x"]
    assert _one(spark, "no colon", split_keyed_line("v")) is None
