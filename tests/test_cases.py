"""Hand-made cases for windows, lateness, the time-aware join and staff conformance."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.operators import joins
from tributary.operators import ticks as tk
from tributary.operators.asof import prior_activity
from tributary.operators.lines import employee_value, employees_at_locations, parse_employees, parse_locations
from tributary.operators.staff import conform
from tributary.schemas import TEXT_ENVELOPE
from tributary.sources.files import is_drop_file

EPOCH = dt.datetime(1970, 1, 1)


def _at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def _ticks(spark, rows):
    """rows: (symbol, price text, seconds since the epoch); offsets follow list order in partition 0."""
    data = [(s, p, "stock-ticks", 0, i, _at(t)) for i, (s, p, t) in enumerate(rows)]
    return spark.createDataFrame(data, TEXT_ENVELOPE)


def test_window_average_cases(spark):
    rows = [("A", "10", 0), ("A", "11", 59.999), ("A", "30", 60), ("B", "-3", 1), ("B", "-4", 2),
            ("C", "2147483647", 1), ("C", "2147483647", 2), ("D", "bad", 3), (None, "5", 4)]
    out = tk.window_average(tk.kept_ticks(_ticks(spark, rows), 60)).collect()
    got = {(r.symbol, r.window_start): (r.n, r.total, r.avg_price) for r in out}
    assert got == {("A", _at(0)): (2, 21, 10), ("A", _at(60)): (1, 30, 30), ("B", _at(0)): (2, -7, -3),
                   ("C", _at(0)): (2, 4294967294, 2147483647)}


def test_late_ticks(spark):
    rows = [("A", "10", 0), ("A", "30", 60), ("A", "20", 5), ("A", "1", 259200), ("A", "1", 259201), ("A", "99", 6)]
    out = tk.window_average(tk.kept_ticks(_ticks(spark, rows), 60)).collect()
    got = {r.window_start: (r.n, r.avg_price) for r in out}
    assert got[_at(0)] == (2, 15)
    assert got[_at(60)] == (1, 30)
    assert _at(0) in got and len(got) == 3


def test_stream_time_across_blocks(spark):
    from tributary.operators.scans import running_max_before
    data = [(0, o, _at(t)) for o, t in [(5, 50), (7, 10), (12, 5), (25, 70), (26, 1), (40, 2)]]
    df = spark.createDataFrame(data, "partition int, offset long, timestamp timestamp")
    out = {r.offset: r.stream_time for r in running_max_before(df, "timestamp", "stream_time", block=10).collect()}
    assert out == {5: None, 7: _at(50), 12: _at(50), 25: _at(50), 26: _at(70), 40: _at(70)}


def _lines(spark, topic, rows):
    data = [(None, line, topic, 0, i, _at(t)) for i, (t, line) in enumerate(rows)]
    return spark.createDataFrame(data, TEXT_ENVELOPE)


def test_time_aware_join_cases(spark):
    emps = parse_employees(_lines(spark, "employees", [
        (1, "Ann,Lee,1"), (3, "Bo,Kim,1"), (4, "Cy,Roy,1"), (5, "Di,Fox,1,,"), (6, "Ed,Orr, 1"), (7, "Flo,Ng,"),
        (9, "a,b,1,x")]))
    locs = parse_locations(_lines(spark, "locations", [(2, "1,Oslo"), (4, "1,Lima"), (8, "junk")]))
    versions = joins.version_intervals(locs.select("loc_id", "loc_name", "timestamp", "offset"), "loc_id",
                                       ["timestamp", "offset"])
    out = joins.asof_join(emps, versions, "loc_id").select(employee_value().alias("value")).collect()
    assert sorted(r.value for r in out) == sorted(["Kim:Bo:Oslo", "Roy:Cy:Lima", "Fox:Di:Lima", "::"])


def test_conformance_cases(spark):
    schema = ("key long, firstName string, nickName string, lastName string, age int, emails array<string>, "
              "phoneNumber struct<areaCode:string,countryCode:string,prefix:string,number:string>, status string, "
              "updated_at timestamp")
    t = dt.datetime(2025, 6, 1)
    rows = [
        (1, "Bob", None, "Jones", 35, None, ("301", "1", "555", "1234"), None, t),
        (2, "Ann", None, "Lee", None, [], None, "HOURLY", t),
        (3, None, None, "Kim", 20, None, None, None, t),
        (4, "Cy", None, "Roy", 20, None, None, "salary", t),
        (5, "Di", None, "Fox", 20, None, ("1", None, None, "2"), None, t),
        (6, "Ed", None, "Orr", 20, None, ("1", None, "3", "2"), "RETIRED", t),
    ]
    out = {r.key: r for r in conform(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].reject_reason is None and out[1].status == "SALARY" and out[1].emails == []
    assert out[2].age == -1 and out[2].phoneNumber is None
    assert out[3].reject_reason == "missing_first_name"
    assert out[4].reject_reason == "bad_status" and out[4].status == "salary"
    assert out[5].reject_reason == "incomplete_phone"
    assert out[6].reject_reason is None and out[6].phoneNumber.countryCode == ""


def test_windowed_tables_join_to_the_fused_average(spark):
    rows = [("A", "10", 0), ("A", "11", 59.999), ("A", "30", 60), ("B", "-3", 1), ("B", "-4", 2)]
    ticks = tk.with_window(tk.valid_ticks(_ticks(spark, rows)), 60)
    joined = tk.join_windowed(tk.windowed_counts(ticks), tk.windowed_sums(ticks))
    fused = tk.window_average(ticks)
    cols = ["symbol", "window_start", "n", "total", "avg_price"]
    assert sorted(joined.select(cols).collect()) == sorted(fused.select(cols).collect())
    keyed = {(r.key, r.value) for r in tk.unwindow(fused).collect()}
    assert keyed == {("A", 10), ("A", 30), ("B", -3)}


def test_keyed_text_in_utf16(spark, scratch):
    from tributary.plans.writers import write_keyed_text
    data = [("k", "v ü", "t", 0, 0, _at(0)), (None, "x", "t", 0, 1, _at(1))]
    write_keyed_text(spark.createDataFrame(data, TEXT_ENVELOPE), f"{scratch}/out", encoding="UTF-16BE")
    import glob
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/out/part-*")))
    lines = sorted(text.decode("utf-16-be").split("\n"))
    assert [l for l in lines if l] == ["k:v ü", "null:x"]


def test_deleted_location_matches_nobody(spark):
    locations = spark.createDataFrame(
        [("1", "Oslo", _at(2), 0, 0, "locations"), ("1", None, _at(4), 1, 0, "locations"), ("1", "Lima", _at(6), 2, 0, "locations")],
        "loc_id string, loc_name string, timestamp timestamp, offset long, partition int, topic string")
    lines = [(None, f"Ann,Lee{t},1", "employees", 0, t, _at(t)) for t in (1, 3, 4, 5, 6)]
    found = employees_at_locations(parse_employees(spark.createDataFrame(lines, TEXT_ENVELOPE)), locations).collect()
    assert sorted(r.value for r in found) == ["Lee3:Ann:Oslo", "Lee6:Ann:Lima"]


def test_only_files_directly_in_the_folder_are_relayed(spark):
    names = ["inbox/file-source-1", "inbox/inbox/file-source-1", "inbox/old-inbox/file-source-1", "other/inbox/file-source-1"]
    rows = spark.createDataFrame([(name,) for name in names], "path string")
    assert [r.path for r in rows.where(is_drop_file("path", "inbox/")).collect()] == names[:1]


def test_very_large_amounts_before_an_offer_do_not_overflow(spark):
    day = [dt.datetime(2025, 6, n) for n in (1, 2, 3, 4)]
    facts = spark.createDataFrame([("a", day[1]), ("a", day[3])], "account string, timestamp timestamp")
    events = spark.createDataFrame([("a", day[0], 2**62), ("a", day[2], 2**62), ("a", day[2], 2**62)],
                                   "account string, timestamp timestamp, total long")
    got = prior_activity(facts, events, "account", ["total"]).orderBy("timestamp").collect()
    assert [r.prior_total for r in got] == [2**62, None]
