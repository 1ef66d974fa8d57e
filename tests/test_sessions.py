"""Sessions equal a plain loop over ordered records."""

import datetime as dt
import random

from tributary.operators.sessions import sessions

START = dt.datetime(2025, 6, 1)


def test_sessions_equal_a_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), START + dt.timedelta(minutes=rng.randrange(0, 3000, 5)), rng.randrange(-9, 99)) for _ in range(150)]
    expected = []
    for key in "ab":
        last = None
        for _, at, amount in sorted(r for r in rows if r[0] == key):
            if last is None or at - last >= dt.timedelta(minutes=30):
                expected.append([key, at, at, 0, 0])
            last = expected[-1][2] = at
            expected[-1][3] += 1
            expected[-1][4] += amount
    df = spark.createDataFrame([*rows, (None, START, 1)], "k string, timestamp timestamp, amount long")
    got = sessions(df, "k", "amount", 1800).collect()
    assert sorted([r.k, r.session_start, r.session_end, r.n, int(r.total)] for r in got) == sorted(expected)
