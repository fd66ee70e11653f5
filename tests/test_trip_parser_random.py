"""The trip classifier against a plain-Python reading of the same rules, on random lines."""

from __future__ import annotations

import datetime as dt
import random
import re

from tests.lines import lines_df
from velotags.sources.trips import classify_trip_lines

INT = re.compile(r"-?[0-9]+")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})")


def _int(text: str, bits: int):
    if not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _time(text: str):
    m = TIME.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def expected_reason(line: str) -> str:
    if line == "":
        return "empty"
    f = line.split(",")
    if len(f) < 11:
        return "short"
    checks = [(0, "n", 64), (1, "n", 32), (2, "t", 0), (4, "n", 32), (5, "t", 0), (7, "n", 32), (8, "n", 32)]
    for pos, kind, bits in checks:
        ok = _int(f[pos], bits) is not None if kind == "n" else _time(f[pos]) is not None
        if not ok:
            return "bad_number" if kind == "n" else "bad_time"
    return "ok"


def _random_line(rnd: random.Random) -> str:
    # Made-up trip lines with random defects mixed in.
    def num():
        return rnd.choice(["7", "-3", "007", "2147483647", "2147483648", "x", "", " 5", "+5", "99999999999"])

    def when():
        return rnd.choice(
            ["2014-01-05 9:05", "2014-02-29 1:00", "2016-02-29 23:59", "2014-01-05 24:00", "2014-01-05 9:60",
             "2014-1-05 9:05", "2014-01-05 09:05:00", "2014-01-05 9:5", "", "2014-13-01 0:00"]
        )

    fields = [num(), num(), when(), "A, B" if rnd.random() < 0.1 else "A", num(), when(), "B", num(), num(),
              rnd.choice(["Subscriber", "Customer", "subscriber"]), rnd.choice(["", "nil", " 94107"])]
    line = ",".join(fields)
    r = rnd.random()
    if r < 0.05:
        line = line[: rnd.randint(0, len(line))]
    elif r < 0.1:
        line += ","
    return line


def test_classifier_matches_plain_rules(spark):
    rnd = random.Random(20140105)
    lines = [_random_line(rnd) for _ in range(3000)] + ["", ",,,,,,,,,,"]
    df = lines_df(spark, {"f.csv": "\n".join(lines)})
    got = {r["line_no"]: r for r in classify_trip_lines(df).collect()}
    for i, line in enumerate(lines):
        assert got[i]["reason"] == expected_reason(line), line
        if got[i]["reason"] == "ok":
            f = line.split(",")
            assert got[i]["start_date"] == _time(f[2])
            assert got[i]["trip_id"] == _int(f[0], 64)
            assert got[i]["zip_code"] == f[10]
