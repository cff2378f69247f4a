"""Building blocks on small rows built here, including odd ones (NULLs, ties, copies)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.functions import iso_instant, money, percent, written_date
from orderflow.operators import latest_per_key, sessionize


def test_iso_instant_and_written_date(spark):
    rows = [
        ("2026-01-01T23:30:00+02:00",),
        ("2026-01-01T10:00:00Z",),
        ("2026-02-30T10:00:00Z",),
        ("2026/03/04 10:11:12",),
        ("1700000000",),
        ("",),
        (None,),
        ("2026-01-01T10:00:00",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(iso_instant("t").alias("i"), written_date("t").alias("d")).collect()
    assert got[0]["i"] == dt.datetime(2026, 1, 1, 21, 30) and got[0]["d"] == dt.date(2026, 1, 1)
    assert got[1]["i"] == dt.datetime(2026, 1, 1, 10, 0)
    assert all(r["i"] is None and r["d"] is None for r in got[2:])


def test_money_rounds_half_up_and_overflow_is_null(spark):
    df = spark.createDataFrame([(1.005,), (0.004,), (2.675,), (123456789.5,), (None,)], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("2.68"), None, None]


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(29, 20000), (1, 3), (0, 0), (2, 3)], "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    assert got == [0.15, 33.33, 0.0, 66.67]


def test_latest_per_key_null_times_lose_and_copies_collapse(spark):
    rows = [
        ("a", None, 1),
        ("a", dt.datetime(2026, 1, 1), 2),
        ("a", dt.datetime(2026, 1, 1), 2),
        ("b", None, 3),
        ("b", None, 3),
        (None, dt.datetime(2026, 1, 2), 4),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], [F.desc_nulls_last("ts")]).collect()}
    assert got == {"a": 2, "b": 3, None: 4}


def _brute_sessions(events, gap):
    out = []
    by_visitor = {}
    for v, ts, kind in events:
        by_visitor.setdefault(v, []).append((ts, kind))
    for v, evs in by_visitor.items():
        evs.sort()
        cur = None
        for ts, kind in evs:
            if cur is None or (ts - cur["end"]).total_seconds() > gap:
                cur = {"v": v, "start": ts, "end": ts, "n": 0, "views": 0}
                out.append(cur)
            cur["end"] = ts
            cur["n"] += 1
            cur["views"] += kind == "view"
    return sorted((s["v"], s["start"], s["end"], s["n"], s["views"]) for s in out)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    events = []
    # one very active visitor whose events chain across many buckets, plus sparse ones
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([5, 60, 600, 1799, 1800, 1801, 3600]))
        events.append(("hot", t, rng.choice(["view", "cart"])))
    for v in range(20):
        for _ in range(rng.randint(1, 15)):
            events.append((f"v{v}", base + dt.timedelta(seconds=rng.randint(0, 4 * 86400)), rng.choice(["view", "cart"])))
    events.append(("hot", events[0][1], "view"))  # same instant twice
    df = spark.createDataFrame(events, "visitor string, ts timestamp, kind string")
    got = sessionize(df, "visitor", "ts", {"views": F.col("kind") == "view"}, gap_seconds=1800).collect()
    got_rows = sorted((r["visitor"], r["session_start"], r["session_end"], r["events"], r["views"]) for r in got)
    assert got_rows == _brute_sessions(events, 1800)


def test_sessionize_around_the_epoch(spark):
    # events just before and after 1970-01-01 UTC fall in negative and non-negative buckets
    base = dt.datetime(1970, 1, 1) - dt.timedelta(minutes=20)
    events = [("v", base + dt.timedelta(minutes=m), "view") for m in (0, 5, 50, 60, 70, 200, 205)]
    events += [("v", base + dt.timedelta(minutes=6), "cart")]
    df = spark.createDataFrame(events, "visitor string, ts timestamp, kind string")
    got = sessionize(df, "visitor", "ts", {"views": F.col("kind") == "view"}, gap_seconds=1800).collect()
    got_rows = sorted((r["visitor"], r["session_start"], r["session_end"], r["events"], r["views"]) for r in got)
    assert got_rows == _brute_sessions(events, 1800)
