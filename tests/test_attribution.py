"""Last-touch attribution checked against a brute-force scan, on rows built here and on
the test tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from orderflow.operators import latest_before
from orderflow.plans import attribution, silver
from orderflow.plans.silver import typed_clicks
from orderflow.sources.tables import read_table
from tests.conftest import data_dir


def _brute(probes, events, lookback):
    out = {}
    for pid, key, t in probes:
        best = None
        for k, et, v in events:
            if k == key and et <= t and (t - et).total_seconds() <= lookback and (best is None or et > best[0]):
                best = (et, v)
        out[pid] = best[1] if best else None
    return out


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    events, probes = [], []
    for i in range(600):  # one very active key, and a few sparse ones
        key = "hot" if i % 2 == 0 else f"k{i % 7}"
        events.append((key, base + dt.timedelta(seconds=rng.randint(0, 3 * 86400)), f"s{rng.randint(0, 4)}"))
    for i in range(200):
        key = "hot" if i % 3 == 0 else f"k{i % 9}"
        probes.append((f"p{i}", key, base + dt.timedelta(seconds=rng.randint(0, 4 * 86400))))
    # boundaries: an event exactly at the probe time and exactly one look-back earlier
    events.append(("edge", base + dt.timedelta(hours=5), "at"))
    probes.append(("p_at", "edge", base + dt.timedelta(hours=5)))
    events.append(("edge2", base, "old"))
    probes.append(("p_old", "edge2", base + dt.timedelta(hours=24)))
    probes.append(("p_too_old", "edge2", base + dt.timedelta(hours=24, microseconds=1)))
    ev = spark.createDataFrame(events, "k string, t timestamp, v string")
    pr = spark.createDataFrame(probes, "probe_id string, k string, t timestamp")
    got = {r["probe_id"]: r["v"] for r in latest_before(pr, ev, "k", "t", "t", "v", 24 * 3600).collect()}
    assert got == _brute(probes, events, 24 * 3600)


def test_attribution_on_tables_matches_brute_force(spark):
    root = data_dir("sf0.01")
    lines = silver.clean_orders_corrected(read_table(spark, root, "order_events"))
    clicks = read_table(spark, root, "click_events")
    got = {r["order_id"]: r["utm_source"] for r in attribution.attributed_orders(lines, clicks).collect()}
    orders = (
        lines.filter(F.col("status").isin("confirmed", "processing", "shipped", "delivered") & F.col("event_time").isNotNull())
        .select("order_id", "customer_id", "event_time").distinct().collect()
    )
    touches = (
        typed_clicks(clicks)
        .filter(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("utm_source").isNotNull())
        .select("customer_id", "event_ts", "utm_source").collect()
    )
    by_customer = {}
    for t in touches:
        by_customer.setdefault(t["customer_id"], []).append((t["customer_id"], t["event_ts"], t["utm_source"]))
    want = {}
    for o in orders:
        want.update(_brute([(o["order_id"], o["customer_id"], o["event_time"])], by_customer.get(o["customer_id"], []), 24 * 3600))
    assert got == want
    assert sum(v is not None for v in got.values()) > 0
