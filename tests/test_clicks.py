"""Clickstream estimates checked against exact answers computed here."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderflow.plans import clicks
from orderflow.plans.silver import typed_clicks
from orderflow.sources.tables import read_table
from tests.conftest import data_dir


def test_daily_visitor_estimate_within_five_percent(spark):
    raw = read_table(spark, data_dir("sf0.01"), "click_events")
    est = {r["event_date"]: r for r in clicks.approx_daily_unique_visitors(raw).collect()}
    exact = (
        typed_clicks(raw)
        .filter(F.col("event_ts").isNotNull() & F.col("visitor_id").isNotNull())
        .groupBy(F.to_date("event_ts").alias("d"))
        .agg(F.count_distinct("visitor_id").alias("v"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        got = est[r["d"]]
        assert abs(got["visitors_estimate"] - r["v"]) <= 0.05 * r["v"]
        assert got["events"] == r["n"]


def test_funnel_counts_sessions_reaching_each_step(spark):
    raw = read_table(spark, data_dir("odd"), "click_events")
    sessions = clicks.click_sessions(raw)
    funnel = clicks.checkout_funnel_daily(sessions).agg(F.sum("sessions"), F.sum("completed")).first()
    assert funnel[0] == sessions.count()
    assert funnel[1] == sessions.filter("checkouts > 0").count()


def test_payment_latency_percentiles_close_to_exact(spark):
    from orderflow.plans import reports, silver

    payments = silver.clean_payments(read_table(spark, data_dir("sf0.01"), "payment_events"))
    got = {(r["gateway"], r["payment_status"]): r for r in reports.payment_latency_profile(payments).collect()}
    values = {}
    for r in payments.filter(F.col("processing_time_ms").isNotNull()).collect():
        values.setdefault((r["gateway"], r["payment_status"]), []).append(r["processing_time_ms"])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["payments"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            # the sketch returns a value whose rank is within 1% of the target rank
            rank = vals.index(got[key][col])
            last = n - 1 - vals[::-1].index(got[key][col])
            target = q * n
            assert rank - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


def test_stock_cover_matches_brute_force(spark):
    import datetime as dt

    from orderflow.plans import reports, silver

    root = data_dir("sf0.01")
    lines = silver.clean_orders_corrected(read_table(spark, root, "order_events"))
    inventory = silver.clean_inventory(read_table(spark, root, "inventory_events"))
    got = {r["product_id"]: r for r in reports.stock_cover_days(lines, inventory).collect()}
    sold, avail = {}, {}
    start, end = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    for r in lines.collect():
        t = r["event_time"]
        if r["status"] in ("confirmed", "processing", "shipped", "delivered") and t is not None and r["product_id"] is not None:
            if start <= t.date() < end:
                sold[r["product_id"]] = sold.get(r["product_id"], 0) + r["quantity"]
    for r in inventory.collect():
        avail[r["product_id"]] = avail.get(r["product_id"], 0) + r["quantity_available"]
    assert set(got) == set(sold) | set(avail)
    for pid, row in got.items():
        assert row["units_sold"] == sold.get(pid, 0) and row["available"] == avail.get(pid, 0)
        rate = sold.get(pid, 0) / 30
        assert row["cover_days"] == (round(avail.get(pid, 0) / rate, 2) if rate > 0 else None)
