"""Sales cube, product profit, abandoned carts and metric alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderflow.jobs import batch
from orderflow.operators import REVENUE_STATUSES
from orderflow.plans import customers, sales, silver
from orderflow.sources.schemas import CLICK_EVENT, CUSTOMER_EVENT, INVENTORY_EVENT, ORDER_EVENT
from orderflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_customers_and_orders import day, instant

CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def scale(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, scale):
    return silver.clean_orders_corrected(read_table(spark, scale, "order_events")).drop("_silver_timestamp").checkpoint()


@pytest.fixture(scope="module")
def sold(lines):
    columns = ["order_id", "customer_id", "product_id", "channel", "category", "quantity", "line_total", "status"]
    return [r for r in lines.select(*columns, F.unix_micros("event_time").alias("at")).collect() if r.status in REVENUE_STATUSES]


@pytest.fixture(scope="module")
def history(spark, scale):
    return customers.customer_profile_history(read_table(spark, scale, "customer_events")).checkpoint()


def month(micros):
    return None if micros is None else day(micros).replace(day=1)


def test_sales_cube(lines, sold, history):
    segment = {r.customer_id: r.segment for r in history.collect() if r.is_current}
    cells = defaultdict(lambda: [set(), set(), 0, Decimal()])
    for r in sold:
        values = {"month": month(r["at"]), "channel": r.channel, "category": r.category, "segment": segment.get(r.customer_id, "unknown")}
        for size in range(5):
            for dims in combinations(values, size):
                cell = cells[(",".join(dims), *[values[d] if d in dims else None for d in values])]
                cell[0].add(r.order_id)
                cell[1].add(r.customer_id)
                cell[2] += r.quantity or 0
                cell[3] += r.line_total
    expected = {key: (len(orders), len(buyers), units, revenue) for key, (orders, buyers, units, revenue) in cells.items()}
    found = sales.sales_cube(lines, history).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected


def test_sales_cube_of_odd_rows(spark):
    at = dt.datetime(2026, 1, 2)
    rows = [("1", "A", "web", "x", 2), ("1", "A", "web", "x", None), ("2", "A", None, None, 1), ("3", None, "web", "x", 1), ("4", None, "app", None, 1)]
    lines = spark.createDataFrame([(*r, at if r[0] < "4" else None, "shipped", Decimal("1.50")) for r in rows], "order_id string, customer_id string, channel string, category string, quantity int, event_time timestamp, status string, line_total decimal(10,2)")
    history = customers.customer_profile_history(spark.createDataFrame([], CUSTOMER_EVENT))
    cube = sales.sales_cube(lines, history)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert found["", None, None, None, None] == (4, 1, 5, Decimal("7.50"))
    assert found["channel", None, None, None, None] == (1, 1, 1, Decimal("1.50"))
    assert found["category", None, None, "x", None] == (2, 1, 3, Decimal("4.50"))
    assert found["month,segment", None, None, None, "unknown"] == (1, 0, 1, Decimal("1.50"))
    assert sales.sales_cube(lines.limit(0), history).count() == 0


def test_only_cells_are_repeated_per_subset(lines, history):
    plan = sales.sales_cube(lines, history)._jdf.queryExecution().executedPlan().toString()
    (expand,) = [line for line in plan.splitlines() if "Expand [" in line]
    assert "customer_id" not in expand


def test_product_profit(spark, scale, lines, sold):
    snapshots = defaultdict(list)
    inventory = read_table(spark, scale, "inventory_events")
    for r in inventory.collect():
        at = instant(r.event_time)
        if r.product_id is None or at is None or r.unit_cost is None or r.unit_cost != r.unit_cost:
            continue
        cost = Decimal(repr(r.unit_cost)).quantize(CENT, ROUND_HALF_UP)
        if 0 <= cost < 10**8:
            snapshots[r.product_id].append((at, r.inventory_id, cost))
    expected = defaultdict(lambda: [Decimal(), Decimal(), Decimal()])
    for r in sold:
        if r.product_id is None or r["at"] is None:
            continue
        known = max((s for s in snapshots[r.product_id] if s[0] <= r["at"]), default=None)
        sums = expected[r.product_id, month(r["at"])]
        sums[0] += r.line_total
        if known:
            sums[1] += r.line_total
            sums[2] += (r.quantity or 0) * known[2]
    found = sales.product_profit(lines, inventory.unionByName(inventory)).collect()
    assert len(found) == len(expected)
    for r in found:
        revenue, costed, cost = expected[r.product_id, r.sale_month]
        assert (r.revenue, r.costed_revenue, r.cost, r.profit) == (revenue, costed, cost, costed - cost)
        margin = float(((costed - cost) * 100 / costed).quantize(CENT, ROUND_HALF_UP)) if costed else None
        assert r.margin_pct == margin


def test_cost_at_the_time_of_sale(spark):
    def snapshot(i, at, cost):
        return (i, "P", None, None, None, None, None, 1, 0, 0, 0, cost, None, None, True, at)

    inventory = spark.createDataFrame(
        [snapshot("a", "2026-01-01T10:30:00Z", 1.0), snapshot("b", "2026-01-01T10:30:00Z", 2.0), snapshot("c", "2026-01-03T00:00:00Z", 1e6), snapshot("d", "2026-01-02T00:00:00Z", -1.0)],
        INVENTORY_EVENT,
    )
    times = ["2026-01-01 10:29:59", "2026-01-01 10:30:00", "2026-01-02 09:00:00", "2026-02-01 00:00:00"]
    rows = [("P", dt.datetime.fromisoformat(t), Decimal("0.01") if t > "2026-02" else Decimal("10.00"), 2_000_000_000 if t > "2026-02" else None if t < "2026-01-01 10:30" else 2, "shipped") for t in times]
    sold = spark.createDataFrame(rows, "product_id string, event_time timestamp, line_total decimal(10,2), quantity int, status string")
    found = {r.sale_month.month: r for r in sales.product_profit(sold, inventory).collect()}
    assert (found[1].revenue, found[1].costed_revenue, found[1].cost, found[1].margin_pct) == (30, 20, 8, 60.0)
    assert found[2].cost == Decimal("2e15") and found[2].margin_pct == pytest.approx(-2e19)


def test_abandoned_carts(spark, scale, history):
    clicks, orders = read_table(spark, scale, "click_events"), read_table(spark, scale, "order_events")
    added, left, placed, bought = {}, {}, {}, defaultdict(set)
    for r in clicks.collect():
        at, kind = instant(r.event_time), (r.event_type or "").strip(" ").lower()
        target = {"add_to_cart": added, "remove_from_cart": left}.get(kind)
        if None not in (r.customer_id, r.product_id, at, target):
            key = (r.customer_id, r.product_id)
            target[key] = max(target.get(key, at), at)
    for r in orders.collect():
        at = instant(r.event_time)
        if at is not None:
            placed[r.order_id] = min(placed.get(r.order_id, at), at)
        bought[r.order_id] |= {(r.customer_id, item.product_id) for item in r["items"] or [] if item}
    for order, pairs in bought.items():
        for key in pairs:
            if order in placed:
                left[key] = max(left.get(key, placed[order]), placed[order])
    email = {r.customer_id: r.email for r in history.collect() if r.is_current}
    expected = [(*key, at, email.get(key[0])) for key, at in added.items() if left.get(key, at - 1) < at]
    found = sales.abandoned_carts(clicks.unionByName(clicks), orders, history).withColumn("added_at", F.unix_micros("added_at")).collect()
    assert expected and sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_cart_after_a_status_update(spark):
    def click(kind, product, at, customer="C"):
        return {"customer_id": customer, "product_id": product, "event_type": kind, "event_time": at}

    def order(at):
        return {"order_id": "O", "customer_id": "C", "items": [{"product_id": "again"}], "event_time": at}

    clicks = [click(" Add_To_Cart", p, "2026-01-02T00:00:00Z") for p in ("again", "gone", "kept")] + [click("remove_from_cart", "gone", "2026-01-02T00:00:00Z"), click("add_to_cart", "kept", "2026-01-02T00:00:00Z", None)]
    orders = spark.createDataFrame([order("2026-01-01T00:00:00Z"), order("2026-01-03T00:00:00Z")], ORDER_EVENT)
    none = customers.customer_profile_history(spark.createDataFrame([], CUSTOMER_EVENT))
    found = sales.abandoned_carts(spark.createDataFrame(clicks, CLICK_EVENT), orders, none).collect()
    assert sorted((r.product_id, r.email) for r in found) == [("again", None), ("kept", None)]


def test_metric_alerts(spark, scale):
    first, last = dt.date(2026, 1, 1), dt.date(2026, 6, 30)
    found = defaultdict(list)
    for r in batch.daily_metric_alerts(spark, scale).orderBy("metric", "metric_date").collect():
        found[r.metric].append(r)
    assert len(found) == 8 and all([r.metric_date for r in rows] == [first + dt.timedelta(k) for k in range((last - first).days + 1)] for rows in found.values())

    payments = read_table(spark, scale, "payment_events").collect()
    failed = {(day(at), r.payment_id) for r in payments if (at := instant(r.event_time)) is not None and (r.payment_status or "").strip(" ").lower() == "failed"}
    per_day = Counter(date for date, _ in failed)
    assert [r.value for r in found["failed_payments"]] == [per_day[r.metric_date] for r in found["failed_payments"]]
    clicks = Counter(day(at) for r in read_table(spark, scale, "click_events").select("event_time").collect() if (at := instant(r.event_time)) is not None)
    assert [r.value for r in found["click_events"]] == [clicks[r.metric_date] for r in found["click_events"]]
    revenue = {r.order_date: (float(r.total_revenue), r.total_orders) for r in batch.gold_daily_revenue_corrected(spark, scale).collect()}
    for k, name in enumerate(("total_revenue", "total_orders")):
        assert [r.value for r in found[name]] == [revenue.get(r.metric_date, (0, 0))[k] for r in found[name]]

    for rows in found.values():
        for k, r in enumerate(rows):
            if k < 28:
                assert (r.expected, r.deviation, r.is_alert) == (None, None, False)
                continue
            before = [b.value for b in rows[k - 28 : k]]
            assert r.expected == pytest.approx(statistics.fmean(before)) and r.deviation == pytest.approx(statistics.pstdev(before), abs=1e-6)
            assert r.is_alert == (abs(r.value - r.expected) > 3 * r.deviation)
