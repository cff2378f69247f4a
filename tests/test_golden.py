"""A small hand-worked case: a few orders, payments, profiles and stock rows (made up for
the test) with expected values worked out by hand, in both modes. As of 2026-03-31."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderflow.plans import gold, marts, quality, silver
from orderflow.sources.schemas import CUSTOMER_EVENT, INVENTORY_EVENT, ORDER_EVENT, PAYMENT_EVENT

AS_OF = dt.date(2026, 3, 31)
ADDR = ("1 Main St", "Town", "ST", "00001", "US")


def _t(day: int, hour: int, minute: int = 0) -> str:
    return f"2026-03-{day:02d}T{hour:02d}:{minute:02d}:00Z"


def _item(pid, price, qty, disc, total):
    return (pid, f"name {pid}", "cat", price, qty, disc, total)


@pytest.fixture(scope="module")
def raw(spark):
    pa2, pb1 = _item("PA", 100.0, 2, 0.10, 180.0), _item("PB", 50.0, 1, 0.0, 50.0)

    def order(oid, cust, status, time, items, sub, tax, ship, total):
        return (oid, cust, status, items, len(items), sub, tax, ship, total, "USD", ADDR, "standard", None, "web", time)

    orders = spark.createDataFrame(
        [
            order("O1", "C1", "pending", _t(1, 9), [pa2, pb1], 230.0, 18.40, 5.0, 253.40),
            order("O1", "C1", " Delivered ", _t(1, 10), [pa2, pb1], 230.0, 18.40, 5.0, 253.40),
            order("O2", "C1", "cancelled", _t(1, 12), [_item("PB", 50.0, 2, 0.0, 100.0)], 100.0, 8.0, 0.0, 108.0),
            order(
                "O3", "C9", "shipped", _t(2, 8),
                [_item("PA", 100.0, 1, 0.0, 100.0), _item("PA", 100.0, 3, 0.20, 240.0)], 340.0, 27.20, 10.0, 377.20,
            ),
            order("O4", None, "shipped", _t(2, 9), [_item("PB", 50.0, 1, 0.0, 50.0)], 50.0, 4.0, 0.0, 54.0),
            order("O5", "C2", "shipped", _t(2, 10), [], 0.0, 0.0, 5.0, 5.0),
        ],
        ORDER_EVENT,
    )

    def pay(pid, oid, method, gw, status, amount, ms, time):
        return (pid, oid, "C1", method, status, amount, "USD", "t", gw, "approved", None, ADDR, None, ms, time)

    payments = spark.createDataFrame(
        [
            pay("Y1", "O1", "credit_card", "stripe", "failed", 253.40, 200, _t(1, 9, 1)),
            pay("Y2", "O1", "credit_card", "stripe", "CAPTURED", 253.40, 301, _t(1, 9, 5)),
            pay("Y3", "O3", "paypal", "paypal", "refunded", 377.20, 500, _t(2, 8, 1)),
            pay("Y4", "O2", "paypal", "paypal", "captured", 0.0, 100, _t(1, 12, 1)),
        ],
        PAYMENT_EVENT,
    )

    def cust(cid, first, last, email, segment, signup, time):
        return (cid, email, first, last, None, None, None, ADDR, segment, signup, True, time)

    customers = spark.createDataFrame(
        [
            cust("C1", "Sam", "Lee", "old@example.com", "silver", "2026-01-01", _t(1, 8)),
            cust("C1", "Sam", "Lee", " SAM@Example.com ", "Gold", "2026-01-01", _t(1, 18)),
            cust("C2", "Kai", None, "kai@example.com", None, "2026-02-01", _t(1, 8)),
            cust("C3", "Ari", "Roy", None, "gold", "2026-02-01", _t(1, 8)),
        ],
        CUSTOMER_EVENT,
    )

    def stock(iid, pid, wh, on_hand, reserved, point, time):
        return (iid, pid, "n", "c", "s", wh, "US-EAST", on_hand, reserved, point, 50, 1.0, "2026-02-01", "S", True, time)

    inventory = spark.createDataFrame(
        [
            stock("i1", "PA", "WA", 100, 0, 10, _t(1, 8)),
            stock("i2", "PA", "WA", 10, None, 10, _t(1, 9)),
            stock("i3", "PA", "WA", -1, 0, 10, _t(1, 10)),
            stock("i4", "PA", "WB", 30, 30, 10, _t(1, 8)),
            stock("i5", "PB", "WA", 20, 25, None, _t(1, 8)),
        ],
        INVENTORY_EVENT,
    )
    return orders, payments, customers, inventory


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_counts_and_profiles(raw):
    orders, payments, customers, inventory = raw
    assert silver.clean_orders(orders).count() == 4
    assert silver.clean_orders_corrected(orders).count() == 5
    assert silver.clean_payments(payments).count() == 3
    cs = _by(silver.clean_customers(customers), "customer_id")
    assert set(cs) == {"C1", "C2"}
    assert (cs["C1"]["email"], cs["C1"]["segment"], cs["C1"]["full_name"]) == ("sam@example.com", "gold", "Sam Lee")
    assert (cs["C2"]["segment"], cs["C2"]["full_name"]) == ("bronze", None)
    inv = {(r["product_id"], r["warehouse_id"]): r for r in marts.dim_products(marts.stg_inventory(silver.clean_inventory(inventory))).collect()}
    assert (inv[("PA", "WA")]["quantity_available"], inv[("PA", "WA")]["stock_status"]) == (10, "low_stock")
    assert inv[("PA", "WB")]["stock_status"] == "out_of_stock"
    assert (inv[("PB", "WA")]["quantity_available"], inv[("PB", "WA")]["stock_status"]) == (-5, "in_stock")


@pytest.mark.parametrize(
    "corrected, day1, day2",
    [
        (False, ("330", 2, "165", "44.80", "10", "560"), ("100", 1, "100", "27.20", "10", "340")),
        (True, ("330", 2, "165", "26.40", "5", "330"), ("340", 1, "340", "27.20", "10", "340")),
    ],
)
def test_daily_revenue(raw, corrected, day1, day2):
    orders = raw[0]
    lines = silver.clean_orders_corrected(orders) if corrected else silver.clean_orders(orders)
    daily = (gold.daily_revenue_corrected if corrected else gold.daily_revenue)(lines)
    got = _by(daily, "order_date")
    cols = ["total_revenue", "total_orders", "avg_order_value", "total_tax", "total_shipping", "total_subtotal"]
    for day, want in ((dt.date(2026, 3, 1), day1), (dt.date(2026, 3, 2), day2)):
        row = got[day]
        assert [row[c] if isinstance(row[c], int) else row[c].normalize() for c in cols] == [
            w if isinstance(w, int) else D(w).normalize() for w in want
        ]


def test_products_ltv_and_payments(raw):
    orders, payments, customers, _ = raw
    compat, corr = silver.clean_orders(orders), silver.clean_orders_corrected(orders)
    pa = _by(gold.top_products(compat), "product_id")["PA"]
    assert (pa["total_units_sold"], pa["total_revenue"], pa["total_orders"], pa["avg_discount_pct"]) == (3, D("280.00"), 2, D("5.00"))
    pa_c = _by(gold.top_products(corr), "product_id")["PA"]
    assert (pa_c["total_units_sold"], pa_c["total_revenue"], pa_c["avg_discount_pct"]) == (6, D("520.00"), D("10.00"))
    profiles = silver.clean_customers(customers)
    ltv = _by(gold.customer_ltv(compat, profiles, AS_OF), "customer_id")
    assert (ltv["C1"]["total_orders"], ltv["C1"]["total_spent"], ltv["C1"]["avg_order_value"], ltv["C1"]["days_as_customer"]) == (1, D("230.00"), D("115.00"), 30)
    assert (ltv["C9"]["full_name"], ltv["C9"]["total_spent"], ltv["C9"]["days_as_customer"]) == ("Unknown Customer", D("100.00"), 29)
    ltv_c = _by(gold.customer_ltv(corr, profiles, AS_OF, per_order_average=True), "customer_id")
    assert (ltv_c["C1"]["avg_order_value"], ltv_c["C1"]["ltv_score"], ltv_c["C9"]["total_spent"]) == (D("230.00"), D("230.00"), D("340.00"))
    summary = {(r["payment_method"], r["gateway"]): r for r in gold.payment_summary(silver.clean_payments(payments)).collect()}
    card = summary[("credit_card", "stripe")]
    assert (card["total_transactions"], card["total_amount"], card["avg_processing_time_ms"], card["success_rate"], card["failure_rate"]) == (2, D("506.80"), 251.0, 50.0, 50.0)
    assert summary[("paypal", "paypal")]["total_transactions"] == 1


def test_marts_both_modes(raw):
    orders, payments, customers, inventory = raw
    stg_pay = marts.stg_payments(silver.clean_payments(payments))
    stg_cust = marts.stg_customers(silver.clean_customers(customers))
    compat = silver.clean_orders(orders)
    corr = silver.clean_orders_corrected(orders)
    fct = marts.fct_orders(marts.int_orders_payments(marts.stg_orders(compat), stg_pay))
    fct_c = marts.fct_orders(marts.int_orders_payments_corrected(corr, stg_pay))
    assert fct.count() == 6 and fct_c.count() == 5
    dim = _by(marts.dim_customers(marts.int_customer_orders(stg_cust, marts.stg_orders(compat)), AS_OF), "customer_id")
    c1 = dim["C1"]
    assert (c1["total_orders"], c1["total_spent"], c1["avg_order_value"], c1["customer_tier"], c1["days_as_customer"]) == (3, D("614.80"), D("204.933333"), "mid_value", 89)
    assert (dim["C2"]["total_orders"], dim["C2"]["total_spent"], dim["C2"]["customer_tier"], dim["C2"]["days_as_customer"]) == (0, None, "low_value", 58)
    dim_c = _by(marts.dim_customers(marts.int_customer_orders_corrected(stg_cust, corr), AS_OF), "customer_id")
    assert (dim_c["C1"]["total_orders"], dim_c["C1"]["total_spent"], dim_c["C1"]["customer_tier"]) == (2, D("361.40"), "low_value")
    rev = _by(marts.revenue_daily(fct), "order_date")[dt.date(2026, 3, 1)]
    assert (rev["total_orders"], rev["total_revenue"], rev["avg_order_value"], rev["total_tax"], rev["successful_payments"], rev["failed_payments"]) == (5, D("1121.60"), D("224.320000"), D("81.60"), 0, 2)
    rev_c = _by(marts.revenue_daily_corrected(fct_c), "order_date")[dt.date(2026, 3, 1)]
    assert (rev_c["total_orders"], rev_c["total_revenue"], rev_c["avg_order_value"], rev_c["successful_payments"], rev_c["failed_payments"]) == (2, D("361.40"), D("180.700000"), 1, 0)
    models = {
        "stg_orders": marts.stg_orders(compat),
        "stg_payments": stg_pay,
        "stg_customers": stg_cust,
        "stg_inventory": marts.stg_inventory(silver.clean_inventory(inventory)),
        "fct_orders": fct,
        "dim_customers": marts.dim_customers(marts.int_customer_orders(stg_cust, marts.stg_orders(compat)), AS_OF),
        "dim_products": marts.dim_products(marts.stg_inventory(silver.clean_inventory(inventory))),
        "revenue_daily": marts.revenue_daily(fct),
    }
    report = quality.quality_report(models)
    assert report.count() == 17 and report.filter(~F.col("passed")).count() == 0
