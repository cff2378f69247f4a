"""Edge cases of the cleaning and business rules, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from orderflow.functions import customer_tier
from orderflow.plans import gold, marts, silver
from orderflow.sources.schemas import CUSTOMER_EVENT, ORDER_EVENT, PAYMENT_EVENT

ADDR = ("1 Main St", "Town", "ST", "00001", "US")
T = "2026-03-01T10:00:00Z"


def _order(oid, status, items, address=ADDR, total=100.0):
    return (oid, "C1", status, items, len(items or []), total, 8.0, 0.0, total, "USD", address, "standard", None, "web", T)


def _item(pid, name, total):
    return (pid, name, "cat", total, 1, 0.0, total)


def test_tiers_at_their_boundaries(spark):
    df = spark.createDataFrame([(D(v) if v else None,) for v in ("499.99", "500", "999.99", "1000", None)], "s decimal(20,2)")
    assert [r[0] for r in df.select(customer_tier("s")).collect()] == ["low_value", "mid_value", "mid_value", "high_value", "low_value"]


def test_order_cleaning_edges(spark):
    orders = spark.createDataFrame(
        [
            _order("O1", "\tshipped", [_item("P1", "Lamp", 100.0)]),
            _order("O2", " Shipped ", [_item("P1", "Lamp Deluxe", 100.0)], address=None),
            _order("O3", "shipped", None),
            _order("O4", "shipped", []),
            _order("O5", "delivered", [_item("P1", "Lamp", 100.0)]),
        ],
        ORDER_EVENT,
    )
    lines = {r["order_id"]: r for r in silver.clean_orders(orders).collect()}
    assert set(lines) == {"O1", "O2", "O5"}  # NULL or empty items give no lines
    assert lines["O1"]["status"] == "\tshipped"  # only spaces are trimmed
    assert lines["O2"]["status"] == "shipped" and lines["O2"]["shipping_city"] is None
    products = {(r["product_id"], r["product_name"]): r["total_orders"] for r in gold.top_products(silver.clean_orders(orders)).collect()}
    # one product id under two names gives two rows; the tab-padded status is not a revenue status
    assert products == {("P1", "Lamp"): 1, ("P1", "Lamp Deluxe"): 1}


def test_empty_segment_stays_empty(spark):
    def cust(cid, segment):
        return (cid, "a@b.c", "A", "B", None, None, None, ADDR, segment, "2026-01-01", True, T)

    customers = spark.createDataFrame([cust("C1", ""), cust("C2", None), cust("C3", " GOLD ")], CUSTOMER_EVENT)
    got = {r["customer_id"]: r["segment"] for r in silver.clean_customers(customers).collect()}
    assert got == {"C1": "", "C2": "bronze", "C3": "gold"}


def test_orphan_payment_counts_in_summary_but_not_in_facts(spark):
    orders = spark.createDataFrame([_order("O1", "shipped", [_item("P1", "Lamp", 100.0)])], ORDER_EVENT)

    def pay(pid, oid):
        return (pid, oid, "C1", "paypal", "captured", 100.0, "USD", "t", "paypal", "approved", None, ADDR, None, 5, T)

    payments = spark.createDataFrame([pay("Y1", "O1"), pay("Y2", "O-unknown")], PAYMENT_EVENT)
    silver_pay = silver.clean_payments(payments)
    summary = gold.payment_summary(silver_pay).collect()
    assert summary[0]["total_transactions"] == 2
    fct = marts.fct_orders(marts.int_orders_payments(marts.stg_orders(silver.clean_orders(orders)), marts.stg_payments(silver_pay)))
    assert fct.count() == 1 and fct.filter(F.col("payment_amount").isNotNull()).count() == 1


def test_reconcile_order_arithmetic(spark):
    from orderflow.plans.quality import reconcile_order_totals

    good = ("O1", "C1", "shipped", [("PA", "n", "c", 100.0, 2, 0.1, 180.0), ("PB", "n", "c", 50.0, 1, 0.0, 50.0)], 2,
            230.0, 18.4, 5.0, 253.4, "USD", ADDR, "standard", None, "web", T)
    # stated line total off by more than a cent, wrong total and item count
    bad = ("O2", "C1", "shipped", [("PA", "n", "c", 100.0, 2, 0.1, 181.0), ("PB", "n", "c", None, 1, 0.0, 50.0)], 3,
           231.0, 18.48, 5.0, 300.0, "USD", ADDR, "standard", None, "web", T)
    empty = ("O3", "C1", "shipped", None, 0, 0.0, 0.0, 5.0, 5.0, "USD", ADDR, "standard", None, "web", T)
    df = spark.createDataFrame([good, good, bad, empty], ORDER_EVENT)
    got = {r["order_id"]: r for r in reconcile_order_totals(df).collect()}
    assert len(got) == 3  # exact repeats once
    assert (got["O1"]["expected_subtotal"], got["O1"]["expected_total"], got["O1"]["bad_lines"]) == (D("230.00"), D("253.40"), 0)
    assert not got["O1"]["total_mismatch"] and not got["O1"]["count_mismatch"]
    # subtotal 231.00, tax 18.48, shipping 5 -> 254.48
    assert (got["O2"]["expected_subtotal"], got["O2"]["expected_total"], got["O2"]["bad_lines"]) == (D("231.00"), D("254.48"), 2)
    assert got["O2"]["total_mismatch"] and got["O2"]["count_mismatch"]
    assert (got["O3"]["expected_subtotal"], got["O3"]["expected_total"], got["O3"]["bad_lines"]) == (D("0.00"), D("5.00"), 0)
    assert not got["O3"]["count_mismatch"]
