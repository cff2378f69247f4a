"""Gold layer: business aggregates over silver.

Money sums and means are rounded half up to 2 places after aggregating. A mean is the exact
sum divided by the count and rounded once (Spark's own average would round twice, or go
through doubles); results are cast to the published types.

"Revenue" means line totals here: of all orders in the daily table, and of the four
revenue statuses in the product and customer tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import days_between, ltv_score, money_mean, percent, rounded_ratio, utc_date
from orderflow.operators import attach_profile, latest_per_key, order_rollup, revenue_lines, stamp_layer, status_counts

GOLD_STAMP = "_gold_timestamp"
# Payment outcome columns and the status each one counts.
PAYMENT_OUTCOMES = {"successful": "captured", "failed": "failed", "refunded": "refunded", "disputed": "disputed"}
AS_OF = dt.date(2026, 7, 1)


def _round_money(c: Column, dtype: str) -> Column:
    return F.round(c, 2).cast(dtype)


def daily_revenue(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per order date: revenue, orders, mean order revenue, tax, shipping, subtotal (compat).

    All statuses count. Header amounts are summed once per line, as established.
    Orders are rolled up first, so each day's order count is a plain count.
    """
    return daily_revenue_of(daily_sums(lines, once_per_order=False), now)


def daily_revenue_corrected(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per order date with header amounts taken once per order (corrected lines)."""
    return daily_revenue_of(daily_sums(lines, once_per_order=True), now)


def daily_sums(lines: DataFrame, once_per_order: bool, by: Sequence[str] = ()) -> DataFrame:
    """Per order date (and ``by``), the sums and counts that its revenue row is made of."""
    return order_rollup(lines, once_per_order, by).groupBy("order_date", *by).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        *[f(c).alias(a) for c in ("tax", "shipping", "subtotal") for f, a in ((F.sum, c), (F.count, f"{c}_known"))],
    )


def daily_revenue_of(sums: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The revenue row of each date from its sums."""
    headers = {c: F.when(F.col(f"{c}_known") > 0, F.col(c)) for c in ("tax", "shipping", "subtotal")}
    daily = sums.select(
        "order_date",
        _round_money(F.col("revenue"), "decimal(31,2)").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        money_mean("revenue", "orders", "decimal(21,2)").alias("avg_order_value"),
        *[_round_money(value, "decimal(31,2)").alias(f"total_{name}") for name, value in headers.items()],
    )
    return stamp_layer(daily, GOLD_STAMP, now)


PRODUCT = ("product_id", "product_name", "category")


def top_products(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per (product_id, product_name, category) over revenue lines: units, revenue, orders, means.

    Every product is listed; the order of stored rows is free.
    """
    return top_products_of(product_sums(lines), now)


def product_sums(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product (and ``by``), the sums and counts over revenue lines that its row is made of.

    Lines are first summed per (product, order), where they already sit together when
    partitioned by order, so the distinct order count becomes a plain count after a single
    shuffle.
    """
    values = {"units": "quantity", "revenue": "line_total", "prices": "unit_price", "discounts": "discount"}
    per_order = revenue_lines(lines).groupBy(*PRODUCT, "order_id", *by).agg(
        *[f(c).alias(a) for name, c in values.items() for f, a in ((F.sum, name), (F.count, f"{name}_known"))]
    )
    return per_order.groupBy(*PRODUCT, *by).agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(f"{name}{end}").alias(f"{name}{end}") for name in values for end in ("", "_known")]
    )


def top_products_of(sums: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The performance row of each product from its sums."""
    out = sums.select(
        *PRODUCT,
        F.when(F.col("units_known") > 0, F.col("units")).cast("bigint").alias("total_units_sold"),
        _round_money(F.col("revenue"), "decimal(21,2)").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        money_mean("prices", "prices_known", "decimal(11,2)").alias("avg_unit_price"),
        money_mean(F.col("discounts") * 100, "discounts_known", "decimal(12,2)").alias("avg_discount_pct"),
    )
    return stamp_layer(out, GOLD_STAMP, now)


def customer_ltv(
    lines: DataFrame,
    customers: DataFrame,
    as_of: dt.date = AS_OF,
    per_order_average: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Lifetime value per buying customer with profile details.

    The established average is the mean line total; with ``per_order_average`` it is
    the rounded spend divided by the order count. Metrics are aggregated per customer
    before the profile join, so the join sees one row per customer on each side.
    """
    rev = revenue_lines(lines).withColumn("_day", utc_date("event_time"))
    # per order first (no shuffle when lines are partitioned by order), then per customer
    per_order = rev.groupBy("customer_id", "order_id").agg(
        F.sum("line_total").alias("spent"),
        F.count(F.lit(1)).alias("lines"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
    )
    sums = per_order.withColumn("orders", F.lit(1))
    return customer_ltv_of(sums, customers, as_of, per_order_average, now)


def customer_ltv_of(
    sums: DataFrame, customers: DataFrame, as_of: dt.date, per_order_average: bool, now: dt.datetime | None = None
) -> DataFrame:
    """The value row of each customer from partial sums: ``orders``, ``spent`` and ``lines`` between ``first_day`` and ``last_day``."""
    average = (F.sum("spent"), F.sum("orders" if per_order_average else "lines"))
    metrics = sums.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        _round_money(F.sum("spent"), "decimal(21,2)").alias("total_spent"),
        money_mean(*average, "decimal(11,2)").alias("avg_order_value"),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
    )
    metrics = metrics.withColumn("days_as_customer", days_between("first_order_date", as_of))
    profile = customers.select("customer_id", "full_name", "email", "segment", "is_active", "signup_date")
    joined = attach_profile(metrics, profile)
    out = joined.select(
        "customer_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        "days_as_customer",
        F.coalesce("full_name", F.lit("Unknown Customer")).alias("full_name"),
        F.coalesce("email", F.lit("not_available")).alias("email"),
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.coalesce("is_active", F.lit(False)).alias("is_active"),
        "signup_date",
        ltv_score("avg_order_value", "total_orders").cast("decimal(22,2)").alias("ltv_score"),
    )
    return stamp_layer(out, GOLD_STAMP, now)


def payment_summary(payments: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per (payment_method, gateway), all statuses: counts, amounts, time and outcome rates."""
    return payment_summary_of(payment_sums(payments), now)


def payment_sums(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (payment_method, gateway) and ``by``, the sums and counts that its row is made of.

    payment_id is unique in silver, so the distinct count is a plain count.
    """
    return payments.groupBy("payment_method", "gateway", *by).agg(
        F.count("payment_id").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.sum("processing_time_ms").alias("time_ms"),
        F.count("processing_time_ms").alias("times_known"),
        *status_counts("payment_status", PAYMENT_OUTCOMES),
    )


def payment_summary_of(sums: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The summary row of each payment method and gateway from its sums."""
    out = sums.select(
        "payment_method",
        "gateway",
        F.col("transactions").alias("total_transactions"),
        _round_money(F.col("amount"), "decimal(21,2)").alias("total_amount"),
        money_mean("amount", "transactions", "decimal(11,2)").alias("avg_amount"),
        rounded_ratio(F.col("time_ms"), F.col("times_known")).cast("double").alias("avg_processing_time_ms"),
        *PAYMENT_OUTCOMES,
        percent("successful", "transactions").alias("success_rate"),
        percent("failed", "transactions").alias("failure_rate"),
    )
    return stamp_layer(out, GOLD_STAMP, now)


def latest_payment_per_order(payments: DataFrame, ts: str = "event_time") -> DataFrame:
    """Each order's newest payment: latest time, NULL times last, ties to the highest payment_id."""
    return latest_per_key(payments, ["order_id"], [F.desc_nulls_last(ts), F.desc("payment_id")], settle_ties=False)
