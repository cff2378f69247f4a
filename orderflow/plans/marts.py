"""Reporting models: staging views, intermediate joins, facts, dimensions and the daily mart.

Staging models rename and select silver columns. The intermediate models join
order lines to payments and profiles to order metrics; facts and dimensions add
calendar parts, tiers and tenure. ``compat`` models keep the established grain
(line x payment, and line-level customer totals); ``corrected`` ones reduce to one
row per order before summing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import customer_tier, days_between, stock_status
from orderflow.operators import attach_orders, attach_payments, calendar_parts, status_counts
from orderflow.plans.gold import AS_OF, latest_payment_per_order

STG_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
    "subtotal",
    "tax",
    "shipping_cost",
    "shipping_method",
    "total_amount",
    "order_status",
    "channel",
    "promo_code",
    "currency",
    "item_count",
    "shipping_city",
    "shipping_country",
    "shipping_state",
    "order_date",
    "_silver_timestamp",
)

STG_PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "customer_id",
    "transaction_id",
    "payment_method",
    "payment_status",
    "gateway",
    "amount",
    "currency",
    "card_last_four",
    "processing_time_ms",
    "failure_reason",
    "billing_city",
    "billing_country",
    "payment_date",
    "_silver_timestamp",
)

STG_CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "first_name",
    "last_name",
    "email",
    "phone",
    "gender",
    "segment",
    "is_active",
    "city",
    "country",
    "state",
    "signup_date",
    "date_of_birth",
    "_silver_timestamp",
)

STG_INVENTORY_COLUMNS = (
    "inventory_id",
    "product_id",
    "product_name",
    "category",
    "sku",
    "supplier_id",
    "warehouse_id",
    "warehouse_location",
    "quantity_on_hand",
    "quantity_reserved",
    "quantity_available",
    "reorder_point",
    "reorder_quantity",
    "unit_cost",
    "is_active",
    "is_low_stock",
    "last_restock_date",
    "event_time",
    "_silver_timestamp",
)

LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
    "subtotal",
    "tax",
    "shipping_cost",
    "total_amount",
    "order_status",
    "channel",
    "promo_code",
    "currency",
    "order_date",
)
PAYMENT_PAIR_COLUMNS = (
    "payment_id",
    "payment_method",
    "payment_status",
    "gateway",
    "payment_amount",
    "processing_time_ms",
    "failure_reason",
)

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
    "subtotal",
    "tax",
    "shipping_cost",
    "total_amount",
    "order_status",
    "payment_method",
    "payment_status",
    "gateway",
    "payment_amount",
    "processing_time_ms",
    "channel",
    "promo_code",
    "currency",
    "order_date",
    "order_year",
    "order_month",
    "order_day",
)

PROFILE_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "gender",
    "segment",
    "city",
    "country",
    "signup_date",
    "is_active",
)


def _renamed_orders(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed(
        {"order_total": "total_amount", "status": "order_status", "event_time": "order_date"}
    ).filter(F.col("order_id").isNotNull())


def stg_orders(lines: DataFrame) -> DataFrame:
    """Silver order lines under reporting names; order_date is still a timestamp."""
    return _renamed_orders(lines).select(*STG_ORDER_COLUMNS)


def stg_payments(payments: DataFrame) -> DataFrame:
    """Silver payments under reporting names."""
    renamed = payments.withColumnRenamed("event_time", "payment_date")
    return renamed.filter(F.col("payment_id").isNotNull()).select(*STG_PAYMENT_COLUMNS)


def stg_customers(customers: DataFrame) -> DataFrame:
    """Silver profiles with short address names."""
    renamed = customers.withColumnsRenamed(
        {"address_city": "city", "address_country": "country", "address_state": "state"}
    )
    return renamed.filter(F.col("customer_id").isNotNull()).select(*STG_CUSTOMER_COLUMNS)


def stg_inventory(inventory: DataFrame) -> DataFrame:
    """Current stock per product and warehouse."""
    return inventory.filter(F.col("product_id").isNotNull()).select(*STG_INVENTORY_COLUMNS)


def _payment_side(stg_pay: DataFrame) -> DataFrame:
    return stg_pay.select(
        "order_id",
        "payment_id",
        "payment_method",
        "payment_status",
        "gateway",
        F.col("amount").alias("payment_amount"),
        "processing_time_ms",
        "failure_reason",
    )


def int_orders_payments(stg_ord: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """Every line paired with every payment of its order; unpaid lines kept once (compat)."""
    lines = stg_ord.select(*LINE_COLUMNS)
    joined = attach_payments(lines, _payment_side(stg_pay))
    return joined.select(*LINE_COLUMNS, *PAYMENT_PAIR_COLUMNS)


def int_orders_payments_corrected(lines_corrected: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """Each corrected line with only its order's latest payment, or NULLs without one."""
    lines = _renamed_orders(lines_corrected).select(*LINE_COLUMNS, "line_no")
    latest = latest_payment_per_order(stg_pay, ts="payment_date")
    joined = attach_payments(lines, _payment_side(latest))
    return joined.select(*LINE_COLUMNS, *PAYMENT_PAIR_COLUMNS, "line_no")


def _order_metrics(per_row: DataFrame, count_col) -> DataFrame:
    return per_row.groupBy("customer_id").agg(
        count_col.alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.avg(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(14,6)").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _attach_orders(stg_cust: DataFrame, metrics: DataFrame) -> DataFrame:
    profiles = stg_cust.select(*PROFILE_COLUMNS)
    joined = attach_orders(profiles, metrics)
    return joined.select(
        *PROFILE_COLUMNS,
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        "avg_order_value",
        "first_order_date",
        "last_order_date",
    )


def int_customer_orders(stg_cust: DataFrame, stg_ord: DataFrame) -> DataFrame:
    """Every profile with line-level order metrics (an order counts once per line; compat).

    Lines are aggregated per customer before the join, so the join is one-to-one.
    """
    metrics = _order_metrics(stg_ord, F.count(F.lit(1)))
    return _attach_orders(stg_cust, metrics)


def int_customer_orders_corrected(stg_cust: DataFrame, lines_corrected: DataFrame) -> DataFrame:
    """Every profile with order metrics taken once per order."""
    # header columns are equal on all lines of an order, so this is one row per order
    orders = _renamed_orders(lines_corrected).select("order_id", "customer_id", "total_amount", "order_date").distinct()
    metrics = _order_metrics(orders, F.count(F.lit(1)))
    return _attach_orders(stg_cust, metrics)


def fct_orders(orders_payments: DataFrame) -> DataFrame:
    """Fact rows with the UTC order date and its calendar parts."""
    extra = ["line_no"] if "line_no" in orders_payments.columns else []
    out = calendar_parts(orders_payments, "order_date", "order_date", "order")
    return out.select(*FACT_COLUMNS, *extra)


def dim_customers(customer_orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Profiles with order metrics, value tier and days since signup."""
    return customer_orders.withColumns(
        {
            "customer_tier": customer_tier("total_spent"),
            "days_as_customer": days_between("signup_date", as_of),
        }
    )


def dim_products(stg_inv: DataFrame) -> DataFrame:
    """Current stock per product and warehouse with its stock status."""
    return stg_inv.select(
        "product_id",
        "product_name",
        "category",
        "sku",
        "supplier_id",
        "warehouse_id",
        "warehouse_location",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        "unit_cost",
        "is_active",
        "is_low_stock",
        stock_status("quantity_available", "is_low_stock").alias("stock_status"),
        "last_restock_date",
        F.col("event_time").alias("last_updated"),
    )


def _daily_mart(rows: DataFrame, count_col, success_status: str) -> DataFrame:
    outcomes = {"successful_payments": success_status, "failed_payments": "failed"}
    out = rows.groupBy("order_date", "order_year", "order_month").agg(
        count_col.alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(14,6)").alias("avg_order_value"),
        F.sum("tax").alias("total_tax"),
        F.sum("shipping_cost").alias("total_shipping"),
        F.sum("subtotal").alias("total_subtotal"),
        *status_counts("payment_status", outcomes),
    )
    return out.select(
        "order_date",
        "order_year",
        "order_month",
        F.col("total_orders").cast("bigint"),
        F.col("total_revenue").cast("decimal(20,2)"),
        "avg_order_value",
        F.col("total_tax").cast("decimal(20,2)"),
        F.col("total_shipping").cast("decimal(20,2)"),
        F.col("total_subtotal").cast("decimal(20,2)"),
        "successful_payments",
        "failed_payments",
    )


def revenue_daily(fct: DataFrame) -> DataFrame:
    """Daily mart over fact rows, as established: header amounts once per line and payment,
    and successful payments tested against the status 'success'."""
    return _daily_mart(fct, F.count("order_id"), "success")


def revenue_daily_corrected(fct_corrected: DataFrame) -> DataFrame:
    """Daily mart with one row per order before summing; 'captured' counts as successful."""
    # header amounts, dates and the payment are equal on all lines of an order
    per_order = fct_corrected.select(
        "order_id", "order_date", "order_year", "order_month", "total_amount", "tax", "shipping_cost", "subtotal", "payment_status"
    ).distinct()
    return _daily_mart(per_order, F.count(F.lit(1)), "captured")
