"""Report and dashboard datasets over gold, marts and silver.

Top-k reports rank with an explicit tie order so the same input always gives the
same list. Rankings over whole tables are only used on small summary tables whose
size is fixed by business cardinality (payment methods x gateways, tiers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import days_between, iso_date, iso_instant, percent, utc_date, whole_mean
from orderflow.operators import rank_all, revenue_lines, top_k
from orderflow.plans.gold import AS_OF


def recent_revenue_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k latest dated rows of the daily revenue table, newest first."""
    dated = daily.filter(F.col("order_date").isNotNull())
    latest = dated.orderBy(F.desc("order_date")).limit(k)
    return latest.select("order_date", "total_revenue", "total_orders", "avg_order_value")


def best_selling_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue; ties by product_id then product_name."""
    order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"), F.asc_nulls_last("product_name")]
    ranked = top_k(products, order, k)
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "category",
        "total_units_sold",
        "total_revenue",
        "avg_discount_pct",
    ).orderBy("rank")


def top_customers(ltv: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total spend; ties by customer_id."""
    order = [F.desc_nulls_last("total_spent"), F.asc_nulls_last("customer_id")]
    ranked = top_k(ltv, order, k)
    return ranked.select(
        "rank",
        "customer_id",
        "full_name",
        "segment",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "ltv_score",
    ).orderBy("rank")


def payment_ranking(summary: DataFrame) -> DataFrame:
    """Every (method, gateway) pair ranked by amount, ties by method then gateway."""
    order = [F.desc_nulls_last("total_amount"), F.asc_nulls_last("payment_method"), F.asc_nulls_last("gateway")]
    ranked = rank_all(summary, order)
    return ranked.select(
        "rank",
        "payment_method",
        "gateway",
        "total_transactions",
        "total_amount",
        "success_rate",
        "failure_rate",
        "avg_processing_time_ms",
    ).orderBy("rank")


def revenue_trend(mart: DataFrame) -> DataFrame:
    """Revenue, orders and average order value by date, oldest first."""
    dated = mart.filter(F.col("order_date").isNotNull())
    return dated.select("order_date", "total_revenue", "total_orders", "avg_order_value").orderBy("order_date")


def product_leaderboard(fct: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest summed line totals over fact rows."""
    per_product = fct.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(20,2)").alias("revenue"),
    )
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_id"), F.asc_nulls_last("product_name")]
    ranked = top_k(per_product, order, k)
    return ranked.select("rank", "product_id", "product_name", "category", "units", "revenue").orderBy("rank")


def tier_breakdown(dim: DataFrame) -> DataFrame:
    """Customers and spend per value tier with their shares of the whole."""
    per_tier = dim.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(30,2)").alias("total_spent"),
    )
    everything = Window.partitionBy()
    all_customers = F.sum("customers").over(everything)
    all_spend = F.sum("total_spent").over(everything)
    return per_tier.select(
        "customer_tier",
        "customers",
        "total_spent",
        percent("customers", all_customers).alias("customer_share_pct"),
        percent(F.col("total_spent") * 100, all_spend * 100).alias("spend_share_pct"),
    )


def payment_method_rates(fct: DataFrame) -> DataFrame:
    """Usage, success and failure rates per payment method from fact rows with a payment.

    Each (order, method, gateway, status) counts once, so order lines do not inflate usage.
    """
    tuples = (
        fct.filter(F.col("payment_method").isNotNull())
        .select("order_id", "payment_method", "gateway", "payment_status")
        .distinct()
    )
    status = F.col("payment_status")
    per_method = tuples.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_if(status == "captured").alias("successful"),
        F.count_if(status == "failed").alias("failed"),
    )
    return per_method.withColumns(
        {
            "success_rate": percent("successful", "uses"),
            "failure_rate": percent("failed", "uses"),
        }
    )


def category_revenue(products: DataFrame) -> DataFrame:
    """Revenue, units and distinct products per category."""
    return products.groupBy("category").agg(
        F.sum("total_revenue").cast("decimal(31,2)").alias("total_revenue"),
        F.sum("total_units_sold").cast("bigint").alias("total_units"),
        F.count_distinct("product_id").alias("products"),
    )


def restock_report(dim_prod: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Low and out-of-stock rows with the last restock date and the days since it."""
    short = dim_prod.filter(F.col("stock_status").isin("low_stock", "out_of_stock"))
    dated = short.withColumn("restock_date", iso_date("last_restock_date"))
    return dated.select(
        "product_id",
        "warehouse_id",
        "product_name",
        "warehouse_location",
        "stock_status",
        "quantity_on_hand",
        "quantity_available",
        "reorder_point",
        "restock_date",
        days_between("restock_date", as_of).alias("days_since_restock"),
    )


def stock_by_location(dim_prod: DataFrame) -> DataFrame:
    """Stock visibility per warehouse location as written."""
    status = F.col("stock_status")
    return dim_prod.groupBy("warehouse_location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity_on_hand").cast("bigint").alias("on_hand"),
        F.sum("quantity_available").cast("bigint").alias("available"),
        F.count_if(status == "low_stock").alias("low_stock"),
        F.count_if(status == "out_of_stock").alias("out_of_stock"),
    )


def payment_attempts_per_order(payments: DataFrame) -> DataFrame:
    """Per order: attempts, captured and failed counts, and how the latest attempt ended.

    The latest attempt has the latest time (unknown times lose), then the highest id.
    """
    status = F.col("payment_status")
    newest_first = F.struct(F.col("event_time").isNotNull(), F.col("event_time"), F.col("payment_id"))
    outcome = F.struct(status.alias("s"), F.col("amount").alias("a"))
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "captured").alias("captured"),
        F.count_if(status == "failed").alias("failed"),
        F.max_by(outcome, newest_first).alias("_latest"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return per_order.select(
        "order_id",
        "attempts",
        "captured",
        "failed",
        F.col("_latest.s").alias("latest_status"),
        F.col("_latest.a").alias("latest_amount"),
        "first_time",
        "last_time",
    )


def daily_revenue_by_channel(lines_corrected: DataFrame) -> DataFrame:
    """Revenue lines per (UTC order date, channel) with header totals taken once per order."""
    rev = revenue_lines(lines_corrected).withColumn("order_date", utc_date("event_time"))
    per_order = rev.groupBy("order_id", "order_date", "channel").agg(
        F.sum("line_total").alias("revenue"),
        F.max("order_total").alias("order_total"),
    )
    return per_order.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.sum("order_total").cast("decimal(20,2)").alias("order_total"),
    )


def orders_without_payment(lines_corrected: DataFrame, payments: DataFrame) -> DataFrame:
    """Cleaned orders whose order_id matches no cleaned payment."""
    orders = lines_corrected.select("order_id", "customer_id", "status", "order_total", "event_time").distinct()
    paid = payments.select("order_id")
    return orders.join(paid, "order_id", "left_anti")


def orphan_payments(payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Cleaned payments whose order_id appears in no order event at all."""
    known = raw_orders.select("order_id").filter(F.col("order_id").isNotNull())
    orphans = payments.join(known, "order_id", "left_anti")
    return orphans.select("payment_id", "order_id", "payment_status", "amount", "event_time")


def buyers_without_profile(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who ordered but have no cleaned profile, with order count and first order time.

    Lines are reduced to one row per customer before the anti-join.
    """
    per_buyer = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("event_time").alias("first_order_time"),
    )
    return per_buyer.join(customers.select("customer_id"), "customer_id", "left_anti")


def payment_latency_profile(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (gateway, payment_status): payments, mean and p50/p90/p99 processing time.

    Percentiles come from Spark's bounded-memory quantile sketch (relative rank error
    about 1/``accuracy``), so a gateway holding most payments never gathers its values
    in one task.
    """
    ms = F.col("processing_time_ms")
    return payments.filter(ms.isNotNull()).groupBy("gateway", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"),
        whole_mean(ms).alias("avg_ms"),
        F.percentile_approx(ms, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "gateway",
        "payment_status",
        "payments",
        "avg_ms",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def stock_cover_days(
    lines_corrected: DataFrame, inventory: DataFrame, as_of: dt.date = AS_OF, window_days: int = 30
) -> DataFrame:
    """Per product: units available now, units sold in the ``window_days`` before ``as_of``,
    the daily sales rate and how many days the available stock covers at that rate.

    Sales are corrected revenue lines with an order date in [as_of - window_days, as_of);
    stock is the current available quantity summed over warehouses. Both sides are
    aggregated per product before the (one-to-one, outer) join; cover_days is NULL
    without recent sales.
    """
    start = as_of - dt.timedelta(days=window_days)
    day = utc_date("event_time")
    sold = (
        revenue_lines(lines_corrected)
        .filter((day >= F.lit(start)) & (day < F.lit(as_of)) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    stock = inventory.groupBy("product_id").agg(F.sum("quantity_available").cast("bigint").alias("available"))
    joined = stock.join(sold, "product_id", "full")
    rate = F.coalesce(F.col("units_sold"), F.lit(0)) / F.lit(window_days)
    return joined.select(
        "product_id",
        F.coalesce(F.col("available"), F.lit(0)).cast("bigint").alias("available"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.round(rate, 4).alias("daily_rate"),
        F.when(rate > 0, F.round(F.coalesce(F.col("available"), F.lit(0)) / rate, 2)).alias("cover_days"),
    )


def inventory_turnover(
    lines_corrected: DataFrame,
    snapshots: DataFrame,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2026, 6, 30),
) -> DataFrame:
    """Per product and warehouse: units of the product sold over the mean stock on hand.

    ``snapshots`` are raw inventory events; those without a readable time or with a negative
    or missing quantity are ignored. The newest snapshot of a UTC date gives the stock at its
    end, which holds until the next one. ``days`` counts the dates from ``start`` to ``end``
    with known stock, and sales are counted on the same dates. Orders name no warehouse, so each
    warehouse counts all sales of the product. ``turnover`` is NULL where the mean stock is 0.

    Stock is reduced to a row per date and sales to a row per product and date before they meet.
    """
    pair = ["product_id", "warehouse_id"]
    seen = snapshots.withColumn("_at", iso_instant("event_time")).filter(
        F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull() & F.col("_at").isNotNull() & (F.col("quantity_on_hand") >= 0)
    )
    closing = (
        seen.groupBy(*pair, utc_date("_at").alias("_day"))
        .agg(F.max(F.struct("_at", "inventory_id", "quantity_on_hand"))["quantity_on_hand"].alias("_stock"))
        .filter(F.col("_day") <= F.lit(end))
    )
    until = F.coalesce(F.lead("_day").over(Window.partitionBy(*pair).orderBy("_day")), F.date_add(F.lit(end), 1))
    since = F.greatest(F.col("_day"), F.lit(start))
    stock = (
        closing.withColumn("_days", F.datediff(until, since))
        .filter(F.col("_days") > 0)
        .groupBy(*pair)
        .agg(
            F.sum("_days").cast("int").alias("days"),
            F.sum(F.col("_stock") * F.col("_days")).alias("_stock_days"),
            F.min(since).alias("_since"),
        )
    )
    day = utc_date("event_time")
    sold = (
        revenue_lines(lines_corrected)
        .filter(day.between(F.lit(start), F.lit(end)) & F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("_product"), day.alias("_sold_on"))
        .agg(F.sum("quantity").alias("_units"))
    )
    matched = stock.join(sold, (F.col("product_id") == F.col("_product")) & (F.col("_sold_on") >= F.col("_since")), "left")
    totals = matched.groupBy(*pair, "days", "_stock_days").agg(F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units_sold"))
    mean = F.col("_stock_days") / F.col("days")
    return totals.select(
        *pair,
        "days",
        mean.alias("avg_on_hand"),
        "units_sold",
        F.when(F.col("_stock_days") > 0, F.col("units_sold") / mean).alias("turnover"),
    )
