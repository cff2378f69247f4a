"""Sales broken down by every dimension, profit after purchase cost, and carts left behind."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import code_text, iso_instant, money, rounded_ratio, utc_date
from orderflow.operators import revenue_lines

DIMENSIONS = ("month", "channel", "category", "segment")
_MICROS_PER_HOUR = 3_600_000_000


def sales_cube(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for every subset of month, channel, category and segment.

    Takes corrected order lines and the profile history. ``dims`` names the dimensions of a row's subset; the
    others are NULL. Only the table of single cells is added up for the 16 subsets. So that distinct counts add up
    too, a customer counts at its first row per subset, and an order at its first category where categories are merged.
    """
    month = F.trunc(utc_date("event_time"), "month")
    sales = revenue_lines(lines).withColumn("month", month)
    per_order = sales.groupBy("order_id", "customer_id", "month", "channel", "category").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )
    is_first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", "orders", "category_orders")]
    per_customer = (
        per_order.withColumns({"orders": is_first.cast("int"), "category_orders": F.lit(1)})
        .groupBy("customer_id", "month", "channel", "category")
        .agg(*sums)
    )
    segments = history.where("is_current").select("customer_id", "segment")
    known = _customers_once(per_customer).join(segments, "customer_id", "left").fillna("unknown", ["segment"])
    cells = known.groupBy(*DIMENSIONS).agg(*sums, *[F.sum(c).alias(c) for c in _COUNTED])

    subsets = [list(some) for size in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, size)]
    named = lambda dimensions: F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    totals = cells.groupingSets(subsets, *DIMENSIONS).agg(
        named(DIMENSIONS).alias("dims"), named(DIMENSIONS[:3]).alias("sale_dims"), *sums, *[F.sum(c).alias(c) for c in _COUNTED]
    )
    customers = F.coalesce(*[F.when(F.col("sale_dims") == ",".join(some), F.col(c)) for c, some in _COUNTED.items()])
    return totals.select(
        "dims",
        *DIMENSIONS,
        F.when(F.col("dims").contains("category"), F.col("category_orders")).otherwise(F.col("orders")).alias("orders"),
        customers.alias("customers"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def _count_name(dimensions: Collection[str]) -> str:
    return "_".join(("customers", *[d for d in DIMENSIONS if d in dimensions]))


# Columns that mark a customer's first row per subset of the dimensions of a sale. A customer has one segment.
_COUNTED = {_count_name(some): some for size in range(4) for some in combinations(DIMENSIONS[:3], size)}


def _customers_once(sales: DataFrame) -> DataFrame:
    """Add the columns of ``_COUNTED`` to rows that are unique by customer, month, channel and category.

    In each order of a customer's rows, a new value or pair of values starts where one differs from the row before.
    Three orders show all subsets.
    """
    known = F.col("customer_id").isNotNull()
    for ordering in (("month", "channel", "category"), ("channel", "category", "month"), ("category", "month", "channel")):
        w = Window.partitionBy("customer_id").orderBy(*ordering)
        first = F.row_number().over(w) == 1
        starts = {_count_name(()): first}
        for size in (1, 2):
            value = ordering[size - 1]
            first = first | ~F.col(value).eqNullSafe(F.lag(value).over(w))
            starts[_count_name(ordering[:size])] = first
        sales = sales.withColumns({name: (known & start).cast("int") for name, start in starts.items()})
    return sales.withColumn(_count_name(ordering), known.cast("int"))


def product_profit(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product and month of sale: revenue, purchase cost at the time of sale, and profit.

    Takes corrected order lines and raw stock snapshots. A line costs what the newest snapshot of its product up
    to that moment says. Sales and snapshots meet per product and hour; lines before an hour's first snapshot are
    summed and take the cost that earlier hours left, so not even the best-selling product is ordered as a whole.
    """
    sold = revenue_lines(lines).select(
        "product_id", F.col("event_time").alias("at"), "line_total", F.coalesce("quantity", F.lit(0)).alias("quantity")
    )
    costs = inventory.select("product_id", iso_instant("event_time").alias("at"), "inventory_id", money("unit_cost").alias("unit_cost"))
    costs = costs.where("unit_cost >= 0").select("product_id", "at", F.struct("at", "inventory_id", "unit_cost").alias("snapshot"))
    both = sold.unionByName(costs, allowMissingColumns=True).where("product_id is not null and at is not null")
    timed = both.withColumn("hour", F.floor(F.unix_micros("at") / _MICROS_PER_HOUR))

    # the frame ends with all rows of the same moment, so a snapshot at the time of sale counts
    newest = F.max("snapshot").over(Window.partitionBy("product_id", "hour").orderBy("at"))
    priced = timed.withColumn("unit_cost", newest["unit_cost"])
    is_open = F.col("unit_cost").isNull()
    per_hour = priced.groupBy("product_id", "hour").agg(
        F.max("snapshot").alias("closing"),
        F.sum("line_total").alias("revenue"),
        F.sum(F.when(~is_open, F.col("line_total"))).alias("costed"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        F.sum(F.when(is_open, F.col("line_total"))).alias("open_revenue"),
        F.sum(F.when(is_open, F.col("quantity"))).alias("open_units"),
    )
    before = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opened = per_hour.withColumn("opening", F.max("closing").over(before)["unit_cost"]).where("revenue is not null")
    zero = F.lit(0)
    monthly = opened.groupBy("product_id", F.trunc(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")), "month").alias("sale_month")).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum(F.coalesce("costed", zero) + F.coalesce(F.when(F.col("opening").isNotNull(), F.col("open_revenue")), zero)).cast("decimal(20,2)").alias("costed_revenue"),
        F.sum(F.coalesce("cost", zero) + F.coalesce(F.col("open_units") * F.col("opening"), zero)).cast("decimal(38,2)").alias("cost"),
    )
    profit = (F.col("costed_revenue") - F.col("cost")).cast("decimal(38,2)")
    exact = rounded_ratio(F.col("profit") * 1_000_000, F.col("costed_revenue") * 100).cast("double") / 100
    # a loss of a billion times the revenue has no exact hundredths in a double anyway
    margin = F.when(F.abs("profit") < F.col("costed_revenue") * 1_000_000_000, exact).otherwise(F.col("profit").cast("double") / F.col("costed_revenue").cast("double") * 100)
    return monthly.withColumn("profit", profit).withColumn("margin_pct", F.when(F.col("costed_revenue") > 0, margin))


def abandoned_carts(clicks: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Products that known customers left in their carts: neither removed nor bought since they were last added.

    Takes raw click and order events and the profile history. An order dates from its first event, so a later
    status update is no new purchase.
    """
    kind = code_text("event_type")
    clicked = clicks.select("customer_id", "product_id", iso_instant("event_time").alias("at"), kind.alias("kind")).select(
        "customer_id",
        "product_id",
        F.when(F.col("kind") == "add_to_cart", F.col("at")).alias("added_at"),
        F.when(F.col("kind") == "remove_from_cart", F.col("at")).alias("left_at"),
    )
    events = orders.select("order_id", "customer_id", iso_instant("event_time").alias("at"), F.explode_outer("items.product_id").alias("product_id"))
    placed = F.min("at").over(Window.partitionBy("order_id"))
    bought = events.select("customer_id", "product_id", placed.alias("left_at"))
    moves = clicked.unionByName(bought, allowMissingColumns=True).where("customer_id is not null and product_id is not null")
    last = moves.groupBy("customer_id", "product_id").agg(F.max("added_at").alias("added_at"), F.max("left_at").alias("left_at"))
    left = last.where("added_at is not null and (left_at is null or left_at < added_at)").drop("left_at")
    return left.join(history.where("is_current").select("customer_id", "email"), "customer_id", "left")
