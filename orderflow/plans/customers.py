"""Customers over time: profile versions, cohorts that come back, and what to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import code_text, iso_instant, percent, utc_date
from orderflow.operators import require_present, revenue_lines, top_k_per_group

TRACKED = ("email", "segment", "city", "country", "is_active")


def customer_profile_history(raw: DataFrame) -> DataFrame:
    """Profile events -> one row per version of a profile, with its period of validity.

    A new version starts where one of the tracked columns differs from the event before. Of
    several events at one instant the greatest by those columns counts, so neither late events
    nor repeats leave gaps or overlaps.
    """
    events = require_present(raw, ["customer_id", "email"]).select(
        "customer_id",
        iso_instant("event_time").alias("valid_from"),
        code_text("email").alias("email"),
        F.coalesce(code_text("segment"), F.lit("bronze")).alias("segment"),
        F.col("address.city").alias("city"),
        F.col("address.country").alias("country"),
        "is_active",
    )
    states = events.where("valid_from is not null").groupBy("customer_id", "valid_from").agg(F.max(F.struct(*TRACKED)).alias("state"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    starts = states.withColumn("changed", changed).where("changed")
    valid_to = F.lead("valid_from").over(in_time)
    return starts.select(
        "customer_id",
        F.row_number().over(in_time).alias("version"),
        *[F.col(f"state.{c}").alias(c) for c in TRACKED],
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of the first order and months since: customers, orders and revenue (corrected lines)."""
    month = F.trunc(utc_date("event_time"), "month")
    sales = revenue_lines(lines).where("event_time is not null").withColumn("month", month)
    per_order = sales.groupBy("customer_id", "month", "order_id").agg(F.sum("line_total").alias("revenue"))
    active = per_order.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    per_month = active.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(31,2)").alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "orders", "revenue", percent("active_customers", "cohort_size").alias("retention_pct")
    )


def product_similarity(lines: DataFrame) -> DataFrame:
    """Pairs of products bought in one order, each in both directions.

    ``together`` counts the orders with both, ``similarity`` is their share of the orders with either.
    Pairs are counted where the orders are, so a popular product is spread over all tasks.
    """
    bought = revenue_lines(lines).where("product_id is not null").select("order_id", "product_id").distinct()
    other = bought.withColumnRenamed("product_id", "other_id")
    pairs = bought.join(other, "order_id").where("product_id < other_id").groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("together"))
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.join(orders, "product_id").join(orders.select(F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders")), "other_id")
    scored = both.withColumn("similarity", F.col("together") / (F.col("orders") + F.col("other_orders") - F.col("together")))
    there = scored.select("product_id", "other_id", "together", "similarity")
    back = scored.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "together", "similarity")
    return there.unionByName(back)


#: Neighbours of a product are looked up in blocks of this many.
NEIGHBOUR_BLOCK = 16


def recommendation_candidates(owned: DataFrame, similarity: DataFrame, k: int) -> DataFrame:
    """Neighbours of each customer's products, as far as they can be among their first ``k`` new ones.

    A customer with n products needs the first k + n neighbours of each at most: n of them can be
    their own, and the other k are enough. Only these are looked up. The nearest (k + n)th neighbour of all
    products of a customer is a bound: k new products come before it, so none after it is kept.
    """
    by_rank = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_id")
    near = similarity.select(
        F.col("product_id").alias("because_of"),
        F.row_number().over(by_rank).cast("long").alias("place"),
        F.col("other_id").alias("product_id"),
        "similarity",
        F.struct((-F.col("similarity")).alias("score"), F.col("other_id").alias("product_id")).alias("standing"),
    )
    of_customer = Window.partitionBy("customer_id")
    reach = owned.select("customer_id", F.col("product_id").alias("because_of"), (F.count(F.lit(1)).over(of_customer) + k).alias("place"))
    bounded = reach.join(near.select("because_of", "place", "standing"), ["because_of", "place"], "left").withColumn("bound", F.min("standing").over(of_customer))
    block = F.floor((F.col("place") - 1) / NEIGHBOUR_BLOCK)
    wanted = bounded.select("customer_id", "because_of", "bound", F.explode(F.sequence(F.lit(0).cast("long"), block)).alias("block"))
    found = wanted.join(near.withColumn("block", block).drop("place"), ["because_of", "block"])
    return found.where("bound is null or standing <= bound").select("customer_id", "because_of", "product_id", "similarity")


def product_recommendations(lines: DataFrame, similarity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most similar to something a customer bought and that they don't have yet."""
    owned = revenue_lines(lines).where("product_id is not null and customer_id is not null").select("customer_id", "product_id").distinct()
    near = recommendation_candidates(owned, similarity, k)
    best = near.groupBy("customer_id", "product_id").agg(F.min(F.struct((-F.col("similarity")).alias("score"), "because_of")).alias("best"))
    new = best.join(owned, ["customer_id", "product_id"], "left_anti").select("customer_id", "product_id", (-F.col("best.score")).alias("score"), "best.because_of")
    ranked = top_k_per_group(new, ["customer_id"], [F.desc("score"), F.asc("product_id")], k)
    return ranked.select("customer_id", "product_id", "rank", "score", "because_of")
