"""Orders after they are placed: how fast they move on, and whether they are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import code_text, iso_instant, money
from orderflow.operators import require_present
from orderflow.plans.silver import payment_versions

# The statuses of an order, in the order in which equal times are read.
ORDER_STATUSES = ("pending", "confirmed", "processing", "shipped", "delivered", "cancelled", "returned")
# Statuses in which nothing is owed.
NOTHING_DUE = ("cancelled", "returned")
_MICROS_PER_HOUR = 3_600_000_000


def order_fulfilment_times(raw: DataFrame) -> DataFrame:
    """Per shipping method and pair of statuses: steps between them, mean, median and 90 % time.

    Every order event counts, not only the newest. Repeats of a status are one stay in it. The
    percentiles come from step counts per whole hour, so no group's steps are gathered.
    """
    place = F.array_position(F.array(*map(F.lit, ORDER_STATUSES)), F.col("status"))
    events = raw.select("order_id", "shipping_method", iso_instant("event_time").alias("at"), code_text("status").alias("status"))
    events = events.withColumn("place", place).where("at is not null and place > 0")
    in_time = Window.partitionBy("order_id").orderBy("at", "place")
    entered = events.withColumns(
        {"before": F.lag("status").over(in_time), "method": F.max("shipping_method").over(Window.partitionBy("order_id"))}
    ).where("before is null or before != status")
    steps = entered.select(
        F.col("method").alias("shipping_method"),
        F.col("before").alias("from_status"),
        F.col("status").alias("to_status"),
        (F.unix_micros("at") - F.unix_micros(F.lag("at").over(in_time))).alias("micros"),
    ).where("from_status is not null")
    group = ["shipping_method", "from_status", "to_status"]
    hours = F.ceil(F.col("micros") / _MICROS_PER_HOUR).cast("int")
    per_hour = steps.groupBy(*group, hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("micros").cast("decimal(20,0)")).alias("micros"))
    done = per_hour.withColumns(
        {"done": F.sum("n").over(Window.partitionBy(*group).orderBy("hours")), "all": F.sum("n").over(Window.partitionBy(*group))}
    )

    def within(percent: int) -> Column:
        return F.min(F.when(100 * F.col("done") >= percent * F.col("all"), F.col("hours")))

    return done.groupBy(*group).agg(
        F.sum("n").alias("steps"),
        (F.sum("micros").cast("double") / F.sum("n") / _MICROS_PER_HOUR).alias("mean_hours"),
        within(50).alias("median_hours"),
        within(90).alias("p90_hours"),
    )


def payment_settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order owes against what was captured for it, from raw order and payment events.

    One row per order id of either side. The newest valid order event counts, whatever its items;
    nothing is due for cancelled and returned orders. Both sides are reduced to one row per order
    before they meet.
    """
    valid = require_present(orders, ["order_id", "customer_id"]).select(
        "order_id", iso_instant("event_time").alias("at"), money("order_total").alias("order_total"), code_text("status").alias("order_status")
    )
    newest = valid.where("order_total > 0").groupBy("order_id").agg(F.max(F.struct("at", "order_total", "order_status")).alias("order"))
    due = F.when(F.coalesce(F.col("order.order_status").isin(*NOTHING_DUE), F.lit(False)), F.lit(0)).otherwise(F.col("order.order_total"))
    owed = newest.select("order_id", "order.order_status", due.cast("decimal(10,2)").alias("due"))

    version = F.struct("event_time", "amount", "payment_status", "order_id")
    latest = payment_versions(payments).groupBy("payment_id").agg(F.max(version).alias("p")).select("p.*")
    captured = F.when(F.col("payment_status") == "captured", F.col("amount"))
    paid = latest.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum(captured).alias("paid"))

    both = owed.join(paid, "order_id", "full_outer").select(
        "order_id",
        "order_status",
        F.coalesce("due", F.lit(0)).cast("decimal(10,2)").alias("due"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.col("due").isNull().alias("no_order"),
    )
    balance = (F.col("paid") - F.col("due")).cast("decimal(21,2)")
    outcome = (
        F.when(F.col("no_order"), "no_order")
        .when(balance == 0, "settled")
        .when(F.col("paid") == 0, "unpaid")
        .when(balance < 0, "underpaid")
        .otherwise("overpaid")
    )
    return both.select("order_id", "order_status", "due", "payments", "paid", balance.alias("balance"), outcome.alias("outcome"))
