"""Continuously maintained results: daily revenue, hourly click counts, unpaid orders, contract quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions import code_text, iso_instant
from orderflow.plans import gold
from orderflow.plans.contracts import validate_messages
from orderflow.plans.silver import click_fields
from orderflow.streaming.silver_upserts import current_silver, silver_table, start_silver_upsert
from orderflow.streaming.upserts import UpsertTable, newest_per_key, upsert_stream

DAILY_REVENUE_COLUMNS = (
    "order_date",
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "total_tax",
    "total_shipping",
    "total_subtotal",
)


def daily_revenue_state(spark: SparkSession, path: str) -> UpsertTable:
    """The per-order state table behind the live daily revenue."""
    return silver_table(spark, "orders", path)


def start_daily_revenue(orders: DataFrame, order_state: UpsertTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep each order's newest version (its lines) as state; daily totals derive from it.

    A later version of an order replaces its earlier one, so its revenue moves to the
    new date and a status change never counts twice.
    """
    return start_silver_upsert("orders", orders, order_state, checkpoint, **trigger)


def daily_revenue(order_state: UpsertTable) -> DataFrame | None:
    """Daily revenue over the current order state, header amounts once per order."""
    lines = current_silver("orders", order_state)
    if lines is None:
        return None
    return gold.daily_revenue_corrected(lines).select(*DAILY_REVENUE_COLUMNS)


CLICK_COUNT_KEYS = ("window_start", "event_type", "visitor_id")


def click_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """The table of running click counts per (hour, type, visitor); a later batch's count wins."""
    return UpsertTable(spark, path, newest_per_key(CLICK_COUNT_KEYS))


def start_click_counts(clicks: DataFrame, counts: UpsertTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Count each click once per (UTC hour, cleaned event type, visitor).

    Repeated event ids are dropped by streaming state, so late copies never count
    twice; no watermark is set, so events days late still count. The stream emits
    changed counts each micro-batch and they replace the stored ones.
    """
    once = clicks.select("event_id", "event_type", "event_time", "customer_id", "anonymous_id").dropDuplicates(["event_id"])
    typed = click_fields(once).filter(F.col("event_ts").isNotNull())
    per_visitor = typed.groupBy(
        F.window("event_ts", "1 hour").start.alias("window_start"), "event_type", "visitor_id"
    ).agg(F.count(F.lit(1)).alias("events"))

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        # a later micro-batch carries the newer running count of a key
        return batch.withColumn("_version", F.struct(F.lit(batch_id).cast("bigint").alias("batch")))

    return upsert_stream(per_visitor, counts, checkpoint, prepare, output_mode="update", **trigger)


def click_counts(counts: UpsertTable) -> DataFrame | None:
    """Per (hour, event type): distinct events and distinct known visitors."""
    snap = counts.read()
    if snap is None:
        return None
    return snap.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("visitor_id").alias("visitors"),
    )


PAYMENT_DEADLINE = "INTERVAL 24 HOURS"


def _merge_order_facts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.min("placed_at").alias("placed_at"), F.max("customer_id").alias("customer_id"), F.max("order_total").alias("order_total"), F.min("paid_at").alias("paid_at")
    )


def order_payment_table(spark: SparkSession, path: str) -> UpsertTable:
    """Per order id: when it was placed and first paid. Merging takes the earliest times, so repeats and arrival order don't matter."""
    return UpsertTable(spark, path, _merge_order_facts)


def start_order_payments(orders: DataFrame, payments: DataFrame, table: UpsertTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Follow order and payment events in one stream, which keeps no state: each micro-batch adds its own earliest times."""
    placed = orders.select("order_id", iso_instant("event_time").alias("placed_at"), "customer_id", "order_total", F.lit(None).cast("timestamp").alias("paid_at"))
    captured = payments.where((code_text("payment_status") == "captured") & F.col("order_id").isNotNull())
    paid = captured.select("order_id", iso_instant("event_time").alias("paid_at"))
    return upsert_stream(placed.unionByName(paid, allowMissingColumns=True), table, checkpoint, lambda batch, _: _merge_order_facts(batch), **trigger)


def unpaid_orders(table: UpsertTable, as_of: dt.datetime | None = None) -> DataFrame | None:
    """Orders without a captured payment a day after they were placed, and when they were paid after all.

    With ``as_of``, only orders whose deadline has passed by then; a payment made in time but delivered
    late withdraws the alert.
    """
    facts = table.read()
    if facts is None:
        return None
    deadline = F.col("placed_at") + F.expr(PAYMENT_DEADLINE)
    late = facts.where(F.col("placed_at").isNotNull() & (F.col("paid_at").isNull() | (F.col("paid_at") > deadline)))
    due = late if as_of is None else late.where(deadline < F.lit(as_of))
    return due.select("order_id", "customer_id", "order_total", "placed_at", "paid_at")


def start_quarantine(
    messages: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Validate messages as they arrive; valid ones go to one table, invalid ones to quarantine.

    Each micro-batch writes its own ``batch_id=`` folder in both tables, replaced
    whole if the batch is replayed after a restart, so every message lands once.
    """
    checked = validate_messages(messages).select("topic", "msg_partition", "msg_offset", "msg_value", "violations", "is_valid")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("is_valid")).drop("is_valid", "violations").write.mode("overwrite").parquet(
            f"{valid_path}/batch_id={batch_id}"
        )
        batch.filter(~F.col("is_valid")).drop("is_valid").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )
        batch.unpersist()

    writer = checked.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Rows routed to one of the two tables, without the batch folder column."""
    return spark.read.parquet(path).drop("batch_id")
