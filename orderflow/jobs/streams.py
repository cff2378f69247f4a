"""Streaming jobs over a folder of raw tables: each streams a table until caught up.

Their landing folders, tables and checkpoints live under the session's
``spark.checkpoint.dir`` (shared storage on a cluster), in a fresh folder per run.
Each job runs its stream with ``availableNow`` and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.schemas import (
    CLICK_EVENT,
    CUSTOMER_EVENT,
    INVENTORY_EVENT,
    ORDER_EVENT,
    PAYMENT_EVENT,
    TOPIC_MESSAGE,
)
from orderflow.plans import gold, silver
from orderflow.sources.tables import checkpoint_root, path_exists
from orderflow.streaming import bronze, landing, live
from orderflow.streaming.silver_upserts import current_silver, silver_table, start_silver_upsert


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


# Files read per micro-batch: bounds each batch (and its merge) when catching up on a backlog.
FILES_PER_BATCH = 256
# Landed files roll at this many messages; a trigger ends them earlier.
RECORDS_PER_FILE = 1_000_000


def _stream(spark: SparkSession, root: str, table: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return landing.stream_table(spark, root, f"{table}.parquet", schema, files_per_batch)


def land_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream topic messages into per-topic JSON files; the landed messages."""
    base = run_folder(spark, "land_stream")
    query = landing.land_stream(
        _stream(spark, root, "topic_messages", TOPIC_MESSAGE),
        f"{base}/out",
        f"{base}/checkpoint",
        max_records_per_file=RECORDS_PER_FILE,
        available_now=True,
    )
    query.awaitTermination()
    return landing.read_landed(spark, f"{base}/out")


def land_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Stream topic messages into topic/year/month/day folders; the landed messages."""
    base = run_folder(spark, "land_by_date")
    query = landing.land_by_date(
        _stream(spark, root, "topic_messages", TOPIC_MESSAGE), f"{base}/out", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return landing.read_landed_by_date(spark, f"{base}/out")


def load_messages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages landed and loaded into typed bronze tables; every message with its table."""
    base = run_folder(spark, "load_messages_to_bronze")
    bronze.messages_to_bronze(spark, _stream(spark, root, "topic_messages", TOPIC_MESSAGE), base, files_per_batch=FILES_PER_BATCH)
    return bronze.loaded_messages(spark, f"{base}/bronze", f"{base}/checkpoints/bronze")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# what each upsert stream keeps, computed in batch (used for the shape of an empty result)
_BATCH_RULES = {
    "orders": lambda raw: silver.clean_orders_corrected(raw).drop(silver.SILVER_STAMP),
    "payments": lambda raw: silver.clean_payments(raw).drop(silver.SILVER_STAMP),
    "customers": lambda raw: silver.clean_customers_corrected(raw).drop(silver.SILVER_STAMP),
    "inventory": lambda raw: silver.clean_inventory(raw).drop(silver.SILVER_STAMP),
}


def _silver_upsert(spark: SparkSession, root: str, entity: str, table: str, schema) -> DataFrame:
    base = run_folder(spark, f"stream_upsert_{entity}")
    store = silver_table(spark, entity, f"{base}/table")
    query = start_silver_upsert(entity, _stream(spark, root, table, schema), store, f"{base}/checkpoint")
    query.awaitTermination()
    kept = current_silver(entity, store)
    return kept if kept is not None else _BATCH_RULES[entity](_empty(spark, schema))


def stream_upsert_silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines kept current from the order event stream."""
    return _silver_upsert(spark, root, "orders", "order_events", ORDER_EVENT)


def stream_upsert_silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Silver payments kept current from the payment event stream."""
    return _silver_upsert(spark, root, "payments", "payment_events", PAYMENT_EVENT)


def stream_upsert_silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver profiles kept current from the profile event stream."""
    return _silver_upsert(spark, root, "customers", "customer_events", CUSTOMER_EVENT)


def stream_upsert_silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Silver stock kept current from the stock snapshot stream."""
    return _silver_upsert(spark, root, "inventory", "inventory_events", INVENTORY_EVENT)


def streaming_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue maintained from the order event stream."""
    base = run_folder(spark, "streaming_daily_revenue")
    state = live.daily_revenue_state(spark, f"{base}/orders")
    query = live.start_daily_revenue(_stream(spark, root, "order_events", ORDER_EVENT), state, f"{base}/checkpoint")
    query.awaitTermination()
    daily = live.daily_revenue(state)
    if daily is None:
        lines = silver.clean_orders_corrected(_empty(spark, ORDER_EVENT))
        daily = gold.daily_revenue_corrected(lines).select(*live.DAILY_REVENUE_COLUMNS)
    return daily


def streaming_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly click counts per event type maintained from the click stream."""
    base = run_folder(spark, "streaming_click_counts")
    counts = live.click_count_table(spark, f"{base}/counts")
    query = live.start_click_counts(_stream(spark, root, "click_events", CLICK_EVENT), counts, f"{base}/checkpoint")
    query.awaitTermination()
    result = live.click_counts(counts)
    if result is None:
        result = _empty(spark, "window_start timestamp, event_type string, events bigint, visitors bigint")
    return result


def streaming_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders still unpaid a day after they were placed, from the order and payment streams."""
    base = run_folder(spark, "streaming_unpaid_orders")
    table = live.order_payment_table(spark, f"{base}/orders")
    orders, payments = _stream(spark, root, "order_events", ORDER_EVENT), _stream(spark, root, "payment_events", PAYMENT_EVENT)
    live.start_order_payments(orders, payments, table, f"{base}/checkpoint").awaitTermination()
    result = live.unpaid_orders(table)
    if result is None:
        result = _empty(spark, "order_id string, customer_id string, order_total double, placed_at timestamp, paid_at timestamp")
    return result


def streaming_contract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid topic messages routed to quarantine as they stream in."""
    base = run_folder(spark, "streaming_contract_quarantine")
    query = live.start_quarantine(
        _stream(spark, root, "topic_messages", TOPIC_MESSAGE),
        f"{base}/valid",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    if not path_exists(spark, f"{base}/quarantine"):
        return _empty(spark, "topic string, msg_partition int, msg_offset bigint, msg_value string, violations array<string>")
    return live.read_routed(spark, f"{base}/quarantine")
