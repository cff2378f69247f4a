"""Streaming upserts of the four silver tables, with the batch tables' rules.

The newest-version rules are the same ``_version`` structs the batch cleaning uses,
so the table kept by the stream equals the batch result over the same input. Orders are
kept whole, one row per version with its items; they become lines when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import latest_per_key
from orderflow.plans import silver
from orderflow.streaming.upserts import UpsertTable, newest_per_key, upsert_stream

KEYS = {
    "orders": ["order_id"],
    "payments": ["payment_id"],
    "customers": ["customer_id"],
    "inventory": ["product_id", "warehouse_id"],
}
VERSIONS = {
    "orders": lambda batch: silver.order_versions(batch).select(*silver.ORDER_HEADER, "items", "_version"),
    "payments": silver.payment_versions,
    "customers": silver.customer_versions,
    "inventory": silver.inventory_versions,
}
COLUMNS = {
    "orders": silver.ORDER_COLUMNS + ("line_no",),
    "payments": silver.PAYMENT_COLUMNS,
    "customers": silver.CUSTOMER_COLUMNS,
    "inventory": silver.INVENTORY_COLUMNS,
}


def silver_table(spark: SparkSession, entity: str, path: str, compact_every: int = 8) -> UpsertTable:
    """The upsert table of one silver entity, with its merge rule."""
    return UpsertTable(spark, path, newest_per_key(KEYS[entity]), compact_every)


def newest_versions(entity: str):
    """A function of a micro-batch and its id that gives the newest version of each key in it."""

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        if entity == "orders":
            # orders have few versions: sorting them after the shuffle alone keeps large input files out of one task's memory
            batch = batch.repartition("order_id")
        return latest_per_key(VERSIONS[entity](batch), KEYS[entity], [F.desc("_version")], settle_ties=False)

    return prepare


def start_silver_upsert(entity: str, events: DataFrame, table: UpsertTable, checkpoint: str, **trigger):
    """Start the upsert stream of one silver table from a stream of raw events."""
    return upsert_stream(events, table, checkpoint, newest_versions(entity), **trigger)


def current_silver(entity: str, table: UpsertTable) -> DataFrame | None:
    """The silver table as kept by the stream (internal columns removed)."""
    rows = table.read()
    return None if rows is None else silver_rows(entity, rows)


def silver_rows(entity: str, rows: DataFrame, *more: str) -> DataFrame:
    """Rows of an upsert table in the columns of the silver table, and ``more`` of their own."""
    if entity == "orders":
        rows = silver.order_version_lines(rows)
    return rows.select(*COLUMNS[entity], *more)
