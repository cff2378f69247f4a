"""Removing the personal data of customers who left, while sales and payment figures stay the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import iso_instant
from orderflow.operators import union_all
from orderflow.sources.schemas import ADDRESS, BY_TABLE

# Columns that say who or where a person is, besides the address structs.
PERSONAL = {"order_events": (), "payment_events": ("card_last_four",), "click_events": ("ip_address", "city")}


def forgotten_customers(profiles: DataFrame) -> DataFrame:
    """Customers whose newest profile event is inactive, each with a pseudonym.

    Of several newest events one inactive one is enough. Pseudonyms are random, so nothing can compute them from
    an id: store the result before using it, and delete it to make the erasure final.
    """
    state = F.struct(iso_instant("event_time").alias("at"), (~F.coalesce("is_active", F.lit(True))).alias("gone"))
    newest = profiles.groupBy("customer_id").agg(F.max(state).alias("newest")).where("newest.gone and customer_id is not null")
    return newest.select("customer_id", F.expr("concat('erased-', uuid())").alias("pseudonym"))


def erase_customers(raw: dict[str, DataFrame], forgotten: DataFrame) -> dict[str, DataFrame]:
    """The order, payment, profile and click tables without the forgotten customers' personal data.

    Their profile events are dropped. Order and payment events are theirs by customer or by an order of theirs, clicks
    by customer. In these rows forgotten ids become pseudonyms and personal columns NULL; ``erased`` marks them.
    All other rows and columns stay as they are, repeats included.
    """
    theirs = raw["order_events"].join(forgotten, "customer_id", "left_semi").select("order_id", F.lit(True).alias("_their_order")).distinct()
    tables = {"customer_events": raw["customer_events"].join(forgotten, "customer_id", "left_anti").withColumn("erased", F.lit(False))}
    for name, personal in PERSONAL.items():
        rows = raw[name].join(forgotten, "customer_id", "left")
        is_theirs = F.col("pseudonym").isNotNull()
        if "order_id" in rows.columns:
            rows = rows.join(theirs, "order_id", "left")
            is_theirs = is_theirs | F.col("_their_order").isNotNull()
        hidden = [*personal, *[f.name for f in BY_TABLE[name].schema if f.dataType == ADDRESS]]
        kept = {c: F.when(~F.col("erased"), F.col(c)) for c in hidden}
        kept["customer_id"] = F.coalesce("pseudonym", "customer_id")
        tables[name] = rows.withColumn("erased", is_theirs).select(*[kept.get(c, F.col(c)).alias(c) for c in raw[name].columns], "erased")
    return tables


def remaining_customers(tables: dict[str, DataFrame], forgotten: DataFrame) -> DataFrame:
    """Rows per table that still carry a forgotten customer's id; no rows when the erasure is complete."""
    found = [rows.select("customer_id", F.lit(name).alias("table_name")).join(forgotten, "customer_id", "left_semi") for name, rows in tables.items()]
    return union_all(found).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def personal_data(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the rewritten tables with the personal data that it still has."""
    frames = []
    for name, rows in tables.items():
        entity = BY_TABLE[name]
        addresses = [F.col(f"{f.name}.street") for f in entity.schema if f.dataType == ADDRESS]
        shown = {"street": addresses[0]} if addresses else {}
        shown |= {c: F.col(c) for c in ("card_last_four", "ip_address") if c in rows.columns}
        frames.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.col(entity.id_field).alias("record_id"),
                "event_time",
                "customer_id",
                "erased",
                *[shown.get(c, F.lit(None).cast("string")).alias(c) for c in ("street", "card_last_four", "ip_address")],
            )
        )
    return union_all(frames)
