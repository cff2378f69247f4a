"""Declared schemas of the five event entities, their topics and message keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name: str) -> StructField:
    return StructField(name, StringType())


ADDRESS = StructType([_s("street"), _s("city"), _s("state"), _s("zip_code"), _s("country")])

ORDER_ITEM = StructType(
    [
        _s("product_id"),
        _s("product_name"),
        _s("category"),
        StructField("unit_price", DoubleType()),
        StructField("quantity", LongType()),
        StructField("discount", DoubleType()),
        StructField("line_total", DoubleType()),
    ]
)

ORDER_EVENT = StructType(
    [
        _s("order_id"),
        _s("customer_id"),
        _s("status"),
        StructField("items", ArrayType(ORDER_ITEM)),
        StructField("item_count", LongType()),
        StructField("subtotal", DoubleType()),
        StructField("tax", DoubleType()),
        StructField("shipping_cost", DoubleType()),
        StructField("order_total", DoubleType()),
        _s("currency"),
        StructField("shipping_address", ADDRESS),
        _s("shipping_method"),
        _s("promo_code"),
        _s("channel"),
        _s("event_time"),
    ]
)

PAYMENT_EVENT = StructType(
    [
        _s("payment_id"),
        _s("order_id"),
        _s("customer_id"),
        _s("payment_method"),
        _s("payment_status"),
        StructField("amount", DoubleType()),
        _s("currency"),
        _s("transaction_id"),
        _s("gateway"),
        _s("gateway_response"),
        _s("card_last_four"),
        StructField("billing_address", ADDRESS),
        _s("failure_reason"),
        StructField("processing_time_ms", LongType()),
        _s("event_time"),
    ]
)

CUSTOMER_EVENT = StructType(
    [
        _s("customer_id"),
        _s("email"),
        _s("first_name"),
        _s("last_name"),
        _s("phone"),
        _s("date_of_birth"),
        _s("gender"),
        StructField("address", ADDRESS),
        _s("segment"),
        _s("signup_date"),
        StructField("is_active", BooleanType()),
        _s("event_time"),
    ]
)

INVENTORY_EVENT = StructType(
    [
        _s("inventory_id"),
        _s("product_id"),
        _s("product_name"),
        _s("category"),
        _s("sku"),
        _s("warehouse_id"),
        _s("warehouse_location"),
        StructField("quantity_on_hand", LongType()),
        StructField("quantity_reserved", LongType()),
        StructField("reorder_point", LongType()),
        StructField("reorder_quantity", LongType()),
        StructField("unit_cost", DoubleType()),
        _s("last_restock_date"),
        _s("supplier_id"),
        StructField("is_active", BooleanType()),
        _s("event_time"),
    ]
)

CLICK_EVENT = StructType(
    [
        _s("event_id"),
        _s("session_id"),
        _s("customer_id"),
        _s("anonymous_id"),
        _s("event_type"),
        _s("page_type"),
        _s("page_url"),
        _s("referrer_url"),
        _s("product_id"),
        StructField("search_query", ArrayType(StringType())),
        _s("device_type"),
        _s("browser"),
        _s("os"),
        _s("ip_address"),
        _s("country"),
        _s("city"),
        StructField("time_on_page_sec", LongType()),
        StructField("scroll_depth_pct", LongType()),
        _s("utm_source"),
        _s("utm_medium"),
        _s("utm_campaign"),
        _s("event_time"),
    ]
)

TOPIC_MESSAGE = StructType(
    [
        _s("topic"),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        _s("msg_key"),
        _s("msg_value"),
        StructField("msg_timestamp", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Entity:
    """One event entity: its raw table, topic, message key, identifying field and schema."""

    name: str
    table: str
    topic: str
    key: str
    id_field: str
    schema: StructType

    @property
    def bronze_table(self) -> str:
        return self.topic.split(".", 1)[1]


# entity name, raw table, topic, message key field, identifying field
ORDERS = Entity("orders", "order_events", "ecom.orders", "order_id", "order_id", ORDER_EVENT)
PAYMENTS = Entity("payments", "payment_events", "ecom.payments", "payment_id", "payment_id", PAYMENT_EVENT)
CUSTOMERS = Entity("customers", "customer_events", "ecom.customers", "customer_id", "customer_id", CUSTOMER_EVENT)
INVENTORY = Entity("inventory", "inventory_events", "ecom.inventory", "product_id", "inventory_id", INVENTORY_EVENT)
CLICKSTREAM = Entity("clickstream", "click_events", "ecom.clickstream", "event_id", "event_id", CLICK_EVENT)

ENTITIES = (ORDERS, PAYMENTS, CUSTOMERS, INVENTORY, CLICKSTREAM)
BY_TOPIC = {e.topic: e for e in ENTITIES}
BY_TABLE = {e.table: e for e in ENTITIES}
