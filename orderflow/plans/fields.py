"""Which fields topic messages really carry, without a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.documents import json_object
from orderflow.plans.contracts import CONTRACTS


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def _fields(value: Column, prefix: str = "") -> Column:
    """The fields of an object with their JSON types; none for another value."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("field"), _json_type(e["value"]).alias("json_type")))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), named)


def declared_fields() -> list[str]:
    """``topic:field`` for every field that an event contract names, order items included."""
    found = []
    for topic, contract in CONTRACTS.items():
        found += [f"{topic}:{name}" for name in contract.fields]
        items = contract.fields.get("items")
        found += [f"{topic}:items.{name}" for name in items.items.properties] if items else []
    return found


def topic_field_profile(messages: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: messages that have it, and when first and last.

    Fields are found by walking through the parsed messages, so undeclared ones and changed types
    show up. Fields of order items are listed as ``items.<name>``. Each message's fields are
    made distinct where the message is, and only counts are shuffled.
    """
    event = F.col("event")
    items = F.try_variant_get(event, "$.items", "array<variant>")
    inner = F.flatten(F.array_compact(F.transform(items, lambda item: _fields(item, "items."))))
    none = F.array().cast("array<struct<field:string,json_type:string>>")
    every = F.array_distinct(F.concat(F.coalesce(_fields(event), none), F.coalesce(inner, none)))
    parsed = messages.select("topic", "msg_timestamp", json_object("msg_value").alias("event")).where("event is not null")
    found = parsed.select("topic", "msg_timestamp", F.explode(every).alias("f")).groupBy("topic", "f.field", "f.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_timestamp").alias("first_seen"), F.max("msg_timestamp").alias("last_seen")
    )
    named = F.concat_ws(":", "topic", "field").isin(*declared_fields())
    return found.select("*", named.alias("declared"))
