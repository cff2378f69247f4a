"""Event contracts: decoding raw topic messages and checking them against each topic's rules.

Messages are parsed once into Spark's VARIANT type. Its type information tells a
missing field (SQL NULL) from an explicit JSON null and from a value of the wrong
JSON type, which a schema-based JSON read cannot do. Every rule is a Column
expression, so validation runs inside Spark's generated code over any volume.

A violation is written ``rule:field`` with rule one of json, required, null, type,
enum, min, max, format; item fields are prefixed ``items.`` and address fields with
their object's name. A field of the wrong type gets no further rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.documents import json_object
from orderflow.functions.times import ISO_DATE_PATTERN, ISO_INSTANT_PATTERN
from orderflow.sources.schemas import BY_TOPIC


@dataclass(frozen=True)
class Rule:
    """The contract of one JSON field."""

    kind: str  # string, number, integer, boolean, object, array
    nullable: bool = False
    enum: tuple[str, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    fmt: str | None = None
    properties: dict[str, "Rule"] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    items: "Rule | None" = None


@dataclass(frozen=True)
class Contract:
    required: tuple[str, ...]
    fields: dict[str, Rule]


S = Rule("string")
S_NULL = Rule("string", nullable=True)
NUM = Rule("number")
NON_NEG = Rule("number", minimum=0)

ADDRESS_RULE = Rule("object", properties={f: S for f in ("street", "city", "state", "zip_code", "country")})

# Contract of ecom.orders: required fields, enums of status, shipping_method and channel.
ORDER_CONTRACT = Contract(
    required=("order_id", "customer_id", "status", "items", "order_total", "event_time"),
    fields={
        "order_id": S,
        "customer_id": S,
        "status": Rule("string", enum=("pending", "confirmed", "processing", "shipped", "delivered", "cancelled", "returned")),
        "items": Rule(
            "array",
            items=Rule(
                "object",
                required=("product_id", "quantity", "line_total"),
                properties={
                    "product_id": S,
                    "product_name": S,
                    "category": S,
                    "unit_price": NUM,
                    "quantity": Rule("integer", minimum=1),
                    "discount": Rule("number", minimum=0, maximum=1),
                    "line_total": NON_NEG,
                },
            ),
        ),
        "item_count": Rule("integer", minimum=1),
        "subtotal": NON_NEG,
        "tax": NON_NEG,
        "shipping_cost": NON_NEG,
        "order_total": NON_NEG,
        "currency": S,
        "shipping_address": ADDRESS_RULE,
        "shipping_method": Rule("string", enum=("standard", "express", "overnight", "pickup")),
        "promo_code": S_NULL,
        "channel": Rule("string", enum=("web", "mobile_app", "marketplace", "in_store")),
        "event_time": Rule("string", fmt="date-time"),
    },
)

# Contract of ecom.payments: enums of method, status, gateway, gateway response and failure reason.
PAYMENT_CONTRACT = Contract(
    required=("payment_id", "order_id", "customer_id", "payment_method", "payment_status", "amount", "event_time"),
    fields={
        "payment_id": S,
        "order_id": S,
        "customer_id": S,
        "payment_method": Rule(
            "string", enum=("credit_card", "debit_card", "paypal", "apple_pay", "google_pay", "bank_transfer")
        ),
        "payment_status": Rule(
            "string", enum=("pending", "authorized", "captured", "failed", "refunded", "disputed")
        ),
        "amount": NON_NEG,
        "currency": S,
        "transaction_id": S,
        "gateway": Rule("string", enum=("stripe", "paypal", "braintree", "adyen", "square")),
        "gateway_response": Rule("string", enum=("approved", "declined", "error")),
        "card_last_four": S_NULL,
        "billing_address": ADDRESS_RULE,
        "failure_reason": Rule(
            "string", nullable=True, enum=("insufficient_funds", "card_expired", "fraud_suspected")
        ),
        "processing_time_ms": Rule("integer", minimum=0),
        "event_time": Rule("string", fmt="date-time"),
    },
)

# Contract of ecom.customers: enums of gender and segment; email and date formats.
CUSTOMER_CONTRACT = Contract(
    required=("customer_id", "email", "first_name", "last_name", "event_time"),
    fields={
        "customer_id": S,
        "email": Rule("string", fmt="email"),
        "first_name": S,
        "last_name": S,
        "phone": S_NULL,
        "date_of_birth": Rule("string", nullable=True, fmt="date"),
        "gender": Rule("string", nullable=True, enum=("M", "F", "Other", "Prefer not to say")),
        "address": ADDRESS_RULE,
        "segment": Rule("string", enum=("bronze", "silver", "gold", "platinum")),
        "signup_date": Rule("string", fmt="date"),
        "is_active": Rule("boolean"),
        "event_time": Rule("string", fmt="date-time"),
    },
)

# Contract of ecom.inventory: warehouse locations; non-negative quantities and cost.
INVENTORY_CONTRACT = Contract(
    required=("inventory_id", "product_id", "warehouse_id", "quantity_on_hand", "event_time"),
    fields={
        "inventory_id": Rule("string", fmt="uuid"),
        "product_id": S,
        "product_name": S,
        "category": S,
        "sku": S,
        "warehouse_id": S,
        "warehouse_location": Rule("string", enum=("US-EAST", "US-WEST", "US-CENTRAL", "EU-WEST", "APAC")),
        "quantity_on_hand": Rule("integer", minimum=0),
        "quantity_reserved": Rule("integer", minimum=0),
        "reorder_point": Rule("integer", minimum=0),
        "reorder_quantity": Rule("integer", minimum=0),
        "unit_cost": NON_NEG,
        "last_restock_date": Rule("string", fmt="date"),
        "supplier_id": S,
        "is_active": Rule("boolean"),
        "event_time": Rule("string", fmt="date-time"),
    },
)

# Contract of ecom.clickstream: event types, page types, devices, browsers and systems.
CLICK_CONTRACT = Contract(
    required=("event_id", "session_id", "event_type", "page_type", "event_time"),
    fields={
        "event_id": Rule("string", fmt="uuid"),
        "session_id": Rule("string", fmt="uuid"),
        "customer_id": S_NULL,
        "anonymous_id": Rule("string", nullable=True, fmt="uuid"),
        "event_type": Rule(
            "string",
            enum=(
                "page_view",
                "product_view",
                "add_to_cart",
                "remove_from_cart",
                "wishlist_add",
                "search",
                "checkout_start",
                "checkout_complete",
                "button_click",
                "scroll",
            ),
        ),
        "page_type": Rule(
            "string", enum=("home", "product", "category", "cart", "checkout", "search", "account", "wishlist")
        ),
        "page_url": Rule("string", fmt="uri"),
        "referrer_url": Rule("string", nullable=True, fmt="uri"),
        "product_id": S_NULL,
        "search_query": Rule("array", nullable=True, items=S),
        "device_type": Rule("string", enum=("desktop", "mobile", "tablet")),
        "browser": Rule("string", enum=("Chrome", "Firefox", "Safari", "Edge")),
        "os": Rule("string", enum=("Windows", "macOS", "iOS", "Android", "Linux")),
        "ip_address": S,
        "country": S,
        "city": S,
        "time_on_page_sec": Rule("integer", minimum=0),
        "scroll_depth_pct": Rule("integer", minimum=0, maximum=100),
        "utm_source": S_NULL,
        "utm_medium": S_NULL,
        "utm_campaign": S_NULL,
        "event_time": Rule("string", fmt="date-time"),
    },
)

CONTRACTS = {
    "ecom.orders": ORDER_CONTRACT,
    "ecom.payments": PAYMENT_CONTRACT,
    "ecom.customers": CUSTOMER_CONTRACT,
    "ecom.inventory": INVENTORY_CONTRACT,
    "ecom.clickstream": CLICK_CONTRACT,
}

# Text formats: email (one '@', no blanks), UUID (8-4-4-4-12 hex), URI (scheme, then no blanks).
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+$"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:\S+$"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _type_ok(kind: str, type_name: Column) -> Column:
    if kind == "string":
        return type_name == "STRING"
    if kind == "boolean":
        return type_name == "BOOLEAN"
    if kind == "object":
        return type_name.startswith("OBJECT")
    if kind == "array":
        return type_name.startswith("ARRAY")
    if kind == "integer":
        return type_name.isin(*_INTEGER_TYPES) | type_name.rlike(r"^DECIMAL\(\d+,0\)$")
    if kind == "number":
        cond = F.lit(False)
        for p in _NUMBER_PREFIXES:
            cond = cond | type_name.startswith(p)
        return cond
    raise ValueError(f"unknown JSON type {kind}")


def _format_ok(fmt: str, text: Column) -> Column:
    if fmt == "date-time":
        return text.rlike(ISO_INSTANT_PATTERN) & text.try_cast("timestamp").isNotNull()
    if fmt == "date":
        return text.rlike(ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()
    if fmt == "email":
        return text.rlike(EMAIL_PATTERN)
    if fmt == "uuid":
        return text.rlike(UUID_PATTERN)
    if fmt == "uri":
        return text.rlike(URI_PATTERN)
    raise ValueError(f"unknown format {fmt}")


def _code(rule: str, name: str, cond: Column) -> Column:
    return F.when(cond, F.lit(f"{rule}:{name}"))


def _slot(path: str) -> str:
    """Column name holding the extracted value of a JSON path (``$.a.b`` -> ``_f_a__b``)."""
    return "_f_" + path[2:].replace(".", "__")


def _field_codes(value: Column, type_name: Column, name: str, rule: Rule, required: bool) -> list[Column]:
    """Violation codes (NULL when fine) for one field, given its VARIANT value (SQL NULL when
    missing) and that value's type name (VOID for a JSON null)."""
    missing = value.isNull()
    is_null = type_name == "VOID"
    present = ~missing & ~is_null
    typed = present & _type_ok(rule.kind, type_name)
    codes = []
    if required:
        codes.append(_code("required", name, missing))
    if not rule.nullable:
        codes.append(_code("null", name, is_null))
    codes.append(_code("type", name, present & ~_type_ok(rule.kind, type_name)))
    if rule.enum:
        text = F.variant_get(value, "$", "string")
        codes.append(_code("enum", name, typed & ~text.isin(*rule.enum)))
    if rule.minimum is not None or rule.maximum is not None:
        number = F.try_variant_get(value, "$", "double")
        if rule.minimum is not None:
            codes.append(_code("min", name, typed & (number < F.lit(rule.minimum))))
        if rule.maximum is not None:
            codes.append(_code("max", name, typed & (number > F.lit(rule.maximum))))
    if rule.fmt:
        text = F.variant_get(value, "$", "string")
        codes.append(_code("format", name, typed & ~F.coalesce(_format_ok(rule.fmt, text), F.lit(False))))
    return codes


def _element_codes(e: Column, name: str, rule: Rule) -> list[Column]:
    return _field_codes(e, F.schema_of_variant(e), name, rule, False)


def _array(codes: list[Column]) -> Column:
    return F.array(*codes) if codes else F.array().cast("array<string>")


def _object_codes(obj: Column, prefix: str, rule: Rule) -> list[Column]:
    """Codes for the properties of an order item, evaluated inside the items lambda."""
    codes: list[Column] = []
    for prop, sub in rule.properties.items():
        v = F.variant_get(obj, f"$.{prop}", "variant")
        codes.extend(_field_codes(v, F.schema_of_variant(v), f"{prefix}{prop}", sub, prop in rule.required))
    return codes


def _item_checker(name: str, item_rule: Rule):
    """A one-argument function giving the codes of one array element."""

    def per_item(e: Column) -> Column:
        own = _element_codes(e, name, item_rule)
        if item_rule.kind == "object":
            inner = F.when(
                ~F.is_variant_null(e) & _type_ok("object", F.schema_of_variant(e)),
                _array(_object_codes(e, f"{name}.", item_rule)),
            )
            return F.concat(_array(own), F.coalesce(inner, _array([])))
        return _array(own)

    return per_item


def _paths() -> dict[str, set[str]]:
    """Every JSON path the contracts look at (fields and address properties), with the
    topics whose contract uses it."""
    paths: dict[str, set[str]] = {}
    for topic, contract in CONTRACTS.items():
        for name, rule in contract.fields.items():
            paths.setdefault(f"$.{name}", set()).add(topic)
            if rule.kind == "object" and rule.properties:
                for prop in rule.properties:
                    paths.setdefault(f"$.{name}.{prop}", set()).add(topic)
    return paths


def _extracted(topic: Column, v: Column) -> list[Column]:
    """One VARIANT column and one type-name column per path, extracted once per message and
    only for topics whose contract uses the path."""
    cols = []
    for path, topics in sorted(_paths().items()):
        value = F.when(topic.isin(*sorted(topics)), F.variant_get(v, path, "variant"))
        cols.append(value.alias(_slot(path) + "_v"))
    return cols


def _contract_codes(contract: Contract) -> Column:
    codes: list[Column] = []
    nested: list[Column] = []
    for name, rule in contract.fields.items():
        value = F.col(_slot(f"$.{name}") + "_v")
        type_name = F.col(_slot(f"$.{name}") + "_t")
        codes.extend(_field_codes(value, type_name, name, rule, name in contract.required))
        present = value.isNotNull() & (type_name != "VOID")
        type_ok = present & _type_ok(rule.kind, type_name)
        if rule.kind == "object" and rule.properties:
            sub = []
            for prop, r in rule.properties.items():
                slot = _slot(f"$.{name}.{prop}")
                sub.extend(_field_codes(F.col(slot + "_v"), F.col(slot + "_t"), f"{name}.{prop}", r, prop in rule.required))
            nested.append(F.when(type_ok, _array(sub)))
        if rule.kind == "array" and rule.items is not None:
            elements = F.try_variant_get(value, "$", "array<variant>")
            nested.append(F.when(type_ok, F.flatten(F.transform(elements, _item_checker(name, rule.items)))))
    all_codes = F.concat(_array(codes), *[F.coalesce(n, _array([])) for n in nested])
    return F.array_sort(F.array_distinct(F.array_compact(all_codes)))


def parsed_value(messages: DataFrame, value: str = "msg_value") -> Column:
    """The message value as VARIANT when it is a complete JSON object, else NULL."""
    return json_object(value)


def violations(topic: Column, v: Column) -> Column:
    """Sorted distinct violation codes of one message against its topic's contract.

    Expects the per-path columns of ``_extracted`` next to ``v`` (see ``with_violations``).
    """
    by_topic = None
    for name, contract in CONTRACTS.items():
        codes = _contract_codes(contract)
        by_topic = F.when(topic == name, codes) if by_topic is None else by_topic.when(topic == name, codes)
    checked = by_topic.otherwise(_array([]))
    return F.when(v.isNull(), F.array(F.lit("json:value"))).otherwise(checked)


def with_violations(messages: DataFrame) -> DataFrame:
    """Messages with all their columns and, in ``violations``, what breaks their topic's contract."""
    with_v = messages.withColumn("_v", parsed_value(messages))
    # extract each path once per message, then its type name, then evaluate the rules
    values = with_v.select("*", *_extracted(F.col("topic"), F.col("_v")))
    slots = [c for c in values.columns if c.startswith("_f_")]
    typed = values.select("*", *[F.schema_of_variant(F.col(c)).alias(c[:-2] + "_t") for c in slots])
    return typed.select(*messages.columns, violations(F.col("topic"), F.col("_v")).alias("violations"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Each message with its contract violations and is_valid; the value is kept unchanged."""
    return with_violations(messages).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_key",
        "msg_value",
        "violations",
        (F.size("violations") == 0).alias("is_valid"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Routing fields of each message: parsed flag, entity id, event time text and instant."""
    v = F.col("_v")
    entity = None
    for topic, ent in BY_TOPIC.items():
        field_value = F.variant_get(v, f"$.{ent.id_field}", "variant")
        as_text = F.when(F.schema_of_variant(field_value) == "STRING", F.variant_get(field_value, "$", "string"))
        cond = F.col("topic") == topic
        entity = F.when(cond, as_text) if entity is None else entity.when(cond, as_text)
    time_value = F.variant_get(v, "$.event_time", "variant")
    time_text = F.when(F.schema_of_variant(time_value) == "STRING", F.variant_get(time_value, "$", "string"))
    with_v = messages.withColumn("_v", parsed_value(messages))
    out = with_v.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_key",
        v.isNotNull().alias("parsed"),
        entity.alias("entity_id"),
        time_text.alias("event_time"),
    )
    return out.withColumn("event_ts", F.when(F.col("event_time").rlike(ISO_INSTANT_PATTERN), F.col("event_time").try_cast("timestamp")))
