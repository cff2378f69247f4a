"""Silver layer: typed, flat, newest-version tables from raw events.

Rules are applied in a fixed order because the order decides the result: required
fields first, then casts, normalisation and range filters, and the newest-row choice
last. An invalid newest version therefore lets an older valid one win.

``clean_orders`` and ``clean_customers`` reproduce the established behaviour
(``compat``): order lines are deduplicated per (order, product), and profiles by the
date of the event. The ``*_corrected`` variants pick each order's newest version as
a whole and keep the full event instant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import (
    available_quantity,
    code_text,
    count_int,
    fraction,
    full_name,
    iso_date,
    iso_instant,
    low_stock_flag,
    money,
    space_trim,
    visitor_id,
    written_date,
)
from orderflow.operators import (
    cast_columns,
    explode_items,
    normalize_text,
    fill_defaults,
    flatten_struct,
    latest_per_key,
    require_present,
    require_range,
    stamp_layer,
)
from orderflow.plans.contracts import CLICK_CONTRACT

SILVER_STAMP = "_silver_timestamp"

ORDER_HEADER = (
    "order_id",
    "customer_id",
    "status",
    "item_count",
    "subtotal",
    "tax",
    "shipping_cost",
    "order_total",
    "currency",
    "shipping_street",
    "shipping_city",
    "shipping_state",
    "shipping_zip_code",
    "shipping_country",
    "shipping_method",
    "promo_code",
    "channel",
    "event_time",
)
ORDER_LINE = ("product_id", "product_name", "category", "unit_price", "quantity", "discount", "line_total")
ORDER_COLUMNS = ORDER_HEADER + ORDER_LINE

PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "customer_id",
    "payment_method",
    "payment_status",
    "amount",
    "currency",
    "transaction_id",
    "gateway",
    "gateway_response",
    "card_last_four",
    "billing_street",
    "billing_city",
    "billing_state",
    "billing_zip_code",
    "billing_country",
    "failure_reason",
    "processing_time_ms",
    "event_time",
)

CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "full_name",
    "phone",
    "date_of_birth",
    "gender",
    "address_street",
    "address_city",
    "address_state",
    "address_zip_code",
    "address_country",
    "segment",
    "signup_date",
    "is_active",
    "event_time",
)

INVENTORY_COLUMNS = (
    "inventory_id",
    "product_id",
    "product_name",
    "category",
    "sku",
    "warehouse_id",
    "warehouse_location",
    "quantity_on_hand",
    "quantity_reserved",
    "quantity_available",
    "reorder_point",
    "reorder_quantity",
    "unit_cost",
    "is_low_stock",
    "last_restock_date",
    "supplier_id",
    "is_active",
    "event_time",
)

# The ten click event types, as the clickstream contract lists them.
CLICK_EVENT_TYPES = CLICK_CONTRACT.fields["event_type"].enum

CLICK_COLUMNS = (
    "event_id",
    "session_id",
    "visitor_id",
    "customer_id",
    "anonymous_id",
    "event_type",
    "is_known_type",
    "page_type",
    "product_id",
    "search_terms",
    "device_type",
    "utm_source",
    "time_on_page_sec",
    "scroll_depth_pct",
    "event_ts",
)


# The columns that sales, payment and customer figures are made of. Rows that tie on every rule are
# settled by these first, so figures come out the same without reading the other columns.
FIGURES = {
    "orders": ("customer_id", "status", "subtotal", "tax", "shipping_cost", "order_total", "channel"),
    "payments": ("order_id", "payment_method", "payment_status", "amount", "gateway", "processing_time_ms"),
    "customers": ("full_name", "email", "segment", "signup_date", "is_active"),
}


def _settled(df: DataFrame, figures: Sequence[str], whole: bool) -> list[Column]:
    """Hashes that settle ties: by the figures, then, for ``whole`` rows, by the other columns."""
    others = [c for c in df.columns if c not in figures]
    return [F.xxhash64(*figures), *([F.xxhash64(*others)] if whole else [])]


def _order_headers(raw: DataFrame) -> DataFrame:
    """Header rules shared by both order cleanings: required fields, casts, text, address."""
    kept = require_present(raw, ["order_id", "customer_id", "order_total"])
    typed = kept.withColumns(
        {
            "order_total": money("order_total"),
            "subtotal": money("subtotal"),
            "tax": money("tax"),
            "shipping_cost": money("shipping_cost"),
            "item_count": count_int("item_count"),
            "event_time": iso_instant("event_time"),
            "status": code_text("status"),
            "channel": code_text("channel"),
        }
    )
    return flatten_struct(typed, "shipping_address", "shipping_")


def _typed_items(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "unit_price": money("unit_price"),
            "quantity": count_int("quantity"),
            "discount": fraction("discount"),
            "line_total": money("line_total"),
        }
    )


def clean_orders(raw: DataFrame, now: dt.datetime | None = None, whole: bool = True, partitioned: bool = False) -> DataFrame:
    """Order events -> one line per (order_id, product_id), newest line wins (compat).

    Two lines of one product in one order collapse into one (lowest item position
    wins on equal times), and a line dropped by a newer version survives. Without ``whole``
    only the columns in ``FIGURES`` and of the items are settled, for callers that use no others.
    ``partitioned`` says that the events are partitioned by order_id already.
    """
    headers = _order_headers(raw)
    lines = _typed_items(explode_items(headers, position="_pos"))
    valid = require_range(lines, positive=["order_total", "line_total"])
    # Partition the lines by order: the newest-line choice per (order, product) needs no
    # further shuffle, and neither do the per-order joins and roll-ups downstream.
    # Orders have few versions and no order is hot, so nothing is lost map-side.
    by_order = valid if partitioned else valid.repartition("order_id")
    newest = latest_per_key(
        by_order,
        ["order_id", "product_id"],
        [F.desc_nulls_last("event_time"), F.asc("_pos"), *[h.desc() for h in _settled(by_order, FIGURES["orders"] + ORDER_LINE, whole)]],
        settle_ties=False,
    )
    return stamp_layer(newest.select(*ORDER_COLUMNS), SILVER_STAMP, now)


def version_of(*parts: Column) -> Column:
    """A version struct: the larger struct is the newer row.

    Each part is a Column ordered so that larger wins; NULL parts lose because each
    is preceded by its own not-NULL flag.
    """
    fields = []
    for i, p in enumerate(parts):
        fields.append(p.isNotNull().alias(f"f{i}"))
        fields.append(p.alias(f"v{i}"))
    return F.struct(*fields)


def _with_version(df: DataFrame, *parts: Column, figures: Sequence[str] = (), whole: bool = True) -> DataFrame:
    """Add ``_version``, which ends with hashes, so that batch and stream settle ties alike."""
    hashes = _settled(df, figures, whole) if figures else [F.xxhash64(*df.columns)]
    return df.withColumn("_version", version_of(*parts, *hashes))


def order_versions(raw: DataFrame, whole: bool = True) -> DataFrame:
    """Valid order headers (with their items) tagged with a ``_version`` struct.

    Newer means a later event time, then more items; NULL times lose.
    """
    headers = require_range(_order_headers(raw), positive=["order_total"])
    return _with_version(headers, F.col("event_time"), F.size("items"), figures=(*FIGURES["orders"], "items"), whole=whole)


def order_version_lines(versions: DataFrame) -> DataFrame:
    """Explode order versions into typed lines with line_no; drop lines with line_total <= 0."""
    exploded = versions.select("*", F.posexplode("items").alias("_pos", "_item")).drop("items")
    lines = exploded.select(
        *[c for c in exploded.columns if c not in ("_item",)],
        *[F.col("_item").getField(f).alias(f) for f in ORDER_LINE],
    )
    valid = _typed_items(lines).filter(F.col("line_total") > 0)
    return valid.withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def clean_orders_corrected(raw: DataFrame, now: dt.datetime | None = None, whole: bool = True) -> DataFrame:
    """Order events -> the lines of each order's newest valid version, keyed (order_id, line_no).

    Ties on time go to the version with the most items. Repeated products stay
    separate lines, and lines that exist only in older versions are gone.
    """
    newest = latest_per_key(order_versions(raw, whole), ["order_id"], [F.desc("_version")], settle_ties=False)
    lines = order_version_lines(newest)
    stamped = stamp_layer(lines.select(*ORDER_COLUMNS, "line_no"), SILVER_STAMP, now)
    return stamped.select(*ORDER_COLUMNS, SILVER_STAMP, "line_no")


def payment_versions(raw: DataFrame, whole: bool = True) -> DataFrame:
    """Valid, typed, flat payment rows tagged with a ``_version`` struct (later time wins)."""
    kept = require_present(raw, ["payment_id", "order_id", "amount"])
    typed = cast_columns(kept, {"amount": "decimal(10,2)", "processing_time_ms": "int"}).withColumn(
        "event_time", iso_instant("event_time")
    )
    normal = normalize_text(typed, lower=["payment_status", "payment_method", "gateway"])
    valid = require_range(normal, positive=["amount"])
    flat = flatten_struct(valid, "billing_address", "billing_").select(*PAYMENT_COLUMNS)
    return _with_version(flat, F.col("event_time"), figures=FIGURES["payments"], whole=whole)


def clean_payments(raw: DataFrame, now: dt.datetime | None = None, whole: bool = True) -> DataFrame:
    """Payment events -> one row per payment_id, the newest valid version."""
    newest = latest_per_key(payment_versions(raw, whole), ["payment_id"], [F.desc("_version")], settle_ties=False)
    return stamp_layer(newest.select(*PAYMENT_COLUMNS), SILVER_STAMP, now)


def _customer_rows(raw: DataFrame) -> DataFrame:
    kept = require_present(raw, ["customer_id", "email"])
    typed = kept.withColumns(
        {
            "_instant": iso_instant("event_time"),
            "_date": written_date("event_time"),
            "signup_date": iso_date("signup_date"),
            "email": code_text("email"),
            "segment": code_text("segment"),
            "first_name": space_trim("first_name"),
            "last_name": space_trim("last_name"),
        }
    )
    filled = fill_defaults(typed, {"segment": "bronze"})
    named = filled.withColumn("full_name", full_name("first_name", "last_name"))
    return flatten_struct(named, "address", "address_")


def clean_customers(raw: DataFrame, now: dt.datetime | None = None, whole: bool = True) -> DataFrame:
    """Profile events -> one row per customer, newest by event date (compat).

    The event time is kept as the date written in the text; same-day versions are
    ordered by their full instant.
    """
    rows = _customer_rows(raw)
    newest = latest_per_key(
        rows,
        ["customer_id"],
        [F.desc_nulls_last("_date"), F.desc_nulls_last("_instant"), *[h.desc() for h in _settled(rows, FIGURES["customers"], whole)]],
        settle_ties=False,
    )
    out = newest.withColumn("event_time", F.col("_date"))
    return stamp_layer(out.select(*CUSTOMER_COLUMNS), SILVER_STAMP, now)


def customer_versions(raw: DataFrame) -> DataFrame:
    """Valid profile rows (event_time as the UTC instant) tagged with a ``_version`` struct."""
    rows = _customer_rows(raw).withColumn("event_time", F.col("_instant")).select(*CUSTOMER_COLUMNS)
    return _with_version(rows, F.col("event_time"), figures=FIGURES["customers"])


def clean_customers_corrected(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Profile events -> one row per customer, newest by the event instant (UTC timestamp)."""
    newest = latest_per_key(customer_versions(raw), ["customer_id"], [F.desc("_version")], settle_ties=False)
    return stamp_layer(newest.select(*CUSTOMER_COLUMNS), SILVER_STAMP, now)


def inventory_versions(raw: DataFrame) -> DataFrame:
    """Valid stock snapshots with availability fields, tagged with a ``_version`` struct.

    Newer means a later snapshot time, then a higher inventory_id.
    """
    kept = require_present(raw, ["product_id", "warehouse_id", "quantity_on_hand"])
    typed = kept.withColumns(
        {
            "quantity_on_hand": count_int("quantity_on_hand"),
            "quantity_reserved": count_int("quantity_reserved"),
            "reorder_point": count_int("reorder_point"),
            "reorder_quantity": count_int("reorder_quantity"),
            "unit_cost": money("unit_cost"),
            "event_time": iso_instant("event_time"),
            "warehouse_location": space_trim("warehouse_location"),
        }
    )
    valid = require_range(typed, non_negative=["quantity_on_hand"])
    derived = valid.withColumns(
        {
            "quantity_available": available_quantity("quantity_on_hand", "quantity_reserved"),
            "is_low_stock": low_stock_flag("quantity_on_hand", "reorder_point"),
        }
    ).select(*INVENTORY_COLUMNS)
    return _with_version(derived, F.col("event_time"), F.col("inventory_id"))


def clean_inventory(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stock snapshots -> current row per (product_id, warehouse_id) with availability flags.

    Equal snapshot times go to the highest inventory_id.
    """
    newest = latest_per_key(
        inventory_versions(raw), ["product_id", "warehouse_id"], [F.desc("_version")], settle_ties=False
    )
    return stamp_layer(newest.select(*INVENTORY_COLUMNS), SILVER_STAMP, now)


def clean_search_terms(terms: str = "search_query") -> Column:
    """Search terms lower-cased and trimmed of spaces, NULL and empty terms removed."""
    cleaned = F.transform(F.col(terms), lambda t: F.lower(F.trim(t)))
    return F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit("")))


def typed_clicks(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Click events with the cleaned type, UTC instant and visitor; one row per event_id.

    Rows sharing an event_id are copies, so a distinct over the needed ``columns``
    (all when not given) keeps one row per event with a hash aggregate, reading only
    those columns.
    """
    needed = raw.columns if columns is None else list(dict.fromkeys(("event_id",) + tuple(columns)))
    return click_fields(raw.select(*needed).distinct())


def click_fields(clicks: DataFrame) -> DataFrame:
    """Derived click fields, for whichever source columns are present: the cleaned
    event type, the UTC instant (event_ts) and the visitor (customer, else anonymous id)."""
    present = set(clicks.columns)
    derived = {}
    if "event_type" in present:
        derived["event_type"] = code_text("event_type")
    if "event_time" in present:
        derived["event_ts"] = iso_instant("event_time")
    if {"customer_id", "anonymous_id"} <= present:
        derived["visitor_id"] = visitor_id("customer_id", "anonymous_id")
    return clicks.withColumns(derived)


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Click events -> one typed row per event_id with impossible measures nulled."""
    clicks = typed_clicks(raw)
    on_page = count_int("time_on_page_sec")
    depth = count_int("scroll_depth_pct")
    out = clicks.withColumns(
        {
            "is_known_type": F.coalesce(F.col("event_type").isin(*CLICK_EVENT_TYPES), F.lit(False)),
            "search_terms": clean_search_terms(),
            "time_on_page_sec": F.when(on_page >= 0, on_page),
            "scroll_depth_pct": F.when(depth.between(0, 100), depth),
        }
    )
    return out.select(*CLICK_COLUMNS)
