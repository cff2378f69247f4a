"""Data checks and audits over raw, silver and reporting tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import iso_instant
from orderflow.functions.documents import json_object
from orderflow.operators import null_count_report, repeated_value_report, top_k, union_all

# The reporting-model checks: (model, column) pairs that must hold no NULL ...
NOT_NULL_CHECKS = (
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_orders", "total_amount"),
    ("stg_payments", "payment_id"),
    ("stg_payments", "order_id"),
    ("stg_payments", "payment_status"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_inventory", "product_id"),
    ("fct_orders", "order_id"),
    ("fct_orders", "total_amount"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_id"),
    ("revenue_daily", "order_date"),
)
# ... and (model, column) pairs whose non-NULL values must not repeat.
UNIQUE_CHECKS = (
    ("stg_payments", "payment_id"),
    ("stg_customers", "customer_id"),
    ("dim_customers", "customer_id"),
)


def checked_columns(model: str) -> list[str]:
    """The columns that the checks of a model read."""
    return list(dict.fromkeys(column for name, column in NOT_NULL_CHECKS + UNIQUE_CHECKS if name == model))


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: (model, column_name, check, failures, passed).

    not_null failures are NULL rows; unique failures are distinct values occurring
    more than once. Each model's not-null checks share one aggregate pass. Models that
    aren't given are left out.
    """
    frames = []
    by_model: dict[str, list[str]] = {}
    for model, column in (check for check in NOT_NULL_CHECKS if check[0] in models):
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        rep = null_count_report(models[model], model, columns)
        frames.append(
            rep.select(
                F.col("table_name").alias("model"),
                "column_name",
                F.lit("not_null").alias("check"),
                F.col("null_rows").alias("failures"),
                "passed",
            )
        )
    for model, column in (check for check in UNIQUE_CHECKS if check[0] in models):
        rep = repeated_value_report(models[model], model, column)
        frames.append(
            rep.select(
                F.col("table_name").alias("model"),
                "column_name",
                F.lit("unique").alias("check"),
                F.col("repeated_values").alias("failures"),
                "passed",
            )
        )
    return union_all(frames)


def not_null_checks(tables: Mapping[str, DataFrame], skip: Sequence[str] = ("_silver_timestamp",)) -> DataFrame:
    """NULL counts for every column of every given table, one row per (table, column)."""
    frames = [
        null_count_report(df, name, [c for c in df.columns if c not in skip]) for name, df in tables.items()
    ]
    return union_all(frames)


def unique_checks(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated-value counts for one column per table."""
    frames = [repeated_value_report(df, name, column) for name, (df, column) in tables.items()]
    return union_all(frames)


def row_count_audit(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Raw and cleaned row counts per silver table; dropped = raw - clean (may be negative)."""
    frames = []
    for name, (raw, clean) in pairs.items():
        frames.append(raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit("raw").alias("kind"), "n"))
        frames.append(clean.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit("clean").alias("kind"), "n"))
    counts = union_all(frames).groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "raw", F.col("n"))).cast("bigint").alias("raw_rows"),
        F.sum(F.when(F.col("kind") == "clean", F.col("n"))).cast("bigint").alias("clean_rows"),
    )
    return counts.withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows"))


def duplicate_report(name: str, raw: DataFrame, key: str) -> DataFrame:
    """Exact repeats in one raw table: total, distinct and repeated rows, and keys with versions.

    Identical rows are combined by a grouped count over every column (NULL equals
    NULL there); copies of a row collapse on the map side before the shuffle.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_copies").alias("_rows"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_versions") > 1)).alias("repeated_keys"),
    )
    return summary.select(
        F.lit(name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
    )


def event_time_profile(name: str, times: DataFrame, text: str = "event_time") -> DataFrame:
    """Missing, unreadable and the span of valid event times for one table's time text."""
    t = F.col(text)
    instant = iso_instant(t)
    return times.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(t.isNull()).alias("null_times"),
        F.count_if(t.isNotNull() & instant.isNull()).alias("invalid_times"),
        F.min(instant).alias("min_time"),
        F.max(instant).alias("max_time"),
    ).select(F.lit(name).alias("table_name"), "*")


def message_event_times(messages: DataFrame) -> DataFrame:
    """The event_time text of each message value; missing, JSON null or bad JSON give NULL."""
    return messages.select(F.try_variant_get(json_object("msg_value"), "$.event_time", "string").alias("event_time"))


def table_preview(name: str, table: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The n rows with the smallest key (compared as text, NULL first) as rendered keys."""
    texts = [F.col(k).cast("string") for k in keys]
    keyed = table.select(*[t.alias(f"_k{i}") for i, t in enumerate(texts)])
    order = [F.asc_nulls_first(f"_k{i}") for i in range(len(keys))]
    first = top_k(keyed, order, n)
    rendered = F.concat_ws("|", *[F.coalesce(F.col(f"_k{i}"), F.lit("")) for i in range(len(keys))])
    return first.select(F.lit(name).alias("table_name"), F.col("rank").cast("int"), rendered.alias("row_key"))


def reconcile_order_totals(raw_orders: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Recompute each distinct order event's arithmetic from its items and flag gaps over a cent.

    All arithmetic is exact decimal: stated doubles become decimals from their
    shortest decimal form, then line totals, subtotal, tax and total are rounded half
    up to cents like the producer rounds them. Amounts too large for a decimal become
    NULL and count as mismatches.
    """
    events = raw_orders.dropDuplicates()
    dec = "decimal(20,6)"
    rate = F.lit(tax_rate).cast("decimal(6,4)")

    def expected_line(item):
        gross = F.try_multiply(item["unit_price"].try_cast(dec), item["quantity"].try_cast("decimal(12,0)"))
        return F.round(F.try_multiply(gross, F.lit(1) - item["discount"].try_cast("decimal(9,6)")), 2)

    def bad(item):
        stated = item["line_total"].try_cast(dec)
        gap = F.abs(stated - expected_line(item))
        any_null = (
            item["unit_price"].isNull() | item["quantity"].isNull() | item["discount"].isNull() | item["line_total"].isNull()
        )
        return any_null | F.coalesce(gap > F.lit("0.01").cast(dec), F.lit(True))

    items = F.coalesce(F.col("items"), F.array())
    stated_sum = F.aggregate(
        items,
        F.lit(0).cast("decimal(30,6)"),
        lambda acc, it: (acc + F.coalesce(it["line_total"].try_cast(dec), F.lit(0).cast(dec))).cast("decimal(30,6)"),
    )
    subtotal = F.round(stated_sum, 2)
    tax = F.round(subtotal * rate, 2)
    total = F.round(subtotal + tax + F.coalesce(F.col("shipping_cost").try_cast(dec), F.lit(0).cast(dec)), 2)
    n_items = F.size(items)
    bad_lines = F.size(F.filter(items, bad))
    stated_total = F.col("order_total").try_cast(dec)
    out = events.select(
        "order_id",
        "event_time",
        subtotal.try_cast("decimal(12,2)").alias("expected_subtotal"),
        total.try_cast("decimal(12,2)").alias("expected_total"),
        F.col("order_total"),
        bad_lines.cast("int").alias("bad_lines"),
        F.coalesce(F.abs(stated_total - total) > F.lit("0.01").cast(dec), F.lit(True)).alias("total_mismatch"),
        (~F.col("item_count").eqNullSafe(n_items)).alias("count_mismatch"),
    )
    return out
