"""The daily refresh: landed files -> bronze -> silver -> gold -> marts, then the data checks.

Stages run in order inside one Spark application, each stored table costing one
write. Gold and marts read the stored silver tables, as separate scheduled jobs
would. The refresh fails when any data check fails, after writing every table and
the check report, so the failing state can be inspected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans import gold, marts, quality, silver
from orderflow.sources.landing import ingest_topics
from orderflow.sources.schemas import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS
from orderflow.sources.tables import TableStore, publish_view, stored_bytes

# Stored order events per bucket. In memory, as lines, they take about forty times as much.
BUCKET_BYTES = 4 << 20
# The most buckets that Spark allows by default.
MAX_BUCKETS = 100_000


class DataCheckError(RuntimeError):
    """Raised when a refresh finishes with failing data checks."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"{len(failed)} data check(s) failed: {failed}")
        self.failed = failed


def _order_buckets(store: TableStore) -> int:
    events = stored_bytes(store.spark, store.path("bronze", ORDERS.bronze_table))
    return min(MAX_BUCKETS, max(store.spark.sparkContext.defaultParallelism, -(-events // BUCKET_BYTES)))


def refresh_all(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    as_of: dt.date = gold.AS_OF,
    mode: str = "compat",
    raise_on_failure: bool = True,
    order_buckets: int | None = None,
) -> DataFrame:
    """Build every layer from the landing root and return the stored check report.

    ``mode="corrected"`` builds silver orders and customers with the corrected
    rules and the marts from them; ``compat`` keeps the established results.

    Order events are shuffled once, before their items become rows, and the silver order
    lines are stored in ``order_buckets`` buckets of order_id. The per-order roll-ups and the
    line-payment join read them without moving them again. By default the number of buckets
    follows the size of the events, so that each task sorts a small share.
    """
    status = ingest_topics(spark, landing_root, store)
    failed_topics = [r["topic"] for r in status.filter(~F.col("succeeded")).select("topic").collect()]
    if failed_topics:
        raise RuntimeError(f"bronze ingest failed for {failed_topics}")

    corrected = mode == "corrected"
    # lineage differs from run to run, and must not decide between two versions of a key
    bronze = {e.name: store.read("bronze", e.bronze_table).select(*e.schema.names) for e in (ORDERS, PAYMENTS, CUSTOMERS, INVENTORY)}
    customers_clean = silver.clean_customers_corrected if corrected else silver.clean_customers
    buckets = order_buckets or _order_buckets(store)
    by_order = bronze["orders"].repartition(buckets, "order_id")
    order_lines = silver.clean_orders_corrected(by_order) if corrected else silver.clean_orders(by_order, partitioned=True)
    lines = store.overwrite(order_lines, "silver", "orders", bucket_by=(buckets, ["order_id"]))
    payments = store.overwrite(silver.clean_payments(bronze["payments"]), "silver", "payments")
    customers = store.overwrite(customers_clean(bronze["customers"]), "silver", "customers")
    inventory = store.overwrite(silver.clean_inventory(bronze["inventory"]), "silver", "inventory")

    daily = gold.daily_revenue_corrected(lines) if corrected else gold.daily_revenue(lines)
    store.overwrite(daily, "gold", "daily_revenue")
    store.overwrite(gold.top_products(lines), "gold", "top_products")
    store.overwrite(gold.customer_ltv(lines, customers, as_of, per_order_average=corrected), "gold", "customer_ltv")
    store.overwrite(gold.payment_summary(payments), "gold", "payment_summary")

    # staging and intermediate models are views over the stored silver tables
    stg_ord = publish_view(marts.stg_orders(lines), "stg_orders")
    stg_pay = publish_view(marts.stg_payments(payments), "stg_payments")
    stg_cust = publish_view(marts.stg_customers(customers), "stg_customers")
    stg_inv = publish_view(marts.stg_inventory(inventory), "stg_inventory")
    if corrected:
        pairs = marts.int_orders_payments_corrected(lines, stg_pay)
        cust_orders = marts.int_customer_orders_corrected(stg_cust, lines)
    else:
        pairs = marts.int_orders_payments(stg_ord, stg_pay)
        cust_orders = marts.int_customer_orders(stg_cust, stg_ord)
    publish_view(pairs, "int_orders_payments")
    publish_view(cust_orders, "int_customer_orders")
    fct = store.overwrite(marts.fct_orders(pairs), "marts", "fct_orders")
    dim_c = store.overwrite(marts.dim_customers(cust_orders, as_of), "marts", "dim_customers")
    dim_p = store.overwrite(marts.dim_products(stg_inv), "marts", "dim_products")
    mart = marts.revenue_daily_corrected(fct) if corrected else marts.revenue_daily(fct)
    rev = store.overwrite(mart, "marts", "revenue_daily")

    report = quality.quality_report(
        {
            "stg_orders": stg_ord,
            "stg_payments": stg_pay,
            "stg_customers": stg_cust,
            "stg_inventory": stg_inv,
            "fct_orders": fct,
            "dim_customers": dim_c,
            "dim_products": dim_p,
            "revenue_daily": rev,
        }
    )
    stored = store.overwrite(report, "marts", "quality_report")
    failed = [tuple(r) for r in stored.filter(~F.col("passed")).select("model", "column_name", "check").collect()]
    if failed and raise_on_failure:
        raise DataCheckError(failed)
    return stored
