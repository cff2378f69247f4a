"""Batch jobs over a folder of raw event tables (``<root>/<table>.parquet``).

Each job reads what it needs, builds its plan lazily from the library's datasets and
returns the result. Jobs that publish a table overwrite it in the session's table
store (``spark.sql.warehouse.dir``) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import union_all
from orderflow.plans import alerts, attribution, clicks, customers, fields, forecast, fulfilment, gold, marts, privacy, quality, repairs, reports, sales, silver
from orderflow.plans.contracts import decode_messages, validate_messages
from orderflow.plans.refresh import DataCheckError
from orderflow.sources.schemas import ENTITIES
from orderflow.sources.tables import TableStore, checkpoint_root, read_table, warehouse_root
from orderflow.streaming.messages import encode_events as encode_table


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


def _own_store(spark: SparkSession, job: str) -> TableStore:
    """Tables for one run of a job, under the shared checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}")


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- silver


def _silver_orders(spark, root, whole=True):
    return silver.clean_orders(_raw(spark, root, "order_events"), whole=whole)


def _silver_orders_corrected(spark, root, whole=True):
    return silver.clean_orders_corrected(_raw(spark, root, "order_events"), whole=whole)


def _silver_payments(spark, root, whole=True):
    return silver.clean_payments(_raw(spark, root, "payment_events"), whole=whole)


def _silver_customers(spark, root, whole=True):
    return silver.clean_customers(_raw(spark, root, "customer_events"), whole=whole)


def _silver_customers_corrected(spark, root):
    return silver.clean_customers_corrected(_raw(spark, root, "customer_events"))


def _silver_inventory(spark, root):
    return silver.clean_inventory(_raw(spark, root, "inventory_events"))


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines, newest line per (order_id, product_id); stored as silver.orders."""
    return _store(spark).overwrite(_silver_orders(spark, root), "silver", "orders")


def silver_orders_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each order's newest valid version; stored as silver.orders_corrected."""
    return _store(spark).overwrite(_silver_orders_corrected(spark, root), "silver", "orders_corrected")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid version per payment_id; stored as silver.payments."""
    return _store(spark).overwrite(_silver_payments(spark, root), "silver", "payments")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest profile per customer by event date; stored as silver.customers."""
    return _store(spark).overwrite(_silver_customers(spark, root), "silver", "customers")


def silver_customers_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Newest profile per customer by event instant."""
    return _silver_customers_corrected(spark, root)


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per (product_id, warehouse_id); stored as silver.inventory."""
    return _store(spark).overwrite(_silver_inventory(spark, root), "silver", "inventory")


def clean_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per click event; stored as silver.clickstream."""
    cleaned = silver.clean_clickstream(_raw(spark, root, "click_events"))
    return _store(spark).overwrite(cleaned, "silver", "clickstream")


# ---------------------------------------------------------------- gold


def gold_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue from silver lines (line-level header sums); stored as gold.daily_revenue."""
    return _store(spark).overwrite(gold.daily_revenue(_silver_orders(spark, root, whole=False)), "gold", "daily_revenue")


def gold_daily_revenue_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with header amounts once per order, from corrected lines."""
    return gold.daily_revenue_corrected(_silver_orders_corrected(spark, root, whole=False))


def gold_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Product performance over revenue lines; stored as gold.top_products."""
    return _store(spark).overwrite(gold.top_products(_silver_orders(spark, root, whole=False)), "gold", "top_products")


def gold_top_products_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Product performance over corrected revenue lines."""
    return gold.top_products(_silver_orders_corrected(spark, root, whole=False))


def _ltv(spark, root, corrected: bool):
    if corrected:
        lines = _silver_orders_corrected(spark, root, whole=False)
    else:
        lines = _silver_orders(spark, root, whole=False)
    return gold.customer_ltv(lines, _silver_customers(spark, root, whole=False), per_order_average=corrected)


def gold_customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per buying customer; stored as gold.customer_ltv."""
    return _store(spark).overwrite(_ltv(spark, root, False), "gold", "customer_ltv")


def gold_customer_ltv_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value with the average taken per order, over corrected lines."""
    return _ltv(spark, root, True)


def gold_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payment outcomes per method and gateway; stored as gold.payment_summary."""
    return _store(spark).overwrite(gold.payment_summary(_silver_payments(spark, root, whole=False)), "gold", "payment_summary")


def recent_revenue_days(spark: SparkSession, root: str) -> DataFrame:
    """The latest ten days of daily revenue."""
    return reports.recent_revenue_days(gold.daily_revenue(_silver_orders(spark, root, whole=False)))


def best_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return reports.best_selling_products(gold.top_products(_silver_orders(spark, root, whole=False)))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest total spend."""
    return reports.top_customers(_ltv(spark, root, False))


def payment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All payment method and gateway pairs ranked by amount."""
    return reports.payment_ranking(gold.payment_summary(_silver_payments(spark, root, whole=False)))


# ---------------------------------------------------------------- marts


def _stg_orders(spark, root):
    return marts.stg_orders(_silver_orders(spark, root))


def _stg_payments(spark, root):
    return marts.stg_payments(_silver_payments(spark, root))


def _stg_customers(spark, root):
    return marts.stg_customers(_silver_customers(spark, root))


def _stg_inventory(spark, root):
    return marts.stg_inventory(_silver_inventory(spark, root))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of silver order lines."""
    return _stg_orders(spark, root)


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of silver payments."""
    return _stg_payments(spark, root)


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of silver profiles."""
    return _stg_customers(spark, root)


def stg_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of current stock."""
    return _stg_inventory(spark, root)


def _int_orders_payments(spark, root, corrected: bool):
    if corrected:
        return marts.int_orders_payments_corrected(_silver_orders_corrected(spark, root), _stg_payments(spark, root))
    return marts.int_orders_payments(_stg_orders(spark, root), _stg_payments(spark, root))


def int_orders_payments(spark: SparkSession, root: str) -> DataFrame:
    """Order lines paired with every payment of their order."""
    return _int_orders_payments(spark, root, False)


def int_orders_payments_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Corrected order lines paired with their order's latest payment."""
    return _int_orders_payments(spark, root, True)


def _int_customer_orders(spark, root, corrected: bool):
    if corrected:
        return marts.int_customer_orders_corrected(_stg_customers(spark, root), _silver_orders_corrected(spark, root))
    return marts.int_customer_orders(_stg_customers(spark, root), _stg_orders(spark, root))


def int_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every profile with line-level order metrics."""
    return _int_customer_orders(spark, root, False)


def int_customer_orders_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Every profile with order metrics taken once per order."""
    return _int_customer_orders(spark, root, True)


def _fct(spark, root, corrected: bool):
    return marts.fct_orders(_int_orders_payments(spark, root, corrected))


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact table (line x payment); stored as marts.fct_orders."""
    return _store(spark).overwrite(_fct(spark, root, False), "marts", "fct_orders")


def fct_orders_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Order fact table with one row per corrected line and its latest payment."""
    return _fct(spark, root, True)


def _dim_customers(spark, root, corrected: bool):
    return marts.dim_customers(_int_customer_orders(spark, root, corrected))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension; stored as marts.dim_customers."""
    return _store(spark).overwrite(_dim_customers(spark, root, False), "marts", "dim_customers")


def dim_customers_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with metrics once per order."""
    return _dim_customers(spark, root, True)


def _dim_products(spark, root):
    return marts.dim_products(_stg_inventory(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with stock status; stored as marts.dim_products."""
    return _store(spark).overwrite(_dim_products(spark, root), "marts", "dim_products")


def _revenue_daily(spark, root, corrected: bool):
    if corrected:
        return marts.revenue_daily_corrected(_fct(spark, root, True))
    return marts.revenue_daily(_fct(spark, root, False))


def revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue mart over fact rows; stored as marts.revenue_daily."""
    return _store(spark).overwrite(_revenue_daily(spark, root, False), "marts", "revenue_daily")


def revenue_daily_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue mart with one row per order."""
    return _revenue_daily(spark, root, True)


# ---------------------------------------------------------------- reports


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and average order value by date."""
    return reports.revenue_trend(_revenue_daily(spark, root, False))


def product_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products by summed fact line totals."""
    return reports.product_leaderboard(_fct(spark, root, False))


def tier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Customers and spend per value tier."""
    return reports.tier_breakdown(_dim_customers(spark, root, False))


def payment_method_rates(spark: SparkSession, root: str) -> DataFrame:
    """Usage, success and failure rates per payment method."""
    return reports.payment_method_rates(_fct(spark, root, False))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per category."""
    return reports.category_revenue(gold.top_products(_silver_orders(spark, root, whole=False)))


def restock_report(spark: SparkSession, root: str) -> DataFrame:
    """Low and out-of-stock rows with days since restock."""
    return reports.restock_report(_dim_products(spark, root))


def stock_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Stock visibility per warehouse location."""
    return reports.stock_by_location(_dim_products(spark, root))


def payment_attempts_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts per order and how the latest ended."""
    return reports.payment_attempts_per_order(_silver_payments(spark, root, whole=False))


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock cover per product at the last 30 days' sales rate."""
    return reports.stock_cover_days(_silver_orders_corrected(spark, root, whole=False), _silver_inventory(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How fast stock turns per product and warehouse."""
    return reports.inventory_turnover(_silver_orders_corrected(spark, root, whole=False), _raw(spark, root, "inventory_events"))


def payment_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Processing-time percentiles per gateway and payment status."""
    return reports.payment_latency_profile(_silver_payments(spark, root, whole=False))


def daily_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and orders per sales channel."""
    return reports.daily_revenue_by_channel(_silver_orders_corrected(spark, root, whole=False))


def orders_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders with no payment."""
    return reports.orders_without_payment(_silver_orders_corrected(spark, root, whole=False), _silver_payments(spark, root, whole=False))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned payments whose order never arrived."""
    return reports.orphan_payments(_silver_payments(spark, root, whole=False), _raw(spark, root, "order_events"))


def buyers_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with no cleaned profile."""
    return reports.buyers_without_profile(_silver_orders(spark, root, whole=False), _silver_customers(spark, root, whole=False))


# ---------------------------------------------------------------- customers, demand and payments


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a profile with its period of validity; stored as silver.customer_history."""
    history = customers.customer_profile_history(_raw(spark, root, "customer_events"))
    return _store(spark).overwrite(history, "silver", "customer_history")


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers that come back, and their spend, per month of the first order."""
    return customers.customer_cohort_retention(_silver_orders_corrected(spark, root, whole=False))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per buyer, from what is bought together; pairs stored as gold.product_similarity."""
    lines = _silver_orders_corrected(spark, root, whole=False).select("customer_id", "order_id", "product_id", "status")
    lines = _own_store(spark, "product_recommendations").save(lines, "silver", "purchases")
    similarity = _store(spark).overwrite(customers.product_similarity(lines), "gold", "product_similarity")
    return customers.product_recommendations(lines, similarity)


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Time between order statuses per shipping method."""
    return fulfilment.order_fulfilment_times(_raw(spark, root, "order_events"))


def payment_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each order owes against what was captured for it."""
    return fulfilment.payment_settlement(_raw(spark, root, "order_events"), _raw(spark, root, "payment_events"))


def demand_forecast(
    spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 6, 16), days: int = 14
) -> DataFrame:
    """Units per product for the two weeks after the training dates, beside actual sales."""
    return forecast.demand_forecast(_silver_orders_corrected(spark, root, whole=False), first, last, days)


def _profile_history(spark, root):
    return customers.customer_profile_history(_raw(spark, root, "customer_events"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales for every subset of month, channel, category and segment; stored as gold.sales_cube."""
    cube = sales.sales_cube(_silver_orders_corrected(spark, root, whole=False), _profile_history(spark, root))
    return _store(spark).overwrite(cube, "gold", "sales_cube")


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, purchase cost at the time of sale and profit per product and month."""
    return sales.product_profit(_silver_orders_corrected(spark, root, whole=False), _raw(spark, root, "inventory_events"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products that known customers left in their carts, with their email address."""
    return sales.abandoned_carts(_raw(spark, root, "click_events"), _raw(spark, root, "order_events"), _profile_history(spark, root))


def daily_metric_alerts(
    spark: SparkSession, root: str, first: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """Days on which event counts, revenue or failed payments leave their usual range; stored as gold.metric_alerts."""
    values = [alerts.events_per_day(e.table, _raw(spark, root, e.table)) for e in ENTITIES]
    values.append(alerts.revenue_per_day(gold.daily_revenue_corrected(_silver_orders_corrected(spark, root, whole=False))))
    values.append(alerts.failed_payments_per_day(_raw(spark, root, "payment_events")))
    names = [*[e.table for e in ENTITIES], "total_revenue", "total_orders", "failed_payments"]
    found = alerts.daily_metric_alerts(union_all(values), names, first, last)
    return _store(spark).overwrite(found, "gold", "metric_alerts")


def erase_customer_data(spark: SparkSession, root: str) -> DataFrame:
    """Event tables without the personal data of deactivated customers; stored as bronze.erased_<table>.

    Fails if one of their ids is left in a stored table.
    """
    raw = {name: _raw(spark, root, name) for name in ("order_events", "payment_events", "customer_events", "click_events")}
    found = privacy.forgotten_customers(raw["customer_events"])
    forgotten = _own_store(spark, "erase_customer_data").save(found, "silver", "pseudonyms")
    store = _store(spark)
    erased = {name: store.overwrite(rows, "bronze", f"erased_{name}") for name, rows in privacy.erase_customers(raw, forgotten).items()}
    left = privacy.remaining_customers(erased, forgotten).collect()
    if left:
        raise DataCheckError([tuple(r) for r in left])
    return privacy.personal_data(erased)


def topic_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that each topic carries, and since when."""
    return fields.topic_field_profile(_raw(spark, root, "topic_messages"))


# ---------------------------------------------------------------- checks and audits


def _reporting_models(spark, root) -> dict[str, DataFrame]:
    """Staging and mart models over silver tables that are built once, into the checkpoint folder.

    They are stored as Parquet, so that each check reads only its own columns.
    """
    store = _own_store(spark, "quality_report")
    built = {
        "orders": _silver_orders(spark, root),
        "payments": _silver_payments(spark, root),
        "customers": _silver_customers(spark, root),
        "inventory": _silver_inventory(spark, root),
    }
    shared = {name: store.save(rows, "silver", name) for name, rows in built.items()}
    stg_ord = marts.stg_orders(shared["orders"])
    stg_pay = marts.stg_payments(shared["payments"])
    stg_cust = marts.stg_customers(shared["customers"])
    stg_inv = marts.stg_inventory(shared["inventory"])
    fct = marts.fct_orders(marts.int_orders_payments(stg_ord, stg_pay))
    return {
        "stg_orders": stg_ord,
        "stg_payments": stg_pay,
        "stg_customers": stg_cust,
        "stg_inventory": stg_inv,
        "fct_orders": fct,
        "dim_customers": marts.dim_customers(marts.int_customer_orders(stg_cust, stg_ord)),
        "dim_products": marts.dim_products(stg_inv),
        "revenue_daily": marts.revenue_daily(fct),
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The seventeen not-null and unique checks over staging and mart models."""
    return quality.quality_report(_reporting_models(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every column of the four silver tables."""
    return quality.not_null_checks(
        {
            "silver_orders": _silver_orders(spark, root),
            "silver_payments": _silver_payments(spark, root),
            "silver_customers": _silver_customers(spark, root),
            "silver_inventory": _silver_inventory(spark, root),
        }
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated identifiers in the raw event tables."""
    return quality.unique_checks({e.table: (_raw(spark, root, e.table), e.id_field) for e in ENTITIES})


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned row counts per silver table."""
    return quality.row_count_audit(
        {
            "orders": (_raw(spark, root, "order_events"), _silver_orders(spark, root, whole=False)),
            "payments": (_raw(spark, root, "payment_events"), _silver_payments(spark, root, whole=False)),
            "customers": (_raw(spark, root, "customer_events"), _silver_customers(spark, root, whole=False)),
            "inventory": (_raw(spark, root, "inventory_events"), _silver_inventory(spark, root)),
        }
    )


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and versioned keys per raw event table."""
    frames = [quality.duplicate_report(e.table, _raw(spark, root, e.table), e.id_field) for e in ENTITIES]
    return union_all(frames)


def event_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unreadable and the span of valid event times per raw table and the topic messages."""
    frames = [quality.event_time_profile(e.table, _raw(spark, root, e.table).select("event_time")) for e in ENTITIES]
    frames.append(
        quality.event_time_profile("topic_messages", quality.message_event_times(_raw(spark, root, "topic_messages")))
    )
    return union_all(frames)


def silver_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten keys of each silver table."""
    return union_all(
        [
            quality.table_preview("silver_orders", _silver_orders(spark, root), ["order_id", "product_id"]),
            quality.table_preview("silver_payments", _silver_payments(spark, root), ["payment_id"]),
            quality.table_preview("silver_customers", _silver_customers(spark, root), ["customer_id"]),
            quality.table_preview("silver_inventory", _silver_inventory(spark, root), ["product_id", "warehouse_id"]),
        ]
    )


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed order arithmetic with mismatch flags."""
    return quality.reconcile_order_totals(_raw(spark, root, "order_events"))


# ---------------------------------------------------------------- clickstream


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visitor sessions split by thirty minutes of inactivity."""
    return clicks.click_sessions(_raw(spark, root, "click_events"))


def checkout_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily session funnel from product view to completed checkout."""
    return clicks.checkout_funnel_daily(clicks.click_sessions(_raw(spark, root, "click_events")))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors and exact events per day."""
    return clicks.approx_daily_unique_visitors(_raw(spark, root, "click_events"))


def search_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches and visitors per search term."""
    return clicks.search_term_counts(_raw(spark, root, "click_events"))


def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Views, cart adds and wishlist adds per product."""
    return clicks.product_view_conversion(_raw(spark, root, "click_events"))


def traffic_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, events and checkouts per marketing source."""
    return clicks.traffic_by_source(_raw(spark, root, "click_events"))


def source_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders and revenue credited to the source of each buyer's last click."""
    return attribution.source_attribution_daily(_silver_orders_corrected(spark, root, whole=False), _raw(spark, root, "click_events"))


# ---------------------------------------------------------------- messages


def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Routing fields decoded from each raw topic message."""
    return decode_messages(_raw(spark, root, "topic_messages"))


def _store_checked(spark: SparkSession, checked: DataFrame) -> DataFrame:
    store = _store(spark)
    stored = store.overwrite(checked, "bronze", "contract_checks", partition_by=["is_valid"])
    base = store.path("bronze", "contract_checks")
    store.register_path("bronze", "quarantine", f"{base}/is_valid=false")
    store.register_path("bronze", "valid_messages", f"{base}/is_valid=true")
    return stored


def validate_event_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations per raw topic message.

    The checked messages are stored once, partitioned by is_valid; bronze.quarantine
    (invalid messages with their violations) and bronze.valid_messages (valid messages,
    unchanged) are registered on the two partition folders, so no message is copied.
    """
    stored = _store_checked(spark, validate_messages(_raw(spark, root, "topic_messages")))
    # partition values come back as text
    return stored.select("topic", "msg_partition", "msg_offset", "violations", F.col("is_valid").cast("boolean"))


def repair_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages with their safe repairs.

    Repaired ones join bronze.valid_messages, with their first text in original_value; the others stay in
    bronze.quarantine with the violations that remain.
    """
    own = _own_store(spark, "repair_quarantined_messages")
    checked = own.save(validate_messages(_raw(spark, root, "topic_messages")), "bronze", "checked")
    tried = own.save(repairs.repair_messages(checked.where("not is_valid")), "bronze", "tried")
    after = tried.withColumnsRenamed({"violations_after": "violations", "repaired": "is_valid"})
    _store_checked(spark, checked.where("is_valid").unionByName(after.drop("violations_before"), allowMissingColumns=True))
    return tried.drop("msg_key", "original_value")


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """The five event tables as keyed topic messages."""
    frames = [encode_table(_raw(spark, root, e.table), e) for e in ENTITIES]
    return union_all(frames)
