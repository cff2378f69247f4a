"""Each dataset has one row per value of its key (its grain), on the test tables and on
the tables with repeated rows and conflicting versions."""

from __future__ import annotations

import pytest

from orderflow.jobs import batch, streams
from tests.conftest import data_dir

GRAINS = {
    "approx_daily_unique_visitors": ("event_date",),
    "best_selling_products": ("rank",),
    "buyers_without_profile": ("customer_id",),
    "category_revenue": ("category",),
    "check_not_null": ("table_name", "column_name"),
    "check_unique": ("table_name",),
    "checkout_funnel_daily": ("session_date",),
    "clean_clickstream": ("event_id",),
    "click_sessions": ("visitor_id", "session_start"),
    "daily_revenue_by_channel": ("order_date", "channel"),
    "decode_topic_messages": ("topic", "msg_partition", "msg_offset"),
    "dim_customers": ("customer_id",),
    "dim_customers_corrected": ("customer_id",),
    "dim_products": ("product_id", "warehouse_id"),
    "duplicate_event_report": ("table_name",),
    "event_time_audit": ("table_name",),
    "fct_orders_corrected": ("order_id", "line_no"),
    "gold_customer_ltv": ("customer_id",),
    "gold_customer_ltv_corrected": ("customer_id",),
    "gold_daily_revenue": ("order_date",),
    "gold_daily_revenue_corrected": ("order_date",),
    "gold_payment_summary": ("payment_method", "gateway"),
    "gold_top_products": ("product_id", "product_name", "category"),
    "gold_top_products_corrected": ("product_id", "product_name", "category"),
    "int_customer_orders": ("customer_id",),
    "int_customer_orders_corrected": ("customer_id",),
    "int_orders_payments_corrected": ("order_id", "line_no"),
    "land_by_date": ("topic", "msg_partition", "msg_offset"),
    "land_stream": ("topic", "msg_partition", "msg_offset"),
    "orders_without_payment": ("order_id",),
    "orphan_payments": ("payment_id",),
    "payment_attempts_per_order": ("order_id",),
    "payment_latency_profile": ("gateway", "payment_status"),
    "payment_method_rates": ("payment_method",),
    "payment_ranking": ("rank",),
    "product_leaderboard": ("rank",),
    "product_view_conversion": ("product_id",),
    "quality_report": ("model", "column_name", "check"),
    "recent_revenue_days": ("order_date",),
    "restock_report": ("product_id", "warehouse_id"),
    "revenue_daily": ("order_date",),
    "revenue_daily_corrected": ("order_date",),
    "revenue_trend": ("order_date",),
    "row_count_audit": ("table_name",),
    "search_term_counts": ("term",),
    "silver_customers": ("customer_id",),
    "silver_customers_corrected": ("customer_id",),
    "silver_inventory": ("product_id", "warehouse_id"),
    "silver_orders": ("order_id", "product_id"),
    "silver_orders_corrected": ("order_id", "line_no"),
    "silver_payments": ("payment_id",),
    "silver_table_preview": ("table_name", "rank"),
    "source_attribution_daily": ("order_date", "utm_source"),
    "stg_customers": ("customer_id",),
    "stg_inventory": ("product_id", "warehouse_id"),
    "stg_orders": ("order_id", "product_id"),
    "stg_payments": ("payment_id",),
    "stock_by_location": ("warehouse_location",),
    "stock_cover_days": ("product_id",),
    "inventory_turnover": ("product_id", "warehouse_id"),
    "stream_upsert_silver_customers": ("customer_id",),
    "stream_upsert_silver_inventory": ("product_id", "warehouse_id"),
    "stream_upsert_silver_orders": ("order_id", "line_no"),
    "stream_upsert_silver_payments": ("payment_id",),
    "streaming_click_counts": ("window_start", "event_type"),
    "streaming_contract_quarantine": ("topic", "msg_partition", "msg_offset"),
    "streaming_daily_revenue": ("order_date",),
    "tier_breakdown": ("customer_tier",),
    "top_customers": ("rank",),
    "traffic_by_source": ("event_date", "utm_source"),
    "validate_event_contracts": ("topic", "msg_partition", "msg_offset"),
}

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(GRAINS))
def test_one_row_per_key(spark, name, scale):
    job = getattr(batch, name, None) or getattr(streams, name)
    df = job(spark, data_dir(scale))
    repeated = df.groupBy(*GRAINS[name]).count().filter("count > 1").count()
    assert repeated == 0
