"""DataFrame -> DataFrame building blocks used by the datasets."""

from orderflow.operators.asof import latest_before
from orderflow.operators.aggregates import calendar_parts, order_rollup, status_counts
from orderflow.operators.joins import attach_orders, attach_payments, attach_profile
from orderflow.operators.cleaning import (
    cast_columns,
    normalize_text,
    require_present,
    require_range,
    flatten_struct,
    explode_items,
    fill_defaults,
    stamp_layer,
    revenue_lines,
    REVENUE_STATUSES,
    ITEM_FIELDS,
)
from orderflow.operators.dedup import latest_per_key
from orderflow.operators.ranking import top_k, top_k_per_group, rank_all
from orderflow.operators.checks import null_count_report, repeated_value_report, union_all
from orderflow.operators.sessions import sessionize

__all__ = [
    "latest_before",
    "calendar_parts",
    "order_rollup",
    "status_counts",
    "attach_orders",
    "attach_payments",
    "attach_profile",
    "cast_columns",
    "normalize_text",
    "require_present",
    "require_range",
    "flatten_struct",
    "explode_items",
    "fill_defaults",
    "stamp_layer",
    "revenue_lines",
    "REVENUE_STATUSES",
    "ITEM_FIELDS",
    "latest_per_key",
    "top_k",
    "top_k_per_group",
    "rank_all",
    "null_count_report",
    "repeated_value_report",
    "union_all",
    "sessionize",
]
