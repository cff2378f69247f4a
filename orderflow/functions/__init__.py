"""Column-level helpers: each returns a pyspark Column built from Spark built-ins."""

from orderflow.functions.times import iso_instant, is_iso_instant, written_date, utc_date, iso_date
from orderflow.functions.values import money, fraction, count_int, code_text, space_trim
from orderflow.functions.business import (
    full_name,
    available_quantity,
    low_stock_flag,
    stock_status,
    customer_tier,
    days_between,
    ltv_score,
    money_mean,
    percent,
    rounded_ratio,
    visitor_id,
    whole_mean,
)

__all__ = [
    "iso_instant",
    "is_iso_instant",
    "written_date",
    "utc_date",
    "iso_date",
    "money",
    "fraction",
    "count_int",
    "code_text",
    "space_trim",
    "full_name",
    "available_quantity",
    "low_stock_flag",
    "stock_status",
    "customer_tier",
    "days_between",
    "ltv_score",
    "money_mean",
    "percent",
    "rounded_ratio",
    "visitor_id",
    "whole_mean",
]
