"""Marketing attribution: which traffic source brought each order.

Last-touch model: an order is credited to the utm_source of the buyer's latest click
that carries a source, at or before the order time and at most ``lookback_hours``
earlier. Orders without such a click are credited to NULL (no tracked source).
Orders are the corrected order lines with a revenue status, one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import utc_date
from orderflow.operators import latest_before, revenue_lines
from orderflow.plans.silver import typed_clicks

LOOKBACK_HOURS = 24


def attributed_orders(lines_corrected: DataFrame, raw_clicks: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One row per revenue order with its revenue and the source of its last touch."""
    orders = (
        revenue_lines(lines_corrected)
        .filter(F.col("event_time").isNotNull())
        .groupBy("order_id", "customer_id", "event_time")
        .agg(F.sum("line_total").alias("revenue"))
    )
    touches = typed_clicks(raw_clicks, ("event_time", "customer_id", "anonymous_id", "utm_source")).filter(
        F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("utm_source").isNotNull()
    )
    return latest_before(
        orders,
        touches,
        key="customer_id",
        probe_ts="event_time",
        event_ts="event_ts",
        value="utm_source",
        lookback_seconds=lookback_hours * 3600,
        probe_id="order_id",
    )


def source_attribution_daily(lines_corrected: DataFrame, raw_clicks: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per (UTC order date, attributed utm_source): orders and revenue."""
    attributed = attributed_orders(lines_corrected, raw_clicks, lookback_hours)
    return (
        attributed.withColumn("order_date", utc_date("event_time"))
        .groupBy("order_date", "utm_source")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(30,2)").alias("revenue"))
    )
