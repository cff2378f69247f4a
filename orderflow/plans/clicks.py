"""Clickstream analytics: sessions, funnels, visitors, search terms, conversion and traffic.

All of them start from ``typed_clicks``: one row per event_id (copies collapse),
the cleaned event type, the UTC instant and the visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import percent, utc_date
from orderflow.operators import sessionize
from orderflow.plans.silver import clean_search_terms, typed_clicks

SESSION_GAP_SECONDS = 30 * 60
TIMED = ("event_type", "event_time", "customer_id", "anonymous_id")


def click_sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per visitor split by more than ``gap_seconds`` of inactivity.

    Events without a valid time or a visitor are dropped. The stored session_id is
    not used: sessions are rebuilt from the visitor's own timeline.
    """
    clicks = typed_clicks(raw, TIMED).filter(F.col("event_ts").isNotNull() & F.col("visitor_id").isNotNull())
    kind = F.col("event_type")
    return sessionize(
        clicks,
        visitor="visitor_id",
        ts="event_ts",
        counts={
            "product_views": kind == "product_view",
            "cart_adds": kind == "add_to_cart",
            "checkout_starts": kind == "checkout_start",
            "checkouts": kind == "checkout_complete",
        },
        gap_seconds=gap_seconds,
    )


def checkout_funnel_daily(sessions: DataFrame) -> DataFrame:
    """Per UTC session date: sessions reaching each funnel step, and the completion rate."""
    dated = sessions.withColumn("session_date", utc_date("session_start"))
    daily = dated.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("product_views") > 0).alias("viewed"),
        F.count_if(F.col("cart_adds") > 0).alias("carted"),
        F.count_if(F.col("checkout_starts") > 0).alias("started"),
        F.count_if(F.col("checkouts") > 0).alias("completed"),
    )
    return daily.withColumn("completion_pct", percent("completed", "sessions"))


def approx_daily_unique_visitors(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC date: a HyperLogLog++ estimate of distinct visitors, and exact distinct events.

    Each day's sketch has a fixed size set by ``relative_sd`` and merges across
    partitions, so no task holds a day's visitors.
    """
    clicks = typed_clicks(raw, TIMED).filter(F.col("event_ts").isNotNull() & F.col("visitor_id").isNotNull())
    daily = clicks.withColumn("event_date", utc_date("event_ts")).groupBy("event_date").agg(
        F.approx_count_distinct("visitor_id", rsd=relative_sd).cast("double").alias("visitors_estimate"),
        F.count(F.lit(1)).alias("events"),
    )
    return daily


def search_term_counts(raw: DataFrame) -> DataFrame:
    """Per cleaned search term: events using it and distinct visitors among them."""
    clicks = typed_clicks(raw, ("event_type", "customer_id", "anonymous_id", "search_query")).filter(
        F.col("event_type") == "search"
    )
    terms = clicks.select(
        "visitor_id",
        F.explode(F.array_distinct(clean_search_terms())).alias("term"),
    )
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("visitor_id").alias("visitors"),
    )


def product_view_conversion(raw: DataFrame) -> DataFrame:
    """Per product: views, cart adds, wishlist adds and the view-to-cart rate."""
    clicks = typed_clicks(raw, ("event_type", "product_id")).filter(F.col("product_id").isNotNull())
    kind = F.col("event_type")
    per_product = clicks.groupBy("product_id").agg(
        F.count_if(kind == "product_view").alias("views"),
        F.count_if(kind == "add_to_cart").alias("cart_adds"),
        F.count_if(kind == "wishlist_add").alias("wishlist_adds"),
    )
    return per_product.withColumn(
        "view_to_cart_pct", percent("cart_adds", "views", otherwise=F.lit(None).cast("double"))
    )


def traffic_by_source(raw: DataFrame) -> DataFrame:
    """Per (UTC date, utm_source): distinct sessions, events and sessions that checked out."""
    clicks = typed_clicks(raw, ("event_type", "event_time", "session_id", "utm_source")).filter(
        F.col("event_ts").isNotNull()
    )
    dated = clicks.withColumn("event_date", utc_date("event_ts"))
    done = F.when(F.col("event_type") == "checkout_complete", F.col("session_id"))
    return dated.groupBy("event_date", "utm_source").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(done).alias("checkouts"),
    )
