"""Alerts on days whose figures leave their usual range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import code_text, iso_instant, utc_date


def events_per_day(name: str, raw: DataFrame) -> DataFrame:
    """The metric ``name``: a raw table's rows per UTC date, repeats included."""
    day = utc_date(iso_instant("event_time"))
    return raw.groupBy(day.alias("metric_date")).agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("metric", F.lit(name))


def failed_payments_per_day(payments: DataFrame) -> DataFrame:
    """Distinct failed payments per UTC date."""
    failed = payments.where(code_text("payment_status") == "failed").select("payment_id", "event_time").distinct()
    day = utc_date(iso_instant("event_time"))
    return failed.groupBy(day.alias("metric_date")).agg(F.count_distinct("payment_id").cast("double").alias("value")).withColumn("metric", F.lit("failed_payments"))


def revenue_per_day(daily: DataFrame) -> DataFrame:
    """Revenue and orders of each date, from the daily revenue table, as two metrics."""
    return daily.select(F.col("order_date").alias("metric_date"), F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")).unpivot(
        "metric_date", ["total_revenue", "total_orders"], "metric", "value"
    )


def daily_metric_alerts(
    values: DataFrame, names: Sequence[str], first: dt.date, last: dt.date, days: int = 28, deviations: float = 3.0
) -> DataFrame:
    """One row per metric and date: its value, what the ``days`` dates before suggest, and whether it is an alert.

    ``values`` has ``metric``, ``metric_date`` and ``value``; dates of the metrics ``names`` without a row count as
    0. A value is an alert when it is more than ``deviations`` standard deviations away from the mean of the dates
    before. The first ``days`` dates have nothing to be compared with.
    """
    dates = values.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("metric_date"))
    every = dates.select(F.explode(F.array(*map(F.lit, names))).alias("metric"), "metric_date")
    whole = every.join(values, ["metric", "metric_date"], "left").fillna(0.0, ["value"])
    in_time = Window.partitionBy("metric").orderBy("metric_date")
    before = in_time.rowsBetween(-days, -1)
    has_past = F.row_number().over(in_time) > days
    ranged = whole.select(
        "metric",
        "metric_date",
        "value",
        F.when(has_past, F.avg("value").over(before)).alias("expected"),
        F.when(has_past, F.stddev_pop("value").over(before)).alias("deviation"),
    )
    is_alert = F.abs(F.col("value") - F.col("expected")) > deviations * F.col("deviation")
    return ranged.withColumn("is_alert", F.coalesce(is_alert, F.lit(False)))
