"""Aggregation building blocks shared by gold and marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import utc_date


def status_counts(status: str | Column, labels: Mapping[str, str]) -> list[Column]:
    """One count column per output name, counting rows whose status equals its label."""
    col = F.col(status) if isinstance(status, str) else status
    return [F.count_if(col == label).alias(name) for name, label in labels.items()]


def calendar_parts(df: DataFrame, ts: str, date_col: str, prefix: str) -> DataFrame:
    """Replace/add the UTC date of ``ts`` as ``date_col`` with its year, month and day."""
    dated = df.withColumn(date_col, utc_date(ts))
    return dated.withColumns(
        {
            f"{prefix}_year": F.year(date_col),
            f"{prefix}_month": F.month(date_col),
            f"{prefix}_day": F.dayofmonth(date_col),
        }
    )


def order_rollup(lines: DataFrame, once_per_order: bool, by: Sequence[str] = ()) -> DataFrame:
    """Order lines -> one row per (order_id, order_date) with revenue, tax, shipping, subtotal.

    Revenue sums line totals. Header amounts are summed over lines (the established
    behaviour) or, with ``once_per_order``, taken once (they are equal on all lines).
    Columns in ``by`` are further keys.
    """
    dated = lines.withColumn("order_date", utc_date("event_time"))
    if once_per_order:
        header = [F.max(c).cast("decimal(20,2)").alias(a) for c, a in (("tax", "tax"), ("shipping_cost", "shipping"), ("subtotal", "subtotal"))]
    else:
        header = [F.sum(c).alias(a) for c, a in (("tax", "tax"), ("shipping_cost", "shipping"), ("subtotal", "subtotal"))]
    return dated.groupBy("order_id", "order_date", *by).agg(F.sum("line_total").alias("revenue"), *header)
