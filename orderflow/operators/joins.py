"""The three enriching joins. Each is a left equi-join on one key whose right side has
at most one row per key (or is meant to multiply rows, for payments), so no join needs
a hint: adaptive execution broadcasts a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_profile(metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per-customer metrics with profile columns; buyers without a profile are kept."""
    return metrics.join(profiles, "customer_id", "left")


def attach_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Order lines with every payment of their order (one row per pair); unpaid lines kept
    once with NULL payment columns; payments of unknown orders are not kept."""
    return lines.join(payments, "order_id", "left")


def attach_orders(profiles: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """Profiles with their order metrics (aggregated per customer beforehand, so the join is
    one-to-one); profiles without orders are kept, orders of unknown customers are not."""
    return profiles.join(order_metrics, "customer_id", "left")
