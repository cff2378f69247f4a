"""Inventory turnover on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from orderflow.plans import reports

SNAPSHOT = "inventory_id string, product_id string, warehouse_id string, quantity_on_hand long, event_time string"
LINE = "product_id string, status string, quantity int, event_time timestamp"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_stock_carries_over_and_sales_count_on_known_dates(spark):
    snapshots = [
        ("i1", "p", "w1", 10, "2025-12-30T08:00:00Z"),  # holds on 1 and 2 January
        ("i2", "p", "w1", 99, "2026-01-03T08:00:00Z"),  # replaced on the same day
        ("i3", "p", "w1", 4, "2026-01-03T09:00:00Z"),
        ("i4", "p", "w1", 6, "2026-01-03T09:00:00Z"),  # a tie goes to the highest id
        ("i4", "p", "w1", 6, "2026-01-03T09:00:00Z"),  # a repeat
        ("i5", "p", "w2", 0, "2026-01-04T23:30:00-01:00"),  # 5 January in UTC
        ("i6", "p", "w3", -1, "2026-01-01T00:00:00Z"),
        ("i7", "p", "w4", 5, "2026-01-06T00:00:00Z"),  # after the period
        ("i8", "p", None, 5, "2026-01-01T00:00:00Z"),
        ("i9", "q", "w1", 2, "2026-01-05T00:00:00Z"),
        ("i10", "q", "w1", 7, "not a time"),
    ]
    lines = [
        ("p", "shipped", 3, at(1)),
        ("p", "delivered", 5, at(5, 23)),
        ("p", "delivered", None, at(5)),
        ("p", "cancelled", 50, at(5)),
        ("p", "confirmed", 70, at(6, 0)),
        (None, "confirmed", 9, at(2)),
    ]
    found = reports.inventory_turnover(
        spark.createDataFrame(lines, LINE), spark.createDataFrame(snapshots, SNAPSHOT), dt.date(2026, 1, 1), dt.date(2026, 1, 5)
    )
    got = {(r.product_id, r.warehouse_id): tuple(r)[2:] for r in found.collect()}
    mean = (2 * 10 + 3 * 6) / 5
    assert got == {("p", "w1"): (5, mean, 8, 8 / mean), ("p", "w2"): (1, 0.0, 5, None), ("q", "w1"): (1, 2.0, 0, 0.0)}
