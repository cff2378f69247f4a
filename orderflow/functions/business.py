"""Business rules shared by several datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value tiers by total spend: at least 1000 is high, at least 500 is mid, else low.
HIGH_VALUE_MIN = 1000
MID_VALUE_MIN = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def available_quantity(on_hand: Column | str, reserved: Column | str) -> Column:
    """On hand minus reserved, a NULL reservation counting as 0; may be negative."""
    return _col(on_hand) - F.coalesce(_col(reserved), F.lit(0))


def low_stock_flag(on_hand: Column | str, reorder_point: Column | str) -> Column:
    """On hand at or below the reorder point; false when the point is unknown."""
    return F.coalesce(_col(on_hand) <= _col(reorder_point), F.lit(False))


def stock_status(available: Column | str, is_low: Column | str) -> Column:
    """out_of_stock when nothing is available, else low_stock when flagged, else in_stock."""
    return (
        F.when(_col(available) == 0, F.lit("out_of_stock"))
        .when(_col(is_low), F.lit("low_stock"))
        .otherwise(F.lit("in_stock"))
    )


def customer_tier(spent: Column | str) -> Column:
    """high_value, mid_value or low_value by total spend; unknown spend is low_value."""
    s = _col(spent)
    return (
        F.when(s >= HIGH_VALUE_MIN, F.lit("high_value"))
        .when(s >= MID_VALUE_MIN, F.lit("mid_value"))
        .otherwise(F.lit("low_value"))
    )


def days_between(start: Column | str, as_of: dt.date | str) -> Column:
    """Whole days from a start date to the as-of date (a parameter, not the wall clock)."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return F.datediff(F.lit(day), _col(start))


def ltv_score(avg_value: Column | str, orders: Column | str) -> Column:
    """Lifetime-value score: the (already rounded) average times the order count, 2 places."""
    return F.round(_col(avg_value) * _col(orders), 2)


def percent(part: Column | str, total: Column | str, otherwise: Column | None = None) -> Column:
    """part / total x 100 rounded half up to 2 places, as a double.

    When the total is not positive the result is ``otherwise`` (0 by default).
    The rounding is done once, on whole numbers.
    """
    p = _col(part).cast("decimal(20,0)")
    t = _col(total).cast("decimal(20,0)")
    hundredths = F.call_function("div", F.lit(20000) * p + t, F.lit(2) * t)
    value = hundredths.cast("double") / 100
    fallback = F.lit(0.0) if otherwise is None else otherwise
    return F.when(_col(total) > 0, value).otherwise(fallback)


def whole_mean(value: Column | str) -> Column:
    """Aggregate: the mean of whole numbers, rounded half away from zero once, as a double."""
    v = _col(value)
    return rounded_ratio(F.sum(v), F.count(v)).cast("double")


def rounded_ratio(total: Column, count: Column) -> Column:
    """A whole total divided by a count, rounded half away from zero once; NULL when the count is 0."""
    t, n = total.cast("decimal(38,0)"), count.cast("decimal(20,0)")
    size = F.call_function("div", F.lit(2) * F.abs(t) + n, F.lit(2) * n)
    return F.when(n > 0, F.sign(t).cast("bigint") * size)


def money_mean(total: Column | str, count: Column | str, dtype: str) -> Column:
    """A sum of money divided by a count, rounded half away from zero once, to 2 places."""
    return (rounded_ratio(_col(total) * 100, _col(count)).cast("decimal(20,0)") / 100).cast(dtype)


def visitor_id(customer_id: Column | str, anonymous_id: Column | str) -> Column:
    """The visitor behind a click: the customer when known, else the anonymous id."""
    return F.coalesce(_col(customer_id), _col(anonymous_id))
