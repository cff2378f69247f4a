"""Typed values from raw event fields.

Money is held as ``decimal(10,2)``: a double is rounded half up from its shortest
decimal form, and a value too large for the type becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
FRACTION = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Double amount -> decimal(10,2), half up; overflow gives NULL."""
    return _col(c).try_cast(MONEY)


def fraction(c: Column | str) -> Column:
    """Discount fraction -> decimal(5,2), half up; overflow gives NULL."""
    return _col(c).try_cast(FRACTION)


def count_int(c: Column | str) -> Column:
    """Bigint count -> int; out of range gives NULL."""
    return _col(c).try_cast("int")


def space_trim(c: Column | str) -> Column:
    """Trim leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(_col(c))


def code_text(c: Column | str) -> Column:
    """Enum-like text as compared downstream: lower case, spaces trimmed."""
    return F.lower(F.trim(_col(c)))
