"""Row filters and reshaping steps of the silver layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order statuses that count as revenue.
REVENUE_STATUSES = ("confirmed", "processing", "shipped", "delivered")

# The fields of one order item, in their stored order.
ITEM_FIELDS = ("product_id", "product_name", "category", "unit_price", "quantity", "discount", "line_total")

ADDRESS_FIELDS = ("street", "city", "state", "zip_code", "country")


def require_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL (empty strings pass)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def require_range(df: DataFrame, positive: Iterable[str] = (), non_negative: Iterable[str] = ()) -> DataFrame:
    """Keep rows whose listed columns are > 0 (positive) or >= 0 (non_negative); NULL fails."""
    cond = F.lit(True)
    for c in positive:
        cond = cond & (F.col(c) > 0)
    for c in non_negative:
        cond = cond & (F.col(c) >= 0)
    return df.filter(F.coalesce(cond, F.lit(False)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types leniently: a value that does not fit becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def normalize_text(df: DataFrame, lower: Iterable[str] = (), trim: Iterable[str] = ()) -> DataFrame:
    """Codes and emails: lower case with spaces trimmed (``lower``); names: spaces trimmed (``trim``)."""
    changes = {c: F.lower(F.trim(F.col(c))) for c in lower}
    changes.update({c: F.trim(F.col(c)) for c in trim})
    return df.withColumns(changes)


def flatten_struct(df: DataFrame, col: str, prefix: str, fields: Iterable[str] = ADDRESS_FIELDS) -> DataFrame:
    """Replace a struct column by one prefixed column per field (NULL struct -> NULL fields)."""
    new_cols = {f"{prefix}{f}": F.col(col).getField(f) for f in fields}
    return df.withColumns(new_cols).drop(col)


def explode_items(df: DataFrame, items: str = "items", position: str | None = None) -> DataFrame:
    """One row per array element with its fields as columns; NULL or empty arrays drop the row.

    ``position`` names a column that receives the element's 0-based position.
    """
    pos = position or "_item_pos"
    exploded = df.select("*", F.posexplode(items).alias(pos, "_item")).drop(items)
    out = exploded.select(
        *[c for c in exploded.columns if c != "_item"],
        *[F.col("_item").getField(f).alias(f) for f in ITEM_FIELDS],
    )
    return out if position else out.drop(pos)


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULL by a constant, per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_layer(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the layer's processing-time column (``_silver_timestamp`` etc.)."""
    value: Column = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn(name, value)


def revenue_lines(lines: DataFrame, status: str = "status") -> DataFrame:
    """Keep order lines whose (normalised) status counts as revenue."""
    return lines.filter(F.col(status).isin(*REVENUE_STATUSES))
