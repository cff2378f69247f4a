"""Ordered reports: top-k and full rankings with a stable tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` is planned as a take-ordered step: every partition keeps its
    own k best rows and only those reach the final merge, so k bounds the memory.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with a 1-based rank by ``order``; meant for small summary tables."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group by ``order`` with a 1-based rank; cut down before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
