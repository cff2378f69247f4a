"""Newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    settle_ties: bool = True,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give ``F.desc_nulls_last(ts)`` etc.).

    With ``settle_ties`` the order ends with a hash of the whole row, so rows that tie
    on every ordering column still resolve the same way in every run, batch or stream.
    Exact copies tie completely and are interchangeable.

    Spark plans ``row_number() == 1`` as a group limit that runs before the shuffle,
    so a key with very many versions is reduced on the map side.
    """
    ordering = list(order)
    if settle_ties:
        ordering.append(F.xxhash64(*[F.col(c) for c in df.columns]).desc())
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
