"""Reusable data checks: NULL counts and repeated values, one pass per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns (matched by name)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_count_report(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows, passed).

    All columns are counted in a single aggregate over the table, then unpivoted,
    so checking many columns costs one scan and no shuffle of rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "null_rows")
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def repeated_value_report(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, repeated_values, rows_in_repeats, passed) for one column.

    repeated_values counts distinct non-NULL values held by more than one row. The
    per-value counts are combined on the map side, so a very frequent value does not
    concentrate rows in one task.
    """
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    repeats = per_value.filter(F.col("n") > 1)
    summary = repeats.agg(
        F.count(F.lit(1)).alias("repeated_values"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in_repeats"),
    )
    return summary.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("repeated_values").cast("bigint"),
        F.col("rows_in_repeats").cast("bigint"),
        (F.col("repeated_values") == 0).alias("passed"),
    )
