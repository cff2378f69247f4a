"""Inactivity-gap sessions that stay distributed when one visitor is very active.

A session is a maximal run of one visitor's events, in time order, where each event
follows the previous one by at most ``gap``. A plain window per visitor would sort a
very active visitor's whole history in one task, so the work is split in two:

1. Events are cut into time buckets exactly ``gap`` wide. Two events in one bucket are
   less than ``gap`` apart, so each (visitor, bucket) lies inside one session and is
   summarised by a grouped aggregate (first and last time, counts), combined map-side.
2. A bucket continues the previous one when that is the bucket just before it and the
   gap between its first event and the previous bucket's last event is at most
   ``gap``. This runs as a window over the per-bucket rows of each visitor, at most
   one row per bucket: a number fixed by the time span, not by the data volume. A
   running count of the buckets that start a session numbers the sessions, and the
   bucket rows are merged per session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    visitor: str,
    ts: str,
    counts: Mapping[str, Column],
    gap_seconds: int = 1800,
) -> DataFrame:
    """One row per session: visitor, session_start, session_end, events and the named counts.

    ``counts`` maps an output name to a boolean Column evaluated per event; the
    session's value is the number of its events where it holds. Rows with a NULL
    visitor or time must be removed by the caller.
    """
    gap_us = gap_seconds * 1_000_000
    names = list(counts)
    base = events.select(
        F.col(visitor).alias("_v"),
        F.col(ts).alias("_ts"),
        *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in counts.items()],
    ).withColumn("_bucket", F.floor(F.unix_micros("_ts") / F.lit(gap_us)))

    # 1. one summary row per (visitor, bucket)
    buckets = base.groupBy("_v", "_bucket").agg(
        F.min("_ts").alias("_start"),
        F.max("_ts").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        *[F.sum(n).alias(n) for n in names],
    )

    # 2. chain consecutive buckets into sessions
    w = Window.partitionBy("_v").orderBy("_bucket")
    continues = (F.lag("_bucket").over(w) == F.col("_bucket") - 1) & (
        (F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(w))) <= gap_us
    )
    starts = buckets.withColumn("_starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn(
        "_session", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = numbered.groupBy("_v", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        *[F.sum(n).cast("bigint").alias(n) for n in names],
    )
    return merged.select(F.col("_v").alias(visitor), "session_start", "session_end", "events", *names)
