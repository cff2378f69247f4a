"""As-of lookup: for each probe row, the latest event of the same key at or before it,
within a look-back, without pairing every probe with every event of its key.

Events and probes are cut into time buckets of ``bucket_seconds``:

1. Inside each (key, bucket), events and probes are ordered together and each probe
   carries the latest earlier event forward (a window bounded by one bucket of one
   key, so a very active key is spread over its buckets).
2. For the buckets before, each key keeps only its latest event per bucket (a grouped
   aggregate, combined map-side). A probe looks at the few buckets its look-back
   covers: a fixed fan-out of ``ceil(lookback / bucket)`` rows per probe.
3. The newest candidate within the look-back wins (equal times: the largest value).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_ts: str,
    event_ts: str,
    value: str,
    lookback_seconds: int,
    bucket_seconds: int = 3600,
    probe_id: str = "probe_id",
) -> DataFrame:
    """``probes`` with ``<value>`` and ``<value>_ts`` of the latest event at or before each probe.

    ``probe_id`` must identify probe rows. Events at exactly the probe time count; events
    older than ``lookback_seconds`` do not. Probes without a match get NULLs.
    """
    bucket_us = bucket_seconds * 1_000_000
    look_us = lookback_seconds * 1_000_000

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(bucket_us))

    ev = events.select(F.col(key).alias("_k"), F.col(event_ts).alias("_t"), F.col(value).alias("_val"))
    ev = ev.withColumn("_b", bucket(F.col("_t")))
    pr = probes.select(F.col(probe_id).alias("_pid"), F.col(key).alias("_k"), F.col(probe_ts).alias("_t"))
    pr = pr.withColumn("_b", bucket(F.col("_t")))

    # 1. same bucket: events first at equal times, then carry the latest event forward
    touch = F.struct(F.col("_t").alias("t"), F.col("_val").alias("v"))
    touch_type = ev.select(touch.alias("x")).schema["x"].dataType
    id_type = pr.schema["_pid"].dataType
    both = ev.select(
        "_k", "_b", "_t", F.lit(0).alias("_kind"), F.lit(None).cast(id_type).alias("_pid"), touch.alias("_ev")
    ).unionByName(
        pr.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_pid", F.lit(None).cast(touch_type).alias("_ev"))
    )
    # events at one instant are ordered by value, so equal-time ties resolve the same way every run
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_ev").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = both.withColumn("_cand", F.last("_ev", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    same = same.select("_pid", "_cand")

    # 2. earlier buckets: latest event per (key, bucket), probed by a fixed fan-out
    per_bucket = ev.groupBy("_k", "_b").agg(F.max(touch).alias("_cand"))
    steps = math.ceil(lookback_seconds / bucket_seconds)
    back = pr.select("_pid", "_k", "_t", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_step")).withColumn(
        "_b", bucket(F.col("_t")) - F.col("_step")
    )
    earlier = back.join(per_bucket, ["_k", "_b"], "inner").select("_pid", "_cand")

    # 3. newest candidate within the look-back
    cands = same.unionByName(earlier)
    best = cands.groupBy("_pid").agg(F.max("_cand").alias("_best"))
    joined = probes.join(best, probes[probe_id] == best["_pid"], "left").drop("_pid")
    fresh = (F.unix_micros(F.col(probe_ts)) - F.unix_micros(F.col("_best.t"))) <= look_us
    return joined.select(
        *probes.columns,
        F.when(fresh, F.col("_best.v")).alias(value),
        F.when(fresh, F.col("_best.t")).alias(f"{value}_ts"),
    )
