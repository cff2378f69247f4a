"""Keeping a keyed table current from a stream, by merging each micro-batch into it.

The table is a compacted base plus a log of micro-batch changes:

- each micro-batch is reduced to its newest version per key and written to
  ``<table>/log/batch=<id>``; the cost of a batch grows with the batch, not the table;
- every ``compact_every`` batches the base and the log up to that batch are merged into
  a new base ``<table>/base/v=<id>``;
- reading merges the newest base with the later log entries, keeping the largest
  ``_version`` per key (older versions change nothing).

A batch replayed after a restart rewrites the same log folder with the same rows, and
compaction is a pure function of the folders up to its batch id, so replays and repeated
rows never add rows. Folders count only once Spark's success marker is present.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import latest_per_key

Merge = Callable[[DataFrame], DataFrame]


def newest_per_key(keys: Sequence[str]) -> Merge:
    """Merge rule: keep the row with the largest ``_version`` per key.

    A batch holds a key once, so sorting rows before the shuffle would drop next to none.
    """

    def merge(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.repartition(*keys), list(keys), [F.desc("_version")], settle_ties=False)

    return merge


class UpsertTable:
    """A keyed table kept as a compacted base plus a log of micro-batch changes."""

    def __init__(self, spark: SparkSession, path: str, merge: Merge, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(conf), jvm

    def _complete(self, part: str, prefix: str) -> list[int]:
        """Ids of complete folders ``<table>/<part>/<prefix><id>``, ascending."""
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        if not fs.exists(folder):
            return []
        ids = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(prefix) :]))
        return sorted(ids)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's versioned rows; compact on every ``compact_every``-th batch."""
        rows.write.mode("overwrite").parquet(f"{self.path}/log/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _paths(self, upto: int | None, before: int | None = None) -> list[str]:
        """Folders that make up the table as of batch ``upto``, from a base older than ``before``."""
        bases = [i for i in self._complete("base", "v=") if (upto is None or i <= upto) and (before is None or i < before)]
        base = bases[-1] if bases else None
        paths = [f"{self.path}/base/v={base}"] if base is not None else []
        for i in self._complete("log", "batch="):
            if (base is None or i > base) and (upto is None or i <= upto):
                paths.append(f"{self.path}/log/batch={i}")
        return paths

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The current table (as of batch ``upto`` when given), with its ``_version`` column."""
        paths = self._paths(upto)
        return self.merge(self.spark.read.parquet(*paths)) if paths else None

    def changes(self, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """What a batch changed in a table of newest versions: its new rows, with ``_sign`` 1, and those that they replaced, with -1.

        Old and new versions meet in one shuffle, and only for keys of the batch. Rows of the batch that
        are no newer than the stored ones changed nothing and are left out. The first batch replaces
        nothing, so its rows are only brought together by key.
        """
        log = f"/log/batch={batch_id}"
        paths = self._paths(batch_id, before=batch_id)
        rows = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return rows.dropna(subset=list(keys)).repartition(*keys).withColumn("_sign", F.lit(1))
        tagged = rows.withColumn("_new", F.col("_metadata.file_path").contains(f"{log}/"))
        touched = self.spark.read.parquet(f"{self.path}{log}").select(*keys)
        w = Window.partitionBy(*keys).orderBy(F.desc("_version"), "_new")
        ranked = tagged.join(touched, list(keys), "left_semi").withColumns({"_rank": F.row_number().over(w), "_follows_new": F.lag("_new").over(w)})
        sign = F.when((F.col("_rank") == 1) & F.col("_new"), 1).when((F.col("_rank") == 2) & F.col("_follows_new"), -1)
        return ranked.withColumn("_sign", sign).where(F.col("_sign").isNotNull()).drop("_new", "_rank", "_follows_new")

    def compact(self, batch_id: int) -> None:
        """Fold the base and the log up to ``batch_id`` into a new base.

        A repeated batch starts from the older base again, never from the one that it replaces.
        """
        paths = self._paths(batch_id, before=batch_id)
        if paths:
            self.merge(self.spark.read.parquet(*paths)).write.mode("overwrite").parquet(f"{self.path}/base/v={batch_id}")


def upsert_stream(
    stream: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame],
    available_now: bool = True,
    trigger_seconds: int = 10,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that records every micro-batch's newest versions in ``table``.

    ``prepare`` turns a micro-batch (and its id) into versioned rows, one version per key.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(prepare(batch, batch_id), batch_id)

    writer = (
        stream.writeStream.foreachBatch(record)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
