"""Bronze, silver and gold kept up to date from newly landed files.

Every run reads only files that no earlier run has read. New events go to bronze and are merged into
silver. Gold is kept as sums and counts: for each key that a batch touches, the old rows' share is
taken off and the new rows' share is added, so untouched keys are never recomputed. Whatever the
number, size and order of batches, the tables equal those built at once from all events.

All tables of an entity are written by one stream, and a batch that is repeated after a failure
replaces what its first attempt wrote. Customer values are completed when they are read, because
profiles and the date that tenure is counted to change without new orders.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.functions import utc_date
from orderflow.operators import revenue_lines, stamp_layer, union_all
from orderflow.plans import gold, marts, quality, silver
from orderflow.plans.refresh import DataCheckError
from orderflow.sources.landing import with_lineage
from orderflow.sources.schemas import BY_TOPIC, ENTITIES, Entity
from orderflow.sources.tables import path_exists
from orderflow.streaming.batches import last_commit, read_batches, write_batch
from orderflow.streaming.bronze import LINEAGE
from orderflow.streaming.silver_upserts import KEYS, newest_versions, silver_rows, silver_table
from orderflow.streaming.upserts import UpsertTable

SILVER = ("orders", "payments", "customers", "inventory")


def _customer_days(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer and day (and ``by``): orders, spend and lines that count as revenue."""
    dated = revenue_lines(lines).withColumn("day", utc_date("event_time"))
    per_order = dated.groupBy("customer_id", "day", "order_id", *by).agg(F.sum("line_total").alias("spent"), F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("customer_id", "day", *by).agg(F.count(F.lit(1)).alias("orders"), F.sum("spent").alias("spent"), F.sum("lines").alias("lines"))


# Sums behind each gold table: the silver table they come from, their keys, and how they are computed.
SUMS: dict[str, tuple[str, list[str], Callable[..., DataFrame]]] = {
    "daily_revenue": ("orders", ["order_date"], lambda lines, by=(): gold.daily_sums(lines, once_per_order=True, by=by)),
    "top_products": ("orders", list(gold.PRODUCT), gold.product_sums),
    "customer_ltv": ("orders", ["customer_id", "day"], _customer_days),
    "payment_summary": ("payments", ["payment_method", "gateway"], gold.payment_sums),
}
#: The silver columns that the sums are made of.
SUMMED = {
    "orders": ("order_id", "event_time", "customer_id", "status", "subtotal", "tax", "shipping_cost", *silver.ORDER_LINE),
    "payments": ("payment_id", "payment_method", "payment_status", "amount", "gateway", "processing_time_ms"),
}
#: A group without any of these is gone.
SIZES = {"daily_revenue": "orders", "top_products": "orders", "customer_ltv": "orders", "payment_summary": "transactions"}


def _added_up(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: the sum of all changes per key, in types that further sums don't widen."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [f for f in rows.schema.fields if f.name not in keys]
        types = {f.name: "decimal(38,2)" if f.dataType.typeName() == "decimal" else "bigint" for f in values}
        return rows.groupBy(*keys).agg(*[F.sum(name).cast(dtype).alias(name) for name, dtype in types.items()])

    return merge


class IncrementalTables:
    """All tables under one root, as of the last batch that each stream has committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def checkpoint(self, entity: Entity) -> str:
        return f"{self.root}/checkpoints/{entity.name}"

    def silver(self, name: str) -> UpsertTable:
        return silver_table(self.spark, name, f"{self.root}/silver/{name}")

    def sums(self, name: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.root}/gold/{name}", _added_up(SUMS[name][1]))

    def update(self, entity: Entity, events: DataFrame, batch_id: int) -> None:
        """Bring every table of an entity up to date with one batch of its events."""
        bronze = f"{self.root}/bronze/{entity.bronze_table}"
        write_batch(events, bronze, batch_id)
        if entity.name not in SILVER:
            return
        # lineage differs from run to run, and must not decide between two versions of a key
        stored = self.spark.read.schema(entity.schema).parquet(f"{bronze}/batch_id={batch_id}")
        table = self.silver(entity.name)
        table.write_batch(newest_versions(entity.name)(stored, batch_id), batch_id)
        if entity.name not in SUMMED:
            return
        changed = silver_rows(entity.name, table.changes(batch_id, KEYS[entity.name]), "_sign").select(*SUMMED[entity.name], "_sign")
        names = [name for name, (source, *_) in SUMS.items() if source == entity.name]
        if len(names) > 1:
            changed.persist()
        try:
            for name in names:
                _, keys, sums_of = SUMS[name]
                target = self.sums(name)
                target.write_batch(target.merge(_signed(sums_of(changed, by=["_sign"]), keys)), batch_id)
        finally:
            changed.unpersist()

    def _upto(self, entity_name: str) -> int:
        return last_commit(self.spark, self.checkpoint(next(e for e in ENTITIES if e.name == entity_name)))

    def read_bronze(self, entity: Entity) -> DataFrame:
        schema = StructType([*entity.schema.fields, *LINEAGE])
        return read_batches(self.spark, f"{self.root}/bronze/{entity.bronze_table}", schema, self._upto(entity.name))

    def read_silver(self, name: str) -> DataFrame:
        """A silver table, with the rules of the corrected batch tables."""
        rows = self.silver(name).read(self._upto(name))
        if rows is None:
            entity = next(e for e in ENTITIES if e.name == name)
            rows = newest_versions(name)(self.spark.createDataFrame([], entity.schema), 0)
        return stamp_layer(silver_rows(name, rows), silver.SILVER_STAMP)

    def read_gold(self, name: str, as_of: dt.date = gold.AS_OF) -> DataFrame:
        """A gold table; ``as_of`` is the date that customers' tenure is counted to."""
        source, _, sums_of = SUMS[name]
        sums = self.sums(name).read(self._upto(source))
        sums = sums_of(self.read_silver(source)) if sums is None else sums.where(F.col(SIZES[name]) > 0)
        if name == "customer_ltv":
            dated = sums.withColumns({"first_day": F.col("day"), "last_day": F.col("day")})
            return gold.customer_ltv_of(dated, self.read_silver("customers"), as_of, per_order_average=True)
        finish = {"daily_revenue": gold.daily_revenue_of, "top_products": gold.top_products_of, "payment_summary": gold.payment_summary_of}
        return finish[name](sums)


def _signed(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of new rows as they are, and those of replaced rows to be taken off."""
    values = [c for c in sums.columns if c not in (*keys, "_sign")]
    return sums.select(*keys, *[F.when(F.col("_sign") == 1, F.col(c)).otherwise(-F.col(c)).alias(c) for c in values])


def start_update(tables: IncrementalTables, entity: Entity, landing: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Load the files landed for a topic since the last run, and stop."""
    reader = tables.spark.readStream.schema(entity.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = with_lineage(reader.json(landing), entity.topic)
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: tables.update(entity, batch, batch_id))
    return writer.option("checkpointLocation", tables.checkpoint(entity)).trigger(availableNow=True).start()


def refresh_new_files(spark: SparkSession, landing_root: str, root: str, files_per_batch: int | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Bring all tables under ``root`` up to date with ``<landing_root>/<topic>``; the check report.

    The topics are loaded side by side. Topics without a folder are left out. The not-null and unique
    checks then run over the silver tables. Their report is stored under ``quality_reports``, one folder
    per run, and a failing check raises ``DataCheckError``.
    """
    tables = IncrementalTables(spark, root)
    landed = {topic: f"{landing_root.rstrip('/')}/{topic}" for topic in BY_TOPIC}
    queries = [start_update(tables, BY_TOPIC[topic], path, files_per_batch) for topic, path in landed.items() if path_exists(spark, path)]
    for query in queries:
        query.awaitTermination()
    models = {"orders": marts.stg_orders, "payments": marts.stg_payments, "customers": marts.stg_customers, "inventory": marts.stg_inventory}
    checked = {f"stg_{name}": model(tables.read_silver(name)) for name, model in models.items()}
    # two checks go over these tables: versions are compared once, and the few columns kept on disk, not in the tasks' memory
    twice = [name for name in checked if name in dict(quality.UNIQUE_CHECKS)]
    checked |= {name: checked[name].select(*quality.checked_columns(name)).persist(StorageLevel.DISK_ONLY) for name in twice}
    path = f"{tables.root}/quality_reports/run={uuid.uuid4().hex}"
    try:
        quality.quality_report(checked).coalesce(1).write.parquet(path)
    finally:
        for name in twice:
            checked[name].unpersist()
    report = spark.read.parquet(path)
    failed = [tuple(row) for row in report.where("not passed").select("model", "column_name", "check").collect()] if raise_on_failure else []
    if failed:
        raise DataCheckError(failed)
    return report


# Tables in the summary, and the column of each that is added up as a control.
CONTROLS = {
    "silver_orders_corrected": "line_total",
    "silver_payments": "amount",
    "silver_customers_corrected": None,
    "silver_inventory": "quantity_on_hand",
    "gold_daily_revenue_corrected": "total_revenue",
    "gold_top_products_corrected": "total_revenue",
    "gold_customer_ltv_corrected": "total_spent",
    "gold_payment_summary": "total_amount",
}


def summary(tables: IncrementalTables, as_of: dt.date = gold.AS_OF) -> DataFrame:
    """Rows and control total of every table."""
    frames = [(f"bronze_{e.bronze_table}", tables.read_bronze(e), None) for e in ENTITIES]
    for name, control in CONTROLS.items():
        layer, _, table = name.removesuffix("_corrected").partition("_")
        frames.append((name, tables.read_silver(table) if layer == "silver" else tables.read_gold(table, as_of), control))
    total = lambda c: (F.sum(c) if c else F.lit(None)).cast("decimal(38,2)").alias("control_total")
    return union_all([rows.agg(F.count(F.lit(1)).alias("row_count"), total(control)).select(F.lit(name).alias("table_name"), "row_count", "control_total") for name, rows, control in frames])
