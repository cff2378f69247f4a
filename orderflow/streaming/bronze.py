"""Topic messages into typed bronze tables.

Messages are first landed as JSON files, unchanged. A second stream loads the landed files: every
message goes to the bronze table of its topic, or to the rejected messages if it can't be read.
Both streams go on where they stopped, and no message is lost or loaded twice (see ``batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from orderflow.functions.documents import json_object, typed_value
from orderflow.operators import union_all
from orderflow.sources.schemas import BY_TOPIC, ENTITIES, TOPIC_MESSAGE, Entity
from orderflow.streaming.batches import last_commit, read_batches, write_batch
from orderflow.streaming.landing import MESSAGE_FIELDS, land_stream

REJECTED = "rejected"
POSITION = [StructField("msg_partition", IntegerType()), StructField("msg_offset", LongType())]
LINEAGE = [StructField("_ingestion_timestamp", TimestampType()), StructField("_source_topic", StringType()), StructField("_source_file", StringType())]
REJECTED_FIELDS = [StructField(name, StringType()) for name in ("msg_key", "msg_value", "event_time", "reason")]
# The field that holds the money of an event.
AMOUNTS = {"orders": "order_total", "payments": "amount"}


def bronze_schema(table: str) -> StructType:
    """Columns of a bronze table: place in the topic, the event's declared fields, lineage."""
    fields = {e.bronze_table: e.schema.fields for e in ENTITIES} | {REJECTED: REJECTED_FIELDS}
    return StructType([*POSITION, *fields[table], *LINEAGE])


def landed_messages(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the messages that ``land_stream`` has landed, with the file that each came in."""
    reader = spark.readStream.schema(StructType([f for f in TOPIC_MESSAGE.fields if f.name in MESSAGE_FIELDS]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing).select(*MESSAGE_FIELDS, F.col("_metadata.file_path").alias("_source_file"))


def typed_events(messages: DataFrame, entity: Entity) -> DataFrame:
    """The readable messages of one topic as rows of its bronze table."""
    events = messages.where(F.col("topic") == entity.topic).withColumn("_event", json_object("msg_value")).where("_event is not null")
    fields = [typed_value(F.try_variant_get("_event", f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in entity.schema.fields]
    return events.select("msg_partition", "msg_offset", *fields, *_lineage())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages without a table: unknown topic, no value, or a value that isn't one JSON object."""
    event = json_object("msg_value")
    known = F.coalesce(F.col("topic").isin(*BY_TOPIC), F.lit(False))
    reason = F.when(~known, "unknown topic").when(F.col("msg_value").isNull(), "no value").when(event.isNull(), "not one JSON object")
    event_time = typed_value(F.try_variant_get(event, "$.event_time", "variant"), StringType())
    rows = messages.select("msg_partition", "msg_offset", "msg_key", "msg_value", event_time.alias("event_time"), reason.alias("reason"), *_lineage())
    return rows.where("reason is not null")


def _lineage():
    return [F.current_timestamp().alias("_ingestion_timestamp"), F.col("topic").alias("_source_topic"), "_source_file"]


def start_bronze_load(messages: DataFrame, root: str, checkpoint: str, every_seconds: int | None = None) -> StreamingQuery:
    """Load landed messages into the six tables under ``root``.

    Stops when all messages landed so far are loaded, or with ``every_seconds`` goes on, looking
    for new ones that often.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for entity in ENTITIES:
                write_batch(typed_events(batch, entity), f"{root}/{entity.bronze_table}", batch_id)
            write_batch(rejected_messages(batch), f"{root}/{REJECTED}", batch_id)
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": f"{every_seconds} seconds"} if every_seconds else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_bronze(spark: SparkSession, root: str, table: str, checkpoint: str) -> DataFrame:
    """One of the six tables, as far as the load has committed it."""
    return read_batches(spark, f"{root}/{table}", bronze_schema(table), last_commit(spark, checkpoint))


def loaded_messages(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    """Every loaded message with its table, the id and time of its event, and its amount."""
    frames = []
    for table in [*(e.bronze_table for e in ENTITIES), REJECTED]:
        entity = next((e for e in ENTITIES if e.bronze_table == table), None)
        amount = F.col(AMOUNTS[table]) if table in AMOUNTS else F.lit(None)
        frames.append(
            read_bronze(spark, root, table, checkpoint).select(
                F.col("_source_topic").alias("topic"),
                "msg_partition",
                "msg_offset",
                F.lit(table).alias("table_name"),
                (F.col(entity.id_field) if entity else F.lit(None).cast("string")).alias("entity_id"),
                "event_time",
                amount.cast("double").alias("amount"),
            )
        )
    return union_all(frames)


def messages_to_bronze(spark: SparkSession, messages: DataFrame, root: str, every_seconds: int | None = None, records_per_file: int = 1_000_000, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Land a stream of messages under ``<root>/landing`` and load it into ``<root>/bronze``.

    Catches up and stops; with ``every_seconds`` both streams then go on, and are returned.
    """

    def land(seconds: int | None) -> StreamingQuery:
        return land_stream(messages, f"{root}/landing", f"{root}/checkpoints/landing", records_per_file, seconds or 0, available_now=not seconds)

    def load(seconds: int | None) -> StreamingQuery:
        return start_bronze_load(landed_messages(spark, f"{root}/landing", files_per_batch), f"{root}/bronze", f"{root}/checkpoints/bronze", seconds)

    land(None).awaitTermination()
    load(None).awaitTermination()
    return [land(every_seconds), load(every_seconds)] if every_seconds else []
