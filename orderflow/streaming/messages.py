"""Event rows <-> keyed topic messages.

Works on batch and streaming DataFrames alike: the encoding is one ``to_json`` per
row and the decoding one ``from_json`` with the entity's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.schemas import Entity

# Write every field, NULLs as JSON null, so a round trip restores the row exactly.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_events(events: DataFrame, entity: Entity) -> DataFrame:
    """One (topic, msg_key, msg_value) message per row; the value holds every column."""
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]), JSON_OPTIONS)
    return events.select(
        F.lit(entity.topic).alias("topic"),
        F.col(entity.key).cast("string").alias("msg_key"),
        value.alias("msg_value"),
    )


def decode_events(messages: DataFrame, entity: Entity, value: str = "msg_value") -> DataFrame:
    """Message values of one topic back into typed event rows (bad JSON gives NULL fields)."""
    parsed = F.from_json(F.col(value), entity.schema)
    return messages.filter(F.col("topic") == entity.topic).select(parsed.alias("_e")).select("_e.*")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (topic, partition, offset, key, value, timestamp) as topic messages."""
    return records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encoded messages in the layout a Kafka sink writes: topic, key and value."""
    return messages.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def read_topics(spark, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the event topics as a stream of topic messages.

    Needs Spark's Kafka connector on the classpath; the rest of the streaming jobs take
    the resulting DataFrame exactly like a file-backed message stream.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_kafka_records(records)
