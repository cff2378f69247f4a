"""Streaming landing and incremental ingest.

Raw messages are appended to JSON files per topic (optionally per event date) by a
file sink whose checkpoint and commit log make every message land exactly once,
whatever the restarts. Incremental ingest is a file-source stream with a declared
schema: its checkpoint remembers which files were read, so a rerun reads only new
files and a run stopped midway resumes without reading a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from orderflow.functions import iso_instant, utc_date
from orderflow.functions.documents import json_object
from orderflow.sources.landing import with_lineage
from orderflow.sources.schemas import ORDER_EVENT, TOPIC_MESSAGE
from orderflow.sources.tables import is_folder, path_exists

MESSAGE_FIELDS = ("topic", "msg_partition", "msg_offset", "msg_key", "msg_value")
JSON_SINK_OPTIONS = {"ignoreNullFields": "false"}


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>`` as its files appear.

    The table may be a folder of files or one file, and ``name`` may be a pattern for
    files in ``folder``. A table that does not exist is an error, not an empty stream.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder.rstrip('/')}/{name}"
    if is_folder(spark, path):
        return reader.parquet(path)
    if "*" not in name and not path_exists(spark, path):
        raise FileNotFoundError(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _start(writer, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def land_stream(
    messages: DataFrame,
    out_root: str,
    checkpoint: str,
    max_records_per_file: int = 10,
    trigger_seconds: int = 10,
    available_now: bool = False,
) -> StreamingQuery:
    """Append messages as JSON lines under ``<out_root>/topic_dir=<topic>/``.

    Files roll after ``max_records_per_file`` records and at every trigger (the time
    roll). The sink's commit log lets readers see only completed batches.
    """
    rows = messages.select(*MESSAGE_FIELDS, F.col("topic").alias("topic_dir"))
    writer = (
        rows.writeStream.format("json")
        .options(**JSON_SINK_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("checkpointLocation", checkpoint)
        .option("path", out_root)
        .partitionBy("topic_dir")
        .outputMode("append")
    )
    return _start(writer, available_now, trigger_seconds)


def read_landed(spark: SparkSession, out_root: str) -> DataFrame:
    """The landed messages, as committed by the sink."""
    schema = StructType([f for f in TOPIC_MESSAGE.fields if f.name in MESSAGE_FIELDS])
    return spark.read.schema(schema).json(out_root).select(*MESSAGE_FIELDS)


def message_event_date(value: str = "msg_value", fallback: str = "msg_timestamp"):
    """UTC date of the value's event_time, else of the message timestamp."""
    text = F.try_variant_get(json_object(value), "$.event_time", "string")
    return F.coalesce(utc_date(iso_instant(text)), utc_date(F.col(fallback)))


def land_by_date(
    messages: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    writers_per_folder: int = 8,
) -> StreamingQuery:
    """Append messages under ``<out_root>/topic=/year=/month=/day=`` of each event's UTC date.

    Each micro-batch is clustered by folder plus a salt of ``writers_per_folder``
    values: a folder gets at most that many files per batch, and a day holding a large
    share of a batch is still written by several tasks. Bound the batch size with
    ``stream_table(files_per_batch=...)`` when catching up on a backlog.
    """
    day = message_event_date()
    rows = messages.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_value",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )
    salt = F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(writers_per_folder))
    clustered = rows.repartition("topic", "year", "month", "day", salt)
    writer = (
        clustered.writeStream.format("json")
        .options(**JSON_SINK_OPTIONS)
        .option("checkpointLocation", checkpoint)
        .option("path", out_root)
        .partitionBy("topic", "year", "month", "day")
        .outputMode("append")
    )
    return _start(writer, available_now, trigger_seconds)


BY_DATE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_value", StringType()),
        StructField("topic", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)


def read_landed_by_date(spark: SparkSession, out_root: str) -> DataFrame:
    """Date-partitioned landed messages with topic, year, month and day from the folders."""
    landed = spark.read.schema(BY_DATE_SCHEMA).json(out_root)
    return landed.select(
        "topic",
        F.col("msg_partition").cast("int"),
        F.col("msg_offset").cast("bigint"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
        "msg_value",
    )


def ingest_incremental(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema: StructType = ORDER_EVENT,
    topic: str = "ecom.orders",
    files_per_batch: int | None = None,
) -> None:
    """Append the rows of files not ingested before to the bronze table at ``bronze_path``.

    Runs until the files present now are done (``availableNow``) and then stops; call
    it on a schedule. The declared schema means no inference pass over the files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = with_lineage(reader.json(landing_dir), topic)
    query = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
