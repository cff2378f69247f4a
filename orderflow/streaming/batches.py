"""Tables written by a stream, one folder per micro-batch.

A stream that writes several tables from one micro-batch can be stopped between them. Each table
therefore has a folder ``batch_id=<n>`` per micro-batch, which a repeated micro-batch replaces, and
readers leave out micro-batches that the stream's checkpoint doesn't list as committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderflow.sources.tables import path_exists


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store a micro-batch's rows, in place of those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def last_commit(spark: SparkSession, checkpoint: str) -> int:
    """The newest micro-batch that a stream has finished, -1 if there is none."""
    folder = f"{checkpoint.rstrip('/')}/commits"
    if not path_exists(spark, folder):
        return -1
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def read_batches(spark: SparkSession, table: str, schema: StructType, upto: int) -> DataFrame:
    """The rows of a table up to and with micro-batch ``upto``; empty if nothing was written."""
    if upto < 0 or not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    with_batch = StructType([*schema.fields]).add("batch_id", LongType())
    return spark.read.schema(with_batch).parquet(table).where(F.col("batch_id") <= upto).drop("batch_id")
