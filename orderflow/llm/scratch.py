"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderflow.sources.tables import checkpoint_root


def scratch_path(spark, name: str) -> str:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    This cuts the lineage: later steps don't recompute the rows, also when executors are
    lost. The files stay in the checkpoint folder, whose owner clears it after the job.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
