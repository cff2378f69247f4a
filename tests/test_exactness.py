"""Cases where a second rounding, a second JSON value or one huge amount would change the result."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from orderflow.functions import is_iso_instant, percent, whole_mean
from orderflow.functions.documents import json_object
from orderflow.jobs import batch, streams
from orderflow.plans.quality import reconcile_order_totals
from orderflow.sources.tables import TableStore


def test_percent_rounds_once(spark):
    df = spark.createDataFrame([(1, 20001), (1, 20000), (2, 3), (0, 5), (5, 0)], "p long, t long")
    assert [r[0] for r in df.select(percent("p", "t")).collect()] == [0.0, 0.01, 66.67, 0.0, 0.0]


def test_mean_rounds_once(spark):
    df = spark.range(100_000).select(F.when(F.col("id") < 49_995, 101).otherwise(100).alias("ms"))
    assert df.agg(whole_mean("ms")).first()[0] == 100.0
    assert spark.createDataFrame([(1,), (2,), (None,)], "ms long").agg(whole_mean("ms")).first()[0] == 2.0


def test_only_one_complete_object_counts_as_json(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"b":1}', '{"a":1},{"b":1}', '{"a":1},null', "[1]", "3", '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(json_object("t").isNotNull()).collect()] == [True, True] + [False] * 9


def test_instants_end_with_the_text(spark):
    df = spark.createDataFrame([("2026-01-01T10:00:00Z",), ("2026-01-01T10:00:00Z\n",)], "t string")
    assert [r[0] for r in df.select(is_iso_instant("t")).collect()] == [True, False]


def test_one_huge_order_is_a_mismatch_not_an_error(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/order_events.parquet").limit(3)
    huge = orders.withColumn("order_total", F.lit(1e30)).withColumn(
        "items", F.transform("items", lambda i: i.withField("line_total", F.lit(1e13)).withField("unit_price", F.lit(1e30)))
    )
    assert all(r["total_mismatch"] for r in reconcile_order_totals(huge).collect())


def test_partitioned_tables_have_their_rows_in_the_catalog(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-{uuid.uuid4().hex}")
    store.overwrite(spark.range(6).withColumn("odd", F.col("id") % 2), "bronze", "by_oddness", partition_by=["odd"])
    assert spark.table("bronze.by_oddness").count() == 6


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("land_stream", "topic_messages"),
        ("land_by_date", "topic_messages"),
        ("streaming_contract_quarantine", "topic_messages"),
        ("stream_upsert_silver_orders", "order_events"),
        ("streaming_daily_revenue", "order_events"),
        ("streaming_click_counts", "click_events"),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, scratch, job, table):
    root = f"{scratch}/folder-tables-{uuid.uuid4().hex}"
    spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    run = getattr(streams, job)
    one_file, folder = run(spark, data_dir("sf0.001")), run(spark, root)
    assert folder.count() == one_file.count() > 0


def test_streams_refuse_a_missing_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.land_stream(spark, f"{scratch}/nowhere")
