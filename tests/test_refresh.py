"""The full refresh from landed JSON files, and bronze ingest edge cases.

The landing zone is written here from the small test tables, one JSON-lines folder
per topic, as a connector would land them.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.plans.refresh import DataCheckError, refresh_all
from orderflow.sources.schemas import ENTITIES
from orderflow.sources.tables import TableStore, read_table
from tests.conftest import data_dir


def _land(spark, scratch, scale, skip=()):
    root = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    for e in ENTITIES:
        if e.topic in skip:
            continue
        rows = read_table(spark, data_dir(scale), e.table)
        rows.write.options(ignoreNullFields="false").json(f"{root}/{e.topic}")
    return root


@pytest.mark.parametrize("mode", ["compat", "corrected"])
def test_refresh_builds_every_layer_and_reports_checks(spark, scratch, mode):
    root = _land(spark, scratch, "sf0.01")
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    report = refresh_all(spark, root, store, mode=mode, raise_on_failure=False)
    assert report.count() == 17
    for layer, name in [("silver", "orders"), ("gold", "daily_revenue"), ("marts", "fct_orders"), ("marts", "revenue_daily")]:
        assert store.read(layer, name).count() > 0
    failed = {(r["model"], r["column_name"]) for r in report.filter(~F.col("passed")).collect()}
    # orders with unreadable event times form a NULL-date row in the daily mart
    assert failed == {("revenue_daily", "order_date")}
    with pytest.raises(DataCheckError):
        refresh_all(spark, root, store, mode=mode)


def test_second_refresh_gives_same_tables(spark, scratch):
    root = _land(spark, scratch, "sf0.001")
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    tables = [("silver", "orders"), ("gold", "daily_revenue"), ("gold", "customer_ltv"), ("marts", "fct_orders"), ("marts", "dim_customers")]

    def snapshot():
        out = {}
        for layer, name in tables:
            df = store.read(layer, name)
            keep = [c for c in df.columns if not c.startswith("_")]
            out[(layer, name)] = sorted(map(repr, df.select(*keep).collect()))
        return out

    refresh_all(spark, root, store, raise_on_failure=False)
    first = snapshot()
    refresh_all(spark, root, store, raise_on_failure=False)
    assert snapshot() == first


@pytest.mark.parametrize("mode", ["compat", "corrected"])
def test_stored_order_lines_are_not_moved_again(spark, scratch, mode):
    root = _land(spark, scratch, "sf0.001")
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    refresh_all(spark, root, store, mode=mode, raise_on_failure=False)
    moved = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(order_id")
    lines = spark.table("silver.orders")
    assert moved(lines.groupBy("order_id").count()) == 0
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # payments alone are moved to the lines
        assert moved(lines.join(store.read("silver", "payments"), "order_id", "left")) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_layers_are_created_and_listed(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    store.overwrite(spark.range(3), "gold", f"probe_{uuid.uuid4().hex[:8]}")
    listed = store.ensure_layers().collect()
    assert {r["namespace"] for r in listed} <= {"bronze", "silver", "gold", "marts"}
    assert any(r["namespace"] == "gold" and r["tableName"].startswith("probe_") for r in listed)
    assert {d.name for d in spark.catalog.listDatabases()} >= {"bronze", "silver", "gold", "marts"}


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    store.overwrite(spark.range(5).withColumn("a", F.lit("x")), "silver", "probe")
    back = store.overwrite(spark.range(2).select(F.col("id").alias("b")), "silver", "probe")
    assert back.columns == ["b"] and back.count() == 2
    assert spark.table("silver.probe").columns == ["b"]


def test_register_path_points_at_existing_files_only(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, f"wh-{uuid.uuid4().hex}"))
    parts = spark.range(4).withColumn("even", (F.col("id") % 2 == 0).cast("string"))
    store.overwrite(parts, "bronze", "probe_parts", partition_by=["even"])
    base = store.path("bronze", "probe_parts")
    assert store.register_path("bronze", "probe_even", f"{base}/even=true")
    assert spark.table("bronze.probe_even").count() == 2
    store.overwrite(parts.filter("id % 2 = 1"), "bronze", "probe_parts", partition_by=["even"])
    assert not store.register_path("bronze", "probe_even", f"{base}/even=true")
    assert not spark.catalog.tableExists("bronze.probe_even")
