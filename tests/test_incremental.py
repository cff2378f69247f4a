"""Incremental tables equal a full rebuild, whatever the batches and failures."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.plans import gold, silver
from orderflow.plans.refresh import DataCheckError
from orderflow.sources.schemas import BY_TABLE, ENTITIES
from orderflow.sources.tables import read_table
from orderflow.streaming import incremental, silver_upserts
from orderflow.streaming.incremental import IncrementalTables, refresh_new_files, summary
from orderflow.streaming.upserts import UpsertTable, newest_per_key
from tests.compare import normalise
from tests.conftest import data_dir


def rows(df):
    columns = [c for c in df.columns if not c.startswith("_")]
    return normalise([r.asDict() for r in df.select(*columns).collect()], columns)


def land(events, root, entity, part, parts):
    """Write one part of an event table as landed JSON lines; parts mix old and new versions."""
    some = events.where(F.pmod(F.xxhash64(*events.columns), F.lit(parts)) == part)
    some.write.mode("append").option("ignoreNullFields", "false").json(f"{root}/landing/{entity.topic}")


def test_equals_full_rebuild_after_batches_and_failures(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"incremental-{uuid.uuid4().hex}")
    # fold the logs into a new base in every second batch
    monkeypatch.setattr(UpsertTable.__init__, "__defaults__", (2,))
    monkeypatch.setattr(silver_upserts.silver_table, "__defaults__", (2,))
    raw = {e.name: read_table(spark, data_dir("odd"), e.table) for e in ENTITIES}
    tables = IncrementalTables(spark, f"{root}/tables")

    def run():
        return refresh_new_files(spark, f"{root}/landing", f"{root}/tables", raise_on_failure=False)

    for part in range(3):
        for entity in ENTITIES:
            land(raw[entity.name], root, entity, part, 3)
        if part == 1:
            # the second batch first fails after its silver rows and one gold table were written
            write, written = UpsertTable.write_batch, []

            def failing(table, changes, batch_id):
                write(table, changes, batch_id)
                written.append(table.path)
                if table.path.endswith("gold/daily_revenue"):
                    raise OSError("executor lost")

            with monkeypatch.context() as patch:
                patch.setattr(UpsertTable, "write_batch", failing)
                with pytest.raises(Exception, match="executor lost"):
                    run()
            assert written
        run()
    before = sorted(map(tuple, summary(tables).collect()))
    report = run()
    assert sorted(map(tuple, summary(tables).collect())) == before
    assert {r.model for r in report.collect()} == {"stg_orders", "stg_payments", "stg_customers", "stg_inventory"}

    lines, customers, payments = silver.clean_orders_corrected(raw["orders"]), silver.clean_customers_corrected(raw["customers"]), silver.clean_payments(raw["payments"])
    full = {"orders": lines, "customers": customers, "payments": payments, "inventory": silver.clean_inventory(raw["inventory"])}
    for name, expected in full.items():
        assert rows(tables.read_silver(name)) == rows(expected), name
    full = {
        "daily_revenue": gold.daily_revenue_corrected(lines),
        "top_products": gold.top_products(lines),
        "customer_ltv": gold.customer_ltv(lines, customers, per_order_average=True),
        "payment_summary": gold.payment_summary(payments),
    }
    for name, expected in full.items():
        assert rows(tables.read_gold(name)) == rows(expected), name
    for entity in ENTITIES:
        assert tables.read_bronze(entity).count() == raw[entity.name].count()


def test_a_day_that_loses_its_orders_disappears(spark, scratch):
    root = os.path.join(scratch, f"incremental-{uuid.uuid4().hex}")
    entity = BY_TABLE["order_events"]
    orders = read_table(spark, data_dir("sf0.001"), "order_events").where("status = 'pending' and size(items) = 1").limit(1)
    tables = IncrementalTables(spark, f"{root}/tables")
    for day in ("2026-02-01", "2026-02-03"):
        event = orders.withColumn("event_time", F.lit(f"{day}T10:00:00Z")).withColumn("status", F.lit("confirmed"))
        event.write.mode("append").json(f"{root}/landing/{entity.topic}")
        refresh_new_files(spark, f"{root}/landing", f"{root}/tables")
        assert [str(r.order_date) for r in tables.read_gold("daily_revenue").collect()] == [day]
        (value,) = tables.read_gold("customer_ltv").collect()
        assert (str(value.first_order_date), value.total_orders) == (day, 1)


def test_nothing_landed_and_failing_checks(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"incremental-{uuid.uuid4().hex}")
    refresh_new_files(spark, f"{root}/landing", f"{root}/tables")
    assert all(r.row_count == 0 for r in summary(IncrementalTables(spark, f"{root}/tables")).collect())
    bad = incremental.quality.quality_report({"stg_inventory": spark.createDataFrame([(None,)], "product_id string")})
    monkeypatch.setattr(incremental.quality, "quality_report", lambda models: bad)
    with pytest.raises(DataCheckError):
        refresh_new_files(spark, f"{root}/landing", f"{root}/tables")


def test_changes_are_new_rows_and_those_they_replace(spark, scratch):
    table = UpsertTable(spark, os.path.join(scratch, f"changes-{uuid.uuid4().hex}"), newest_per_key(["id"]), compact_every=2)
    batches = [[(1, 1, "a"), (2, 5, "b"), (3, 1, "c")], [(1, 2, "newer"), (2, 4, "late"), (3, 1, "c"), (4, 1, "d")]]
    for batch_id, batch in enumerate(batches):
        table.write_batch(spark.createDataFrame(batch, "id int, _version int, value string"), batch_id)
    changes = table.changes(1, ["id"])
    assert sorted((r.id, r.value, r._sign) for r in changes.collect()) == [(1, "a", -1), (1, "newer", 1), (4, "d", 1)]


def test_orders_are_stored_once_with_all_their_items(spark, scratch):
    events = read_table(spark, data_dir("sf0.001"), "order_events")
    stored = silver_upserts.newest_versions("orders")(events, 0)
    assert stored.count() == silver.order_versions(events).select("order_id").distinct().count()


def test_each_run_stores_its_check_report(spark, scratch):
    root = os.path.join(scratch, f"incremental-{uuid.uuid4().hex}")
    for _ in range(2):
        refresh_new_files(spark, f"{root}/landing", f"{root}/tables", raise_on_failure=False)
    reports = spark.read.parquet(f"{root}/tables/quality_reports")
    assert [r["count"] for r in reports.groupBy("run").count().collect()] == [11, 11]


def test_a_first_batch_is_compared_with_nothing(spark, scratch):
    table = UpsertTable(spark, os.path.join(scratch, f"changes-{uuid.uuid4().hex}"), newest_per_key(["id"]))
    table.write_batch(spark.createDataFrame([(1, 1, "a"), (None, 2, "no key"), (2, 5, None)], "id int, _version int, value string"), 0)
    changes = table.changes(0, ["id"])
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert sorted((r.id, r.value, r._sign) for r in changes.collect()) == [(1, "a", 1), (2, None, 1)]


def test_sums_of_new_and_replaced_rows_in_one_pass(spark):
    lines = silver.clean_orders_corrected(read_table(spark, data_dir("odd"), "order_events"))
    payments = silver.clean_payments(read_table(spark, data_dir("odd"), "payment_events"))
    for name, (source, _, sums_of) in incremental.SUMS.items():
        key, table = ("order_id", lines) if source == "orders" else ("payment_id", payments)
        tagged = table.withColumn("part", F.crc32(key) % 2)
        together = sums_of(tagged, by=["part"])
        for part in (0, 1):
            assert rows(together.where(F.col("part") == part).drop("part")) == rows(sums_of(tagged.where(F.col("part") == part))), name


def test_tables_with_two_checks_are_merged_once(spark, scratch, monkeypatch):
    kept, report_of = {}, incremental.quality.quality_report

    def report(models):
        kept.update({name: rows.columns for name, rows in models.items() if rows.storageLevel.useDisk})
        return report_of(models)

    monkeypatch.setattr(incremental.quality, "quality_report", report)
    root = os.path.join(scratch, f"incremental-{uuid.uuid4().hex}")
    refresh_new_files(spark, f"{root}/landing", f"{root}/tables")
    assert kept == {"stg_payments": ["payment_id", "order_id", "payment_status"], "stg_customers": ["customer_id", "email"]}
