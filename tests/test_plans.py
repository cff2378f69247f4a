"""Plan checks: every batch job stays in the JVM (no Python evaluation), pairs no rows
by cartesian product or nested loops, and newest-row choices plan a group limit."""

from __future__ import annotations

import inspect
import re

import pytest

from orderflow.jobs import batch
from orderflow.plans import silver
from orderflow.sources.tables import read_table
from orderflow.streaming.silver_upserts import newest_versions
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")
PUBLISHING = {n for n, f in inspect.getmembers(batch, inspect.isfunction) if "_store(spark)" in inspect.getsource(f)}
JOBS = sorted(
    n
    for n, f in inspect.getmembers(batch, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == batch.__name__ and n not in PUBLISHING
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_has_no_python_or_pairing(spark, name):
    plan = _plan(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize(
    "clean, table",
    [
        (silver.clean_orders, "order_events"),
        (silver.clean_orders_corrected, "order_events"),
        (silver.clean_payments, "payment_events"),
        (silver.clean_customers, "customer_events"),
        (silver.clean_inventory, "inventory_events"),
    ],
)
def test_newest_row_choice_plans_a_group_limit(spark, clean, table):
    df = clean(read_table(spark, data_dir("sf0.001"), table))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_quality_report_builds_silver_once(spark):
    plan = _plan(batch.quality_report(spark, data_dir("sf0.001")))
    assert "quality_report" in plan and "order_events" not in plan


@pytest.mark.parametrize("name", ["gold_daily_revenue_corrected", "gold_customer_ltv_corrected", "gold_top_products_corrected", "row_count_audit", "recent_revenue_days"])
def test_figures_read_no_address_or_promo_columns(spark, name):
    read = re.findall(r"ReadSchema: (\S+)", getattr(batch, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString())
    assert read and not any(column in schema for schema in read for column in ("address", "street", "promo_code", "phone", "card_last_four"))


def test_figures_don_t_depend_on_unread_columns(spark):
    """Rows that tie on time give the same figures whether or not whole rows are settled."""
    for clean, table, name in ((silver.clean_orders, "order_events", "orders"), (silver.clean_orders_corrected, "order_events", "orders"), (silver.clean_payments, "payment_events", "payments"), (silver.clean_customers, "customer_events", "customers")):
        raw = read_table(spark, data_dir("odd"), table)
        columns = [*silver.FIGURES[name], "event_time", *(silver.ORDER_LINE if name == "orders" else ())]
        whole, slim = (clean(raw, whole=w).select(*columns) for w in (True, False))
        assert whole.exceptAll(slim).count() == 0 and slim.exceptAll(whole).count() == 0


def test_order_upserts_sort_no_rows_before_the_shuffle(spark):
    """A task that reads a large input file would otherwise hold all its rows, and lines would be sorted again."""
    plan = _plan(newest_versions("orders")(read_table(spark, data_dir("sf0.001"), "order_events"), 0))
    after, before = plan.split("Exchange ", 1)
    assert len(re.findall(r"\bSort \[", after)) == 1 and "Sort [" not in before and "Exchange " not in before
