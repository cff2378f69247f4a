"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

from orderflow.cli import main
from tests.conftest import data_dir


def test_cli_runs_a_job(spark, scratch, capsys):
    assert main(["list"]) == 0
    assert "gold_daily_revenue" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "cli-daily")
    assert main(["job", "gold_payment_summary", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_refresh_writes_layers_and_reports_failed_checks(spark, scratch):
    import uuid

    from orderflow.sources.schemas import ENTITIES
    from orderflow.sources.tables import read_table

    landing = os.path.join(scratch, f"cli-landing-{uuid.uuid4().hex}")
    for e in ENTITIES:
        read_table(spark, data_dir("sf0.01"), e.table).write.options(ignoreNullFields="false").json(f"{landing}/{e.topic}")
    store = os.path.join(scratch, f"cli-store-{uuid.uuid4().hex}")
    # the sf0.01 orders include unreadable event times, so the daily mart's date check fails
    assert main(["refresh", landing, store]) == 2
    assert spark.read.parquet(f"{store}/marts/quality_report").count() == 17
