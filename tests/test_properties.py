"""Properties: replaying or reordering raw events leaves silver unchanged, and the
corrected daily totals equal the sums over that day's orders."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.plans import gold, silver
from orderflow.sources.tables import read_table
from tests.compare import normalise
from tests.conftest import data_dir


def _rows(df):
    cols = [c for c in df.columns if not c.startswith("_")]
    return normalise([r.asDict() for r in df.select(*cols).collect()], cols)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), copies=st.integers(1, 3))
def test_replayed_and_reordered_input_gives_same_silver(spark, seed, copies):
    raw = read_table(spark, data_dir("odd"), "payment_events")
    replayed = raw
    for _ in range(copies - 1):
        replayed = replayed.unionByName(raw.sample(fraction=0.5, seed=seed))
    shuffled = replayed.orderBy(F.rand(seed)).repartition(5)
    assert _rows(silver.clean_payments(shuffled)) == _rows(silver.clean_payments(raw))
    orders = read_table(spark, data_dir("odd"), "order_events")
    shuffled_orders = orders.unionByName(orders.sample(fraction=0.3, seed=seed)).orderBy(F.rand(seed))
    assert _rows(silver.clean_orders_corrected(shuffled_orders)) == _rows(silver.clean_orders_corrected(orders))


def test_corrected_daily_totals_equal_sum_over_orders(spark):
    lines = silver.clean_orders_corrected(read_table(spark, data_dir("sf0.01"), "order_events"))
    daily = gold.daily_revenue_corrected(lines)
    per_order = lines.groupBy("order_id").agg(
        F.to_date(F.max("event_time")).alias("d"), F.sum("line_total").alias("rev"), F.max("tax").alias("tax")
    )
    expected = {r["d"]: (r["rev"], r["tax"], r["n"]) for r in per_order.groupBy("d").agg(
        F.sum("rev").alias("rev"), F.sum("tax").alias("tax"), F.count(F.lit(1)).alias("n")
    ).collect()}
    for r in daily.collect():
        rev, tax, n = expected[r["order_date"]]
        assert (r["total_revenue"], r["total_tax"], r["total_orders"]) == (rev, tax, n)


def test_money_and_percent_match_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from orderflow.functions import money, percent

    rng = random.Random(11)
    doubles = [round(rng.uniform(0, 5000), rng.choice([2, 3, 4])) for _ in range(2000)]
    doubles += [0.005, 1.005, 2.675, 0.004, 99999999.995, 123456789.5]
    df = spark.createDataFrame([(d,) for d in doubles], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    for d, g in zip(doubles, got):
        exact = Decimal(repr(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == (exact if exact < Decimal("100000000") else None), d

    pairs = [(rng.randint(0, 500), rng.randint(0, 500)) for _ in range(2000)] + [(29, 20000), (1, 8), (5, 0)]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    for (p, t), g in zip(pairs, got):
        if t <= 0:
            assert g == 0.0
            continue
        six = (Decimal(p * 100) / Decimal(t)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        want = six.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(want), (p, t)


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    from orderflow.jobs import batch

    root = data_dir("sf0.01")

    def run():
        daily = sorted(map(repr, batch.gold_daily_revenue_corrected(spark, root).drop("_gold_timestamp").collect()))
        funnel = sorted(map(repr, batch.checkout_funnel_daily(spark, root).collect()))
        channel = sorted(map(repr, batch.daily_revenue_by_channel(spark, root).collect()))
        return daily, funnel, channel

    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
