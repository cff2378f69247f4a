"""Streaming jobs: many micro-batches and restarts give the batch result, once.

Input files are written here from the small test tables, in several parts, so the
streams see data arrive over time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from orderflow.plans import gold, silver
from orderflow.sources.schemas import ORDER_EVENT, PAYMENT_EVENT, TOPIC_MESSAGE
from orderflow.sources.tables import read_table
from orderflow.streaming import landing, live
from orderflow.streaming.messages import decode_events, encode_events
from orderflow.sources.schemas import ORDERS
from orderflow.streaming.silver_upserts import current_silver, silver_table, start_silver_upsert
from tests.compare import normalise
from tests.conftest import data_dir


def _parts(spark, scratch, table, n):
    """Split a table into n Parquet files in a new folder; returns (folder, file names)."""
    folder = os.path.join(scratch, f"src-{uuid.uuid4().hex}")
    rows = read_table(spark, data_dir("odd"), table)
    tagged = rows.withColumn("_p", F.pmod(F.xxhash64(*rows.columns, F.monotonically_increasing_id()), F.lit(n)))
    parts = []
    for i in range(n):
        out = os.path.join(scratch, f"part-{uuid.uuid4().hex}")
        tagged.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        parts.append((out, name))
    os.makedirs(folder)
    return folder, parts


def _release(folder, part, index):
    out, name = part
    os.link(os.path.join(out, name), os.path.join(folder, f"{index:03d}-{name}"))


def _same(a, b):
    cols = [c for c in a.columns if not c.startswith("_")]
    ra = normalise([r.asDict() for r in a.select(*cols).collect()], cols)
    rb = normalise([r.asDict() for r in b.select(*cols).collect()], cols)
    return ra == rb


def test_order_upsert_over_batches_and_restarts_equals_batch(spark, scratch):
    folder, parts = _parts(spark, scratch, "order_events", 4)
    table = silver_table(spark, "orders", os.path.join(scratch, f"t-{uuid.uuid4().hex}"), compact_every=2)
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", ORDER_EVENT, files_per_batch=1)
        start_silver_upsert("orders", stream, table, ck).awaitTermination()
    # a restart with no new input changes nothing
    stream = landing.stream_table(spark, folder, "*.parquet", ORDER_EVENT)
    start_silver_upsert("orders", stream, table, ck).awaitTermination()
    expected = silver.clean_orders_corrected(read_table(spark, data_dir("odd"), "order_events"))
    got = current_silver("orders", table)
    assert got.count() == expected.count()
    assert _same(got, expected)


def test_payment_upsert_and_daily_revenue(spark, scratch):
    folder, parts = _parts(spark, scratch, "payment_events", 3)
    for i, part in enumerate(parts):
        _release(folder, part, i)
    table = silver_table(spark, "payments", os.path.join(scratch, f"t-{uuid.uuid4().hex}"), compact_every=2)
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    stream = landing.stream_table(spark, folder, "*.parquet", PAYMENT_EVENT, files_per_batch=1)
    start_silver_upsert("payments", stream, table, ck).awaitTermination()
    expected = silver.clean_payments(read_table(spark, data_dir("odd"), "payment_events"))
    assert _same(current_silver("payments", table), expected)


def test_land_stream_restart_lands_each_message_once(spark, scratch):
    folder, parts = _parts(spark, scratch, "topic_messages", 3)
    out = os.path.join(scratch, f"land-{uuid.uuid4().hex}")
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", TOPIC_MESSAGE)
        landing.land_stream(stream, out, ck, max_records_per_file=10, available_now=True).awaitTermination()
        landing.land_stream(stream, out, ck, max_records_per_file=10, available_now=True).awaitTermination()
    landed = landing.read_landed(spark, out)
    source = read_table(spark, data_dir("odd"), "topic_messages").select(*landing.MESSAGE_FIELDS)
    assert _same(landed, source)
    assert landed.count() == source.count()
    # files roll at ten records, and each topic has its own folder
    per_file = landed.groupBy(F.input_file_name().alias("f")).count().collect()
    assert per_file and max(r["count"] for r in per_file) <= 10
    placed = landed.select(F.input_file_name().alias("f"), "topic").distinct().collect()
    assert len(placed) == len(per_file)  # one topic per file
    assert all(f"/topic_dir={r['topic']}/" in r["f"] for r in placed)


def test_encode_decode_round_trip(spark):
    orders = read_table(spark, data_dir("odd"), "order_events")
    back = decode_events(encode_events(orders, ORDERS), ORDERS)
    assert _same(back, orders)


def test_live_daily_revenue_equals_batch(spark, scratch):
    folder, parts = _parts(spark, scratch, "order_events", 3)
    state = live.daily_revenue_state(spark, os.path.join(scratch, f"t-{uuid.uuid4().hex}"))
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", ORDER_EVENT, files_per_batch=1)
        live.start_daily_revenue(stream, state, ck).awaitTermination()
    expected = gold.daily_revenue_corrected(silver.clean_orders_corrected(read_table(spark, data_dir("odd"), "order_events")))
    assert _same(live.daily_revenue(state), expected.drop("_gold_timestamp"))


def test_live_click_counts_equal_batch(spark, scratch):
    folder, parts = _parts(spark, scratch, "click_events", 3)
    counts = live.click_count_table(spark, os.path.join(scratch, f"t-{uuid.uuid4().hex}"))
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    from orderflow.sources.schemas import CLICK_EVENT

    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", CLICK_EVENT, files_per_batch=1)
        live.start_click_counts(stream, counts, ck).awaitTermination()
    clicks = silver.typed_clicks(read_table(spark, data_dir("odd"), "click_events")).filter(F.col("event_ts").isNotNull())
    expected = clicks.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("visitor_id").alias("visitors")
    )
    assert _same(live.click_counts(counts), expected)


def test_quarantine_stream_matches_batch_validation(spark, scratch):
    from orderflow.plans.contracts import validate_messages

    folder, parts = _parts(spark, scratch, "topic_messages", 3)
    base = os.path.join(scratch, f"q-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", TOPIC_MESSAGE, files_per_batch=1)
        live.start_quarantine(stream, f"{base}/valid", f"{base}/quarantine", f"{base}/ck").awaitTermination()
    checked = validate_messages(read_table(spark, data_dir("odd"), "topic_messages"))
    bad = checked.filter(~F.col("is_valid")).select("topic", "msg_partition", "msg_offset", "msg_value", "violations")
    good = checked.filter(F.col("is_valid")).select("topic", "msg_partition", "msg_offset", "msg_value")
    assert _same(live.read_routed(spark, f"{base}/quarantine"), bad)
    assert _same(live.read_routed(spark, f"{base}/valid"), good)


def test_land_by_date_places_each_message_once(spark, scratch):
    folder, parts = _parts(spark, scratch, "topic_messages", 2)
    out = os.path.join(scratch, f"bydate-{uuid.uuid4().hex}")
    ck = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        _release(folder, part, i)
        stream = landing.stream_table(spark, folder, "*.parquet", TOPIC_MESSAGE)
        landing.land_by_date(stream, out, ck, available_now=True).awaitTermination()
    landed = landing.read_landed_by_date(spark, out)
    source = read_table(spark, data_dir("odd"), "topic_messages")
    assert landed.count() == source.count()
    keys = ["topic", "msg_partition", "msg_offset"]
    assert landed.select(*keys).distinct().count() == source.select(*keys).distinct().count()
    # every file lies in the folder of its rows' date
    files = landed.select(F.input_file_name().alias("f"), "year", "month", "day").collect()
    assert all(f"year={r['year']}/month={r['month']}/day={r['day']}/" in r["f"] for r in files)


def test_kafka_record_layout_round_trip(spark):
    import datetime as dt

    from orderflow.streaming.messages import from_kafka_records, to_kafka_records

    # rows shaped like the Kafka source, made up for the test
    records = spark.createDataFrame(
        [("ecom.orders", 2, 7, bytearray(b"ORD-1"), bytearray(b'{"order_id": "ORD-1"}'), dt.datetime(2026, 1, 1)),
         ("ecom.orders", 2, 8, None, None, dt.datetime(2026, 1, 1))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    messages = from_kafka_records(records)
    assert messages.columns == ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_timestamp"]
    rows = messages.orderBy("msg_offset").collect()
    assert rows[0]["msg_key"] == "ORD-1" and rows[1]["msg_value"] is None
    assert to_kafka_records(messages).columns == ["topic", "key", "value"]
