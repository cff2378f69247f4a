"""Message repair, erased customers and unpaid orders against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.jobs import batch
from orderflow.plans.contracts import validate_messages
from orderflow.plans.repairs import repair_message, repair_messages
from orderflow.sources.schemas import ORDER_EVENT, PAYMENT_EVENT, TOPIC_MESSAGE
from orderflow.sources.tables import read_table
from orderflow.streaming import landing, live
from tests.conftest import data_dir
from tests.test_customers_and_orders import instant
from tests.test_streaming import _parts, _release

DAY = 86_400_000_000


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def scale(request):
    return data_dir(request.param)


# made-up order that each case below damages
ORDER = {
    "order_id": "O1",
    "customer_id": "C1",
    "status": "shipped",
    "items": [{"product_id": "P1", "quantity": 1, "line_total": 5.0}],
    "order_total": 5.0,
    "event_time": "2026-01-01T00:00:00Z",
}


@pytest.mark.parametrize(
    "damage, before, after, fixed",
    [
        ({"currency": None}, ["null:currency"], [], {"currency": "gone"}),
        ({"order_total": "12.50"}, ["type:order_total"], [], {"order_total": 12.5}),
        ({"order_total": "-3"}, ["type:order_total"], ["min:order_total"], None),
        ({"order_total": " 12"}, ["type:order_total"], ["type:order_total"], None),
        ({"status": " Shipped "}, ["enum:status"], [], {"status": "shipped"}),
        ({"status": "lost", "channel": "WEB"}, ["enum:channel", "enum:status"], ["enum:status"], None),
        ({"customer_id": None}, ["null:customer_id"], ["null:customer_id"], None),
        ({"items": [{"product_id": "P1", "quantity": "2", "line_total": "5", "category": None}]}, None, [], {"items": [{"product_id": "P1", "quantity": 2, "line_total": 5}]}),
    ],
)
def test_repairs(spark, damage, before, after, fixed):
    text = json.dumps(ORDER | damage)
    messages = spark.createDataFrame([("ecom.orders", 0, 1, "k", text, None)], TOPIC_MESSAGE)
    (found,) = repair_messages(validate_messages(messages)).collect()
    assert before is None or found.violations_before == before
    assert (found.violations_after, found.repaired, found.original_value) == (after, not after, text)
    if fixed is None:
        assert found.msg_value == text
    else:
        assert json.loads(found.msg_value) == {k: v for k, v in (ORDER | damage | fixed).items() if v != "gone"}


def test_repair_keeps_digits_and_unreadable_text():
    text = '{"order_total":"1e2","tax":0.10000000000000000001,"note":["\\ud800",1.10]}'
    assert repair_message("ecom.orders", text) == '{"order_total":1e2,"tax":0.10000000000000000001,"note":["\\ud800",1.10]}'
    for text in (None, "", "[1]", "{", "[" * 100_000):
        assert repair_message("ecom.orders", text) == text
    assert repair_message("elsewhere", '{"status": null}') == '{"status": null}'


def test_repaired_messages_become_valid(spark, scale):
    checked = {(r.topic, r.msg_partition, r.msg_offset): r for r in validate_messages(read_table(spark, scale, "topic_messages")).collect()}
    found = batch.repair_quarantined_messages(spark, scale).collect()
    assert Counter((r.topic, r.msg_partition, r.msg_offset) for r in found) == Counter(k for k, r in checked.items() if not r.is_valid)
    for r in found:
        first = checked[r.topic, r.msg_partition, r.msg_offset]
        assert r.violations_before == first.violations and r.repaired == (not r.violations_after)
        assert r.repaired or r.msg_value == first.msg_value
    repaired = sum(r.repaired for r in found)
    assert repaired > 0
    assert spark.table("bronze.valid_messages").count() == sum(r.is_valid for r in checked.values()) + repaired
    assert spark.table("bronze.quarantine").count() == len(found) - repaired


def test_erased_customers(spark, scale):
    raw = {name: read_table(spark, scale, name).collect() for name in ("order_events", "payment_events", "customer_events", "click_events")}
    newest = defaultdict(list)
    for r in raw["customer_events"]:
        at = instant(r.event_time)
        newest[r.customer_id].append((-(10**20) if at is None else at, r.is_active is False))
    gone = {c for c, events in newest.items() if (max(events)[0], True) in events}
    orders = {r.order_id for r in raw["order_events"] if r.customer_id in gone}
    expected = Counter()
    for name, rows in raw.items():
        for r in rows:
            if name == "customer_events" and r.customer_id in gone:
                continue
            d = r.asDict()
            erased = r.customer_id in gone or (name != "click_events" and d.get("order_id") in orders)
            address = d.get("shipping_address") or d.get("billing_address") or d.get("address")
            personal = [address["street"] if address else None, d.get("card_last_four"), d.get("ip_address")]
            record = r[{"order_events": "order_id", "payment_events": "payment_id", "click_events": "event_id"}.get(name, "customer_id")]
            expected[(name, record, r.event_time, "?" if r.customer_id in gone else r.customer_id, erased, *([None] * 3 if erased else personal))] += 1
    found = batch.erase_customer_data(spark, scale).collect()
    hidden = {r.customer_id for r in found if (r.customer_id or "").startswith("erased-")}
    assert gone and Counter((*r[:3], "?" if r.customer_id in hidden else r.customer_id, *r[4:]) for r in found) == expected
    # one pseudonym for each forgotten customer who has events, in all tables
    assert len(hidden) == len({r.customer_id for name in ("order_events", "payment_events", "click_events") for r in raw[name]} & gone)
    stored = spark.table("bronze.erased_click_events")
    assert stored.where("erased and (city is not null or ip_address is not null)").count() == 0
    assert set(stored.columns) == {*read_table(spark, scale, "click_events").columns, "erased"}


def test_unpaid_orders_over_batches_and_restarts(spark, scratch):
    orders, order_parts = _parts(spark, scratch, "order_events", 3)
    payments, payment_parts = _parts(spark, scratch, "payment_events", 3)
    table = live.order_payment_table(spark, os.path.join(scratch, f"t-{uuid.uuid4().hex}"))
    checkpoint = os.path.join(scratch, f"ck-{uuid.uuid4().hex}")
    for i in range(4):
        if i < 3:
            _release(orders, order_parts[i], i)
            _release(payments, payment_parts[2 - i], i)
        streams = [landing.stream_table(spark, d, "*.parquet", s, files_per_batch=1) for d, s in ((orders, ORDER_EVENT), (payments, PAYMENT_EVENT))]
        live.start_order_payments(*streams, table, checkpoint).awaitTermination()

    placed, paid, customer, total = {}, {}, {}, {}
    for r in read_table(spark, data_dir("odd"), "order_events").collect():
        at = instant(r.event_time)
        if at is not None:
            placed[r.order_id] = min(placed.get(r.order_id, at), at)
        for kept, value in ((customer, r.customer_id), (total, r.order_total)):
            if value is not None:
                kept[r.order_id] = max(kept.get(r.order_id, value), value)
    for r in read_table(spark, data_dir("odd"), "payment_events").collect():
        at = instant(r.event_time)
        if at is not None and (r.payment_status or "").strip(" ").lower() == "captured":
            paid[r.order_id] = min(paid.get(r.order_id, at), at)
    expected = [(o, customer.get(o), total.get(o), at, paid.get(o)) for o, at in placed.items() if paid.get(o, at + DAY + 1) > at + DAY]
    micros = {c: F.unix_micros(c) for c in ("placed_at", "paid_at")}
    assert expected and sorted(map(tuple, live.unpaid_orders(table).withColumns(micros).collect())) == sorted(expected)
    first = min(placed.values())
    assert live.unpaid_orders(table, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first + DAY)).count() == 0
