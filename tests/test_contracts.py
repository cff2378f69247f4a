"""Contract validation and message decoding on hand-made messages (all made up for the test)."""

from __future__ import annotations

import json

from orderflow.plans.contracts import decode_messages, validate_messages

GOOD_PAYMENT = {
    "payment_id": "PAY-1",
    "order_id": "ORD-1",
    "customer_id": "CUST-1",
    "payment_method": "paypal",
    "payment_status": "captured",
    "amount": 10.5,
    "currency": "USD",
    "transaction_id": "t",
    "gateway": "stripe",
    "gateway_response": "approved",
    "card_last_four": None,
    "billing_address": {"street": "s", "city": "c", "state": "st", "zip_code": "z", "country": "US"},
    "failure_reason": None,
    "processing_time_ms": 12,
    "event_time": "2026-01-01T10:00:00Z",
}


def _msgs(spark, values):
    rows = [("ecom.payments", 0, i, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string")


def test_violation_codes(spark):
    bad_type = dict(GOOD_PAYMENT, amount="10.5")
    missing = {k: v for k, v in GOOD_PAYMENT.items() if k != "order_id"}
    nulls = dict(GOOD_PAYMENT, payment_status=None, billing_address=None)
    enum_min = dict(GOOD_PAYMENT, gateway=" Stripe", processing_time_ms=-1, extra_field=1)
    bad_time = dict(GOOD_PAYMENT, event_time="2026/03/04 10:11:12")
    values = [json.dumps(v) for v in (GOOD_PAYMENT, bad_type, missing, nulls, enum_min, bad_time)]
    values += ['{"payment_id": "PAY-9", "amount":', None, "[1, 2]"]
    got = {r["msg_offset"]: (r["violations"], r["is_valid"]) for r in validate_messages(_msgs(spark, values)).collect()}
    assert got[0] == ([], True)
    assert got[1] == (["type:amount"], False)
    assert got[2] == (["required:order_id"], False)
    assert got[3] == (["null:billing_address", "null:payment_status"], False)
    assert got[4] == (["enum:gateway", "min:processing_time_ms"], False)
    assert got[5] == (["format:event_time"], False)
    for i in (6, 7, 8):
        assert got[i] == (["json:value"], False)


def test_order_item_rules(spark):
    order = {
        "order_id": "ORD-1",
        "customer_id": "C",
        "status": "pending",
        "items": [{"product_id": "P", "quantity": 0, "line_total": 5.0}, {"quantity": "2", "line_total": 1}],
        "order_total": 5.0,
        "event_time": "2026-01-01T10:00:00+02:00",
    }
    df = spark.createDataFrame(
        [("ecom.orders", 0, 0, "k", json.dumps(order))],
        "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string",
    )
    (row,) = validate_messages(df).collect()
    assert row["violations"] == ["min:items.quantity", "required:items.product_id", "type:items.quantity"]


def test_decode_routes_fields(spark):
    values = [json.dumps(GOOD_PAYMENT), json.dumps(dict(GOOD_PAYMENT, payment_id=7, event_time="bad")), "{oops", None]
    got = decode_messages(_msgs(spark, values)).orderBy("msg_offset").collect()
    assert [r["parsed"] for r in got] == [True, True, False, False]
    assert got[0]["entity_id"] == "PAY-1" and got[0]["event_ts"] is not None
    assert got[1]["entity_id"] is None and got[1]["event_time"] == "bad" and got[1]["event_ts"] is None
