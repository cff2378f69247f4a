"""Messages into bronze tables: over several batches and failures, each message lands once."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderflow import cli
from orderflow.functions.documents import json_object
from orderflow.sources.schemas import BY_TOPIC, TOPIC_MESSAGE
from orderflow.sources.tables import read_table
from orderflow.streaming import bronze
from orderflow.streaming.landing import stream_table
from tests.conftest import data_dir


def folder(scratch):
    return os.path.join(scratch, f"bronze-{uuid.uuid4().hex}")


@pytest.mark.parametrize(
    "text, complete",
    [
        ('{"a":1}', True), (' {"a": {"b": [1]}}\n', True), ("{}", True),
        ('{"a":1}]', False), ('{"a":1}] junk', False), ('{"a":1}],[{"b":2}', False), ('{"a":1},true] junk', False), ('{"a":1},{"b":2}', False),
        ('{"a":1} junk', False), ('{"a":1', False), ("[1]", False), ("3", False), ("null", False), ("", False), (None, False),
    ],
)
def test_one_complete_json_object(spark, text, complete):
    row = spark.createDataFrame([(text,)], "t string").select(json_object("t").isNotNull().alias("ok")).first()
    assert row.ok == complete


def one_object(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected(rows):
    """What each message should become, by plain Python."""
    found = set()
    for row in rows:
        event, entity = one_object(row.msg_value), BY_TOPIC.get(row.topic)
        table = entity.bronze_table if entity and event is not None else "rejected"
        text = lambda name: event[name] if event is not None and isinstance(event.get(name), str) else None
        amount = (event or {}).get({"orders": "order_total", "payments": "amount"}.get(table))
        number = isinstance(amount, (int, float)) and not isinstance(amount, bool)
        found.add((row.topic, row.msg_partition, row.msg_offset, table, text(entity.id_field) if entity else None, text("event_time"), float(amount) if number else None))
    return found


def test_batches_restarts_and_failures(spark, scratch, monkeypatch):
    root = folder(scratch)
    odd = [("ecom.returns", 0, 1, "k", '{"event_time":"x","order_id":"y"}'), ("ecom.orders", 9, 1, None, '{"order_id":"x","order_total":1}] junk'), ("ecom.orders", 9, 2, None, '{"order_id":7,"order_total":"12.50"}')]
    odd = spark.createDataFrame([(*row, None) for row in odd], TOPIC_MESSAGE)
    messages = read_table(spark, data_dir("odd"), "topic_messages").unionByName(odd)
    source = f"{root}/source"

    def arrive(part):
        messages.where(F.pmod(F.xxhash64("topic", "msg_partition", "msg_offset"), F.lit(3)) == part).repartition(2).write.mode("append").parquet(source)

    def run():
        bronze.messages_to_bronze(spark, stream_table(spark, root, "source", TOPIC_MESSAGE), root, records_per_file=40, files_per_batch=7)

    def loaded():
        return [tuple(row) for row in bronze.loaded_messages(spark, f"{root}/bronze", f"{root}/checkpoints/bronze").collect()]

    arrive(0)
    run()
    first = loaded()
    write, calls = bronze.write_batch, []

    def failing(rows, table, batch_id):
        calls.append(table)
        if len(calls) == 3:
            raise OSError("disk full")
        write(rows, table, batch_id)

    arrive(1)
    monkeypatch.setattr(bronze, "write_batch", failing)
    with pytest.raises(Exception, match="disk full"):
        run()
    assert sorted(loaded(), key=repr) == sorted(first, key=repr)
    monkeypatch.setattr(bronze, "write_batch", write)
    run()
    arrive(2)
    run()
    run()
    found = loaded()
    assert len(found) == messages.count()
    assert set(found) == expected(messages.collect())

    rejected = bronze.read_bronze(spark, f"{root}/bronze", "rejected", f"{root}/checkpoints/bronze")
    values = {(r.topic, r.msg_partition, r.msg_offset): r.msg_value for r in messages.collect()}
    assert all(values[r._source_topic, r.msg_partition, r.msg_offset] == r.msg_value and r._source_file and r._ingestion_timestamp for r in rejected.collect())
    assert {r.reason for r in rejected.collect()} == {"unknown topic", "no value", "not one JSON object"}


def test_fields_of_another_type_are_null(spark):
    value = {"order_id": 7, "customer_id": "C", "item_count": 2.5, "order_total": 12, "tax": "1.5", "shipping_address": {"city": "Bonn", "street": 3}, "items": [{"product_id": "P", "quantity": "2"}, 5], "extra": 1}
    row = spark.createDataFrame([("ecom.orders", 0, 1, None, json.dumps(value), "f")], "topic string, msg_partition int, msg_offset long, msg_key string, msg_value string, _source_file string")
    event = bronze.typed_events(row, BY_TOPIC["ecom.orders"]).first()
    assert (event.order_id, event.customer_id, event.item_count, event.order_total, event.tax) == (None, "C", None, 12.0, None)
    assert (event.shipping_address.city, event.shipping_address.street) == ("Bonn", None)
    assert (event["items"][0].product_id, event["items"][0].quantity, event["items"][1]) == ("P", None, None)


def test_command_catches_up(spark, scratch):
    root = folder(scratch)
    assert cli.main(["stream", os.path.join(data_dir("sf0.001"), "topic_messages.parquet"), root]) == 0
    loaded = bronze.loaded_messages(spark, f"{root}/bronze", f"{root}/checkpoints/bronze")
    assert loaded.count() == read_table(spark, data_dir("sf0.001"), "topic_messages").count()


def test_stream_goes_on(spark, scratch):
    root = folder(scratch)
    messages = read_table(spark, data_dir("sf0.001"), "topic_messages")
    messages.limit(5).write.parquet(f"{root}/source")
    queries = bronze.messages_to_bronze(spark, stream_table(spark, root, "source", TOPIC_MESSAGE), root, every_seconds=1)
    try:
        messages.limit(7).write.mode("append").parquet(f"{root}/source")
        for query in queries:
            query.processAllAvailable()
        assert bronze.loaded_messages(spark, f"{root}/bronze", f"{root}/checkpoints/bronze").count() == 12
    finally:
        for query in queries:
            query.stop()
