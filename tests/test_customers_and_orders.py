"""Customer, fulfilment, settlement, forecast and field datasets against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderflow.operators import REVENUE_STATUSES
from orderflow.plans import customers, fields, forecast, fulfilment, silver
from orderflow.plans.contracts import CONTRACTS
from orderflow.sources.schemas import CUSTOMER_EVENT, ORDER_EVENT, PAYMENT_EVENT
from orderflow.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]
FIRST, LAST = dt.date(2026, 1, 1), dt.date(2026, 6, 16)


def instant(text):
    """An ISO-8601 instant in microseconds, or None."""
    if not text or "T" not in text or not (text.endswith("Z") or text[-6:-5] in ("+", "-")):
        return None
    try:
        moment = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return round((moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)) if moment.tzinfo else None


def lowest_first(values):
    return tuple((v is not None, v if v is not None else "") for v in values)


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, scale):
    return silver.clean_orders_corrected(read_table(spark, scale, "order_events")).drop("_silver_timestamp").checkpoint()


@pytest.fixture(scope="module")
def sales(lines):
    return [r for r in lines.select("customer_id", "order_id", "product_id", "quantity", "line_total", "status", F.unix_micros("event_time").alias("at")).collect() if r.status in REVENUE_STATUSES]


def day(micros):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()


def test_profile_history(spark, scale):
    raw = read_table(spark, scale, "customer_events")
    states = {}
    for r in raw.collect():
        at = instant(r.event_time)
        if r.customer_id is None or r.email is None or at is None:
            continue
        address = r.address or {}
        segment = r.segment.strip(" ").lower() if r.segment is not None else "bronze"
        state = (r.email.strip(" ").lower(), segment, address["city"] if address else None, address["country"] if address else None, r.is_active)
        key = (r.customer_id, at)
        states[key] = max(states.get(key, state), state, key=lowest_first)
    expected = []
    for customer, group in groupby(sorted(states.items(), key=lambda kv: kv[0]), key=lambda kv: kv[0][0]):
        starts = [(state, next(rows)[0][1]) for state, rows in groupby(group, key=lambda kv: kv[1])]
        for k, (state, start) in enumerate(starts):
            end = starts[k + 1][1] if k + 1 < len(starts) else None
            expected.append((customer, k + 1, *state, start, end, end is None))
    history = customers.customer_profile_history(raw.unionByName(raw))
    found = history.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_history_of_late_and_tied_events(spark):
    def event(at, email, segment="gold", city="Bonn"):
        return ("C1", email, None, None, None, None, None, (None, city, None, None, "DE"), segment, None, True, at)

    rows = [event("2026-01-03T00:00:00Z", "b@x"), event("2026-01-01T00:00:00Z", " A@x "), event("2026-01-02T00:00:00Z", "a@x"), event("2026-01-03T01:00:00+01:00", "a@x", "silver"), event("soon", "z@x")]
    found = customers.customer_profile_history(spark.createDataFrame(rows, CUSTOMER_EVENT)).orderBy("version").collect()
    assert [(r.version, r.email, r.valid_from.day, r.is_current) for r in found] == [(1, "a@x", 1, False), (2, "b@x", 3, True)]
    assert found[0].valid_to == found[1].valid_from


def test_cohort_retention(lines, sales):
    orders = defaultdict(Decimal)
    for r in sales:
        if r["at"] is not None:
            orders[r.customer_id, day(r["at"]).replace(day=1), r.order_id] += r.line_total
    first = {}
    for customer, month, _ in orders:
        first[customer] = min(first.get(customer, month), month)
    cells = defaultdict(lambda: [set(), 0, Decimal()])
    for (customer, month, _), revenue in orders.items():
        start = first[customer]
        cell = cells[start, 12 * (month.year - start.year) + month.month - start.month]
        cell[0].add(customer)
        cell[1] += 1
        cell[2] += revenue
    sizes = Counter(first.values())
    expected = []
    for (start, since), (active, n, revenue) in cells.items():
        share = (Decimal(100 * len(active)) / sizes[start]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected.append((start, since, sizes[start], len(active), n, revenue, float(share)))
    assert sorted(map(tuple, customers.customer_cohort_retention(lines).collect())) == sorted(expected)


def test_recommendations(spark, lines, sales):
    baskets, owned = defaultdict(set), defaultdict(set)
    for r in sales:
        if r.product_id is not None:
            baskets[r.product_id].add(r.order_id)
            owned[r.customer_id].add(r.product_id)
    near = defaultdict(list)
    for a in baskets:
        for b in baskets:
            together = len(baskets[a] & baskets[b])
            if a != b and together:
                near[a].append((b, together / len(baskets[a] | baskets[b])))
    expected = []
    for customer, has in owned.items():
        best = {}
        for product in sorted(has):
            for other, score in near[product]:
                if other not in has and score > best.get(other, (0, ""))[0]:
                    best[other] = score, product
        ranked = sorted(best.items(), key=lambda item: (-item[1][0], item[0]))[:10]
        expected += [(customer, other, k + 1, score, because) for k, (other, (score, because)) in enumerate(ranked)]
    found = customers.product_recommendations(lines, customers.product_similarity(lines)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_recommendations_weigh_no_products_beyond_the_bound(spark):
    # the first product's neighbours are all nearer than any of the other nine products'
    near = [(f"p{i}", f"n{i}-{j:02}", 1, (0.9 if i == 0 else 0.1) - j / 1000) for i in range(10) for j in range(40)]
    similarity = spark.createDataFrame(near, "product_id string, other_id string, together long, similarity double")
    owned = spark.createDataFrame([("c", f"p{i}") for i in range(10)], "customer_id string, product_id string")
    found = customers.recommendation_candidates(owned, similarity, 10).collect()
    assert sorted(r.product_id for r in found) == [f"n0-{j:02}" for j in range(20)]


def test_fulfilment_times(spark, scale):
    raw = read_table(spark, scale, "order_events")
    orders = defaultdict(list)
    for r in raw.collect():
        status, at = (r.status or "").strip(" ").lower(), instant(r.event_time)
        if at is not None and status in fulfilment.ORDER_STATUSES:
            orders[r.order_id].append((at, fulfilment.ORDER_STATUSES.index(status), status, r.shipping_method))
    steps = defaultdict(list)
    for events in orders.values():
        method = max((e[3] for e in events if e[3] is not None), default=None)
        entered = [next(group) for _, group in groupby(sorted(events, key=lambda e: e[:2]), key=lambda e: e[2])]
        for before, after in zip(entered, entered[1:]):
            steps[method, before[2], after[2]].append(after[0] - before[0])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in fulfilment.order_fulfilment_times(raw.unionByName(raw.limit(50))).collect()}
    assert set(found) == set(steps)
    for key, micros in steps.items():
        hours = sorted(math.ceil(m / 3.6e9) for m in micros)
        n, mean, median, p90 = found[key]
        assert (n, median, p90) == (len(hours), hours[math.ceil(len(hours) / 2) - 1], hours[math.ceil(0.9 * len(hours) - 1e-9) - 1])
        assert mean == pytest.approx(sum(micros) / len(micros) / 3.6e9)


def cents(amount):
    return None if amount is None or abs(amount) >= 1e8 else Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_payment_settlement(spark, scale):
    orders, payments = read_table(spark, scale, "order_events"), read_table(spark, scale, "payment_events")
    newest, latest = {}, {}
    for r in orders.collect():
        total = cents(r.order_total)
        if r.customer_id is not None and total is not None and total > 0:
            version = (instant(r.event_time), total, r.status.strip(" ").lower() if r.status is not None else None)
            newest[r.order_id] = max(newest.get(r.order_id, version), version, key=lowest_first)
    for r in payments.collect():
        amount = cents(r.amount)
        if r.payment_id is not None and r.order_id is not None and amount is not None and amount > 0:
            version = (instant(r.event_time), amount, r.payment_status.strip(" ").lower() if r.payment_status is not None else None, r.order_id)
            latest[r.payment_id] = max(latest.get(r.payment_id, version), version, key=lowest_first)
    paid = defaultdict(list)
    for _, amount, status, order in latest.values():
        paid[order].append(amount if status == "captured" else Decimal(0))
    expected = []
    for order in newest.keys() | paid.keys():
        _, total, status = newest.get(order, (None, Decimal(0), None))
        due, got = (Decimal(0) if status in ("cancelled", "returned") else total), sum(paid[order], Decimal(0))
        outcome = "no_order" if order not in newest else "settled" if got == due else "unpaid" if not got else "underpaid" if got < due else "overpaid"
        expected.append((order, status, due, len(paid[order]), got, got - due, outcome))
    found = fulfilment.payment_settlement(orders.unionByName(orders.limit(20)), payments.unionByName(payments))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_forecast(spark, lines, sales):
    sold = Counter()
    for r in sales:
        if r["at"] is not None and r.product_id is not None:
            sold[r.product_id, day(r["at"])] += r.quantity or 0
    products = {r.product_id for r in sales if r["at"] is not None and r.product_id is not None and FIRST <= day(r["at"]) <= LAST}
    rows = forecast.demand_forecast(lines, FIRST, LAST, 14)
    found = {(r.product_id, r.sale_date): (r.units_forecast, r.units_actual) for r in rows.collect()}
    assert set(found) == {(p, LAST + dt.timedelta(days=k)) for p in products for k in range(1, 15)}
    assert all(units >= 0 and actual == sold[key] for key, (units, actual) in found.items())
    error = forecast.forecast_error(rows, lines, FIRST, LAST).first()
    assert error.forecast_rmse <= 1.1 * error.mean_rmse
    later = F.col("event_time") >= F.lit("2026-06-17T00:00:00Z").cast("timestamp")
    changed = forecast.demand_forecast(lines.where(~later | later.isNull()), FIRST, LAST, 14).collect()
    assert {(r.product_id, r.sale_date): r.units_forecast for r in changed} == {key: units for key, (units, _) in found.items()}


def json_type(value):
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return kinds.get(type(value), "number")


def test_field_profile(spark, scale):
    odd = [(t, 9, k, None, v, dt.datetime(2026, 1, 1 + k)) for k, (t, v) in enumerate([
        ("ecom.orders", '{"items":[{"sku":1,"quantity":"2"},{"sku":"x"},7,null],"Status":null,"order_id":"a"}'),
        ("ecom.orders", '{"items":{"sku":1},"a.b":1.5e3,"é":[]} '), ("other", '{"order_id":true}'), ("ecom.orders", "{} {}"), ("ecom.orders", "{}")])]
    messages = read_table(spark, scale, "topic_messages")
    messages = messages.unionByName(spark.createDataFrame(odd, messages.schema))
    seen = defaultdict(list)
    for r in messages.collect():
        try:
            event = json.loads(r.msg_value or "")
        except ValueError:
            continue
        if isinstance(event, dict):
            pairs = {(name, json_type(value)) for name, value in event.items()}
            items = event.get("items")
            pairs |= {(f"items.{name}", json_type(value)) for item in (items if isinstance(items, list) else []) if isinstance(item, dict) for name, value in item.items()}
            for pair in pairs:
                seen[r.topic, *pair].append(r.msg_timestamp)
    expected = set()
    for (topic, name, kind), times in seen.items():
        contract = CONTRACTS.get(topic)
        known = contract is not None and (name in contract.fields or name.startswith("items.") and "items" in contract.fields and name[6:] in contract.fields["items"].items.properties)
        expected.add((topic, name, kind, len(times), min(times), max(times), known))
    assert set(map(tuple, fields.topic_field_profile(messages).collect())) == expected


def test_empty_tables(spark):
    orders, payments = spark.createDataFrame([], ORDER_EVENT), spark.createDataFrame([], PAYMENT_EVENT)
    lines = silver.clean_orders_corrected(orders)
    assert customers.customer_cohort_retention(lines).count() == 0
    assert customers.product_recommendations(lines, customers.product_similarity(lines)).count() == 0
    assert forecast.demand_forecast(lines, FIRST, LAST, 14).count() == 0
    assert fulfilment.order_fulfilment_times(orders).count() == 0
    assert fulfilment.payment_settlement(orders, payments).count() == 0
