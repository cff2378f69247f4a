"""Contract validation on the topic messages of the test tables, against a plain Python
implementation of the same rules (json module, one message at a time)."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from orderflow.plans.contracts import CONTRACTS, Rule, validate_messages
from orderflow.sources.tables import read_table
from tests.conftest import data_dir

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _valid_day(text: str) -> bool:
    try:
        dt.date.fromisoformat(text[:10])
        return True
    except ValueError:
        return False


def _format_ok(fmt: str, text: str) -> bool:
    if fmt == "date-time":
        return bool(INSTANT.match(text)) and _valid_day(text) and int(text[11:13]) < 24 and int(text[14:16]) < 60 and int(text[17:19]) < 60
    if fmt == "date":
        return bool(DAY.match(text)) and _valid_day(text)
    if fmt == "email":
        return text.count("@") == 1 and not any(c.isspace() for c in text) and not text.startswith("@") and not text.endswith("@")
    if fmt == "uuid":
        return bool(re.match(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$", text))
    if fmt == "uri":
        return bool(re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:\S+$", text))
    raise ValueError(fmt)


def _type_ok(kind: str, v) -> bool:
    if kind == "string":
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "object":
        return isinstance(v, dict)
    if kind == "array":
        return isinstance(v, list)
    if isinstance(v, bool):
        return False
    if kind == "integer":
        return isinstance(v, int) or (isinstance(v, float) and v.is_integer() and "e" not in repr(v))
    if kind == "number":
        return isinstance(v, (int, float))
    raise ValueError(kind)


def _check(obj, name: str, rule: Rule, required: bool, out: set) -> None:
    if name.split(".")[-1] not in obj:
        if required:
            out.add(f"required:{name}")
        return
    v = obj[name.split(".")[-1]]
    if v is None:
        if not rule.nullable:
            out.add(f"null:{name}")
        return
    if not _type_ok(rule.kind, v):
        out.add(f"type:{name}")
        return
    if rule.enum and v not in rule.enum:
        out.add(f"enum:{name}")
    if rule.minimum is not None and v < rule.minimum:
        out.add(f"min:{name}")
    if rule.maximum is not None and v > rule.maximum:
        out.add(f"max:{name}")
    if rule.fmt and not _format_ok(rule.fmt, v):
        out.add(f"format:{name}")
    if rule.kind == "object":
        for prop, sub in rule.properties.items():
            _check(v, f"{name}.{prop}", sub, prop in rule.required, out)
    if rule.kind == "array" and rule.items is not None:
        for element in v:
            _check({name: element}, name, rule.items, False, out)
            if rule.items.kind == "object" and isinstance(element, dict):
                for prop, sub in rule.items.properties.items():
                    _check(element, f"{name}.{prop}", sub, prop in rule.items.required, out)


def _reject_constant(text):
    raise ValueError(text)


def brute_violations(topic: str, value: str | None) -> list[str]:
    try:
        obj = json.loads(value, parse_constant=_reject_constant) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ["json:value"]
    contract = CONTRACTS.get(topic)
    if contract is None:
        return []
    out: set = set()
    for name, rule in contract.fields.items():
        _check(obj, name, rule, name in contract.required, out)
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, scale):
    messages = read_table(spark, data_dir(scale), "topic_messages")
    got = {(r["topic"], r["msg_partition"], r["msg_offset"]): r["violations"] for r in validate_messages(messages).collect()}
    rows = messages.select("topic", "msg_partition", "msg_offset", "msg_value").collect()
    mismatches = []
    for r in rows:
        key = (r["topic"], r["msg_partition"], r["msg_offset"])
        want = brute_violations(r["topic"], r["msg_value"])
        if got[key] != want:
            mismatches.append((key, got[key], want, (r["msg_value"] or "")[:200]))
    assert not mismatches, mismatches[:5]
