"""Repairing quarantined messages whose faults have one safe remedy."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderflow.plans.contracts import CONTRACTS, Rule, with_violations


class _Number(str):
    """A JSON number as it was written, so that repairs don't change its digits."""


def _read(text: str):
    return json.loads(text, parse_int=_Number, parse_float=_Number)


def _write(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_write(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    return json.dumps(value)


def _bare_value(text: str):
    """The number or truth value that a whole text spells in JSON; the text itself if it spells none."""
    try:
        value = _read(text) if text == text.strip() else text
    except (ValueError, RecursionError):
        return text
    return value if isinstance(value, (_Number, bool)) else text


def _repair_fields(record: dict, rules: dict[str, Rule], required: tuple[str, ...]) -> None:
    for name, rule in rules.items():
        value = record.get(name, "")
        if value is None and not rule.nullable and name not in required:
            del record[name]
        elif name in record and isinstance(value, str) and not isinstance(value, _Number):
            if rule.kind in ("number", "integer", "boolean"):
                record[name] = _bare_value(value)
            elif rule.enum and value not in rule.enum:
                meant = value.strip(" ").lower()
                record[name] = next((known for known in rule.enum if known.strip(" ").lower() == meant), value)


def repair_message(topic: str, text: str | None) -> str | None:
    """The message with its safe repairs; unchanged text if it isn't a JSON object of a known topic.

    Forbidden nulls of optional fields go, numbers and truth values lose their quotes, and known values
    get their proper spelling, in top-level fields and in the fields of order items.
    """
    contract = CONTRACTS.get(topic)
    try:
        record = _read(text or "")
        if contract is None or not isinstance(record, dict):
            return text
        _repair_fields(record, contract.fields, contract.required)
        for name, rule in contract.fields.items():
            if rule.items is not None and rule.items.properties and isinstance(record.get(name), list):
                for item in record[name]:
                    if isinstance(item, dict):
                        _repair_fields(item, rule.items.properties, rule.items.required)
        return _write(record)
    except (ValueError, RecursionError):
        return text


@F.pandas_udf(StringType())
def _repaired(topic: pd.Series, text: pd.Series) -> pd.Series:
    return pd.Series([repair_message(*pair) for pair in zip(topic, text)], dtype=object)


def repair_messages(invalid: DataFrame) -> DataFrame:
    """Quarantined messages with their repairs, checked again by the same contracts.

    Takes messages with their ``violations``. ``violations_before`` are these, ``violations_after`` those of the repaired
    message, and ``repaired`` is true when none are left. ``original_value`` keeps the text as it came; ``msg_value`` is the
    repaired text, or the original one while faults remain.
    """
    tried = invalid.withColumnsRenamed({"violations": "violations_before", "msg_value": "original_value"})
    is_object = ~F.array_contains("violations_before", "json:value")
    value = F.when(is_object, _repaired("topic", "original_value")).otherwise(F.col("original_value"))
    checked = with_violations(tried.withColumn("msg_value", value))
    repaired = F.size("violations") == 0
    return checked.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_key",
        "violations_before",
        F.col("violations").alias("violations_after"),
        repaired.alias("repaired"),
        F.when(repaired, F.col("msg_value")).otherwise(F.col("original_value")).alias("msg_value"),
        "original_value",
    )
