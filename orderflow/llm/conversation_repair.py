"""Conversations with missing, blank, repeated or truncated turns, and turns of the wrong role.

``repair_plans`` finds each conversation's faults and its cheapest repair, ``repaired_turns`` applies
it. A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. See ``repair_grammar`` for the edits and their costs.

Turns are taken by ``turn``, nulls first; equal numbers go by role, then by a checksum of the text.
A null role or text is empty. Repeated rows are repeated turns. An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderflow.llm.repair_grammar import NEXT, START, cheapest_repairs
from orderflow.llm.turns import conversations, in_order, record_batches

SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
#: Conversations are solved together until they have this many turns.
SOLVED_TURNS = 20_000


def _turns(turns: DataFrame, conv_col: str) -> DataFrame:
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select(F.col(conv_col).alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("sum"))


def _plan(schema: pa.Schema):
    def solve(held: list[tuple]) -> Iterator[tuple]:
        best = cheapest_repairs([symbols for *_, symbols in held])
        for conv, gaps, illegal, symbols in held:
            cost, audit = best[symbols]
            truncated = sum(map(symbols.count, "SUAO"))
            yield conv, gaps, symbols.count("b"), symbols.count("d"), truncated, illegal, cost, audit

    def rows(batches) -> Iterator[tuple]:
        held, size = [], 0
        for conv, turns in conversations(batches):
            symbols, first, last, distinct, illegal, before = bytearray(), None, None, 0, 0, None
            for _, turn, initial, symbol in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and (before, initial) not in LEGAL
                before = initial
                symbols += symbol.encode()
            gaps = last - first + 1 - distinct if distinct else 0
            held.append((conv, gaps, illegal, symbols.decode()))
            size += len(symbols)
            if size >= SOLVED_TURNS:
                yield from solve(held)
                held, size = [], 0
        yield from solve(held)

    return lambda batches: record_batches(rows(batches), schema)


def repair_plans(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cost and ``audit`` of the cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last. Each turn counts for its first
    fault: ``blank`` without a visible character, ``duplicate`` if the same role said the same before,
    ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles
    can't follow one another. Only roles, numbers and checksums are moved, not the texts.
    """
    rows = _turns(turns, conv_col)
    core = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    state = F.when(core == "", "b").when(F.right(core, F.lit(1)).isin(".", "!", "?"), known).otherwise(F.upper(known))
    light = rows.select("conv", "turn", "role", "sum", initial.alias("initial"), state.alias("state"))
    said = F.row_number().over(Window.partitionBy("conv", "role", "sum").orderBy("turn"))
    placed = light.repartition("conv").withColumn("said", said).sortWithinPartitions("conv", "turn", "role", "sum", "said")
    symbol = F.when((F.col("said") > 1) & (F.col("state") != "b"), "d").otherwise(F.col("state"))
    schema = StructType([StructField("conv", rows.schema["conv"].dataType), *(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType())])
    found = placed.select("conv", "turn", "initial", symbol.alias("symbol")).mapInArrow(_plan(to_arrow_schema(schema)), schema)
    return found.withColumnRenamed("conv", conv_col)


def _apply(schema: pa.Schema):
    def rows(batches) -> Iterator[tuple]:
        for conv, turns in conversations(batches):
            audit, state, place = next(turns)[1] or "", START, 0
            for edit in audit:
                role, text = "", ""
                if edit != "I":
                    _, _, role, text = next(turns)
                    if edit == "D":
                        continue
                if edit != "K":
                    role = next(name for initial, name in ROLES.items() if (state, initial) in NEXT)
                state = NEXT[state, role[0]]
                yield conv, place, role, text, edit
                place += 1

    return lambda batches: record_batches(rows(batches), schema)


def repaired_turns(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns after repair: conversation, ``turn`` from 0, ``role``, ``text`` and ``edit``.

    ``plans`` has one row for each conversation of ``turns``, from ``repair_plans``. The turns of a
    conversation come one after another, in order. Conversations without a turn left have no row.
    """
    rows = _turns(turns, conv_col).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(conv_col).alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("sum"), "audit")
    both = in_order(rows.unionByName(heads), "conv", F.col("role").isNotNull(), "turn", "role", "sum")
    schema = StructType([StructField("conv", rows.schema["conv"].dataType), StructField("turn", LongType()), *(StructField(c, StringType()) for c in ("role", "text", "edit"))])
    return both.select("conv", "audit", "role", "text").mapInArrow(_apply(to_arrow_schema(schema)), schema).withColumnRenamed("conv", conv_col)
