"""Conversations as ordered streams of turns.

A conversation is never gathered: its turns pass one task in order, so memory doesn't grow
with its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

BATCH_ROWS = 2000
BATCH_CHARS = 1 << 24


def in_order(turns: DataFrame, conversation: str, *order: str | Column) -> DataFrame:
    """The turns of each conversation one after another in one partition, sorted by ``order``."""
    return turns.repartition(conversation).sortWithinPartitions(conversation, *order)


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's key, which is the first column, with its rows as tuples."""
    rows = (row for batch in batches for k in range(0, batch.num_rows, BATCH_ROWS) for row in zip(*(c.to_pylist() for c in batch.slice(k, BATCH_ROWS).columns)))
    return groupby(rows, key=itemgetter(0))


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold few rows and little text."""
    rows = iter(rows)
    while True:
        held, chars = [], 0
        for row in islice(rows, BATCH_ROWS):
            held.append(row)
            chars += sum(len(value) for value in row if isinstance(value, str))
            if chars > BATCH_CHARS:
                break
        if not held:
            return
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
