"""Quality rules per text, and verdicts on whole hosts from how often their texts fail.

A host with few documents has an unreliable failure rate. Its rate is therefore shrunk
towards the rate of all hosts: a beta prior is fitted to the hosts' rates by the method of
moments, and a host's estimate is the mean of its posterior. Documents of a host whose
estimate is too high are rejected with the documents that fail the rules themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.scratch import stored
from orderflow.llm.words import hash_spans, spans, windows

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def filled_lines(text: bytes | None) -> list[bytes]:
    """The lines of a text that have a word."""
    return [line for line in (text or b"").split(b"\n") if line.strip(b" \t\r\x0b\x0c")]


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values named in ``MEASURES`` for one text.

    Words are runs of bytes that aren't white space. ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal
    an earlier line, and ``n_repeat_words`` the words inside runs of eight words that occur at
    least twice. A null text counts as empty.
    """
    data = np.frombuffer(text or b"", np.uint8)
    starts, ends = spans(data)
    if not len(starts):
        return 0, 0, int(_SYMBOL[data].sum()), 0, 0
    first_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    chars = int((first_bytes[ends] - first_bytes[starts]).sum())

    lines = filled_lines(text)
    repeated_words = 0
    runs = windows(hash_spans(data, starts, ends, fold=False), WINDOW)
    if len(runs):
        _, group, size = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.flatnonzero(size[group] > 1)
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + WINDOW, -1)
        repeated_words = int((np.cumsum(cover) > 0).sum())
    return len(starts), chars, int(_SYMBOL[data].sum()), len(lines) - len(set(lines)), repeated_words


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [(doc, host, *measure(text), len(filled_lines(text))) for doc, host, text in zip(batch["id"], batch["host"], batch["text"])],
            columns=["id", "host", *MEASURES, "n_lines"],
        )


def host_rates(documents: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed`` and ``failure_rate``, the shrunk share of failures.

    ``documents`` has ``host`` and ``failed``. The prior comes from the hosts' raw rates,
    weighted by their documents. Where the rates differ no more than chance explains, every
    host gets nearly the overall rate.
    """
    hosts = documents.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    hosts = stored(hosts, "hosts")
    n, failed = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(failed).alias("failed"), F.count("*").alias("hosts"), F.sum(n * n).alias("squares")).first()
    if not total["n"]:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total["failed"] / total["n"]
    spread = hosts.agg(F.sum(n * F.pow(failed / n - mean, F.lit(2)))).first()[0]
    noise = mean * (1 - mean)
    # Expected spread is noise * (hosts - 1) from chance, plus the hosts' true variance times the rest.
    weight = total["n"] - total["squares"] / total["n"]
    variance = max(0.0, (spread - noise * (total["hosts"] - 1)) / weight) if weight > 0 else 0.0
    strength = max(0.0, noise / variance - 1) if variance > 0 else float(total["n"])
    return hosts.withColumn("failure_rate", (failed + F.lit(strength * mean)) / (n + F.lit(strength)))


@dataclass(frozen=True)
class Limits:
    """What a text and its host may have at most, or at least."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_failure_rate: float = 0.5

    def base_failed(self, of: Callable[[str], Column]) -> Column:
        """Too short or too repetitive, by the measures that ``of`` gives."""
        return (of("n_words") < self.min_words) | (100 * of("n_repeat_words") > self.max_repeat_percent * of("n_words"))

    def noisy(self, of: Callable[[str], Column]) -> Column:
        """Too many symbols or repeated lines."""
        return (100 * of("n_symbols") > self.max_symbol_percent * of("n_words")) | (100 * of("n_dup_lines") > self.max_dup_line_percent * of("n_lines"))


def _judged_hosts(docs: DataFrame, limits: Limits, id_col: str, text_col: str, host_col: str) -> tuple[DataFrame, DataFrame]:
    """The measures of each document, and ``of_host`` with its ``failure_rate``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInPandas(_measured, f"id {id_type}, host string, " + ", ".join(f"{m} long" for m in [*MEASURES, "n_lines"]))
    base_failed = limits.base_failed(F.col)
    measured = stored(measured.withColumn("base_failed", base_failed).withColumn("failed", base_failed | limits.noisy(F.col)), "measured")
    return measured, stored(host_rates(measured).select(F.col("host").alias("of_host"), "failure_rate"), "host-rates")


def host_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: float) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``kept`` and ``failure_rate``.

    ``base_failed`` marks documents with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` % of their words in repeated runs. A document also fails with more
    than ``max_symbol_percent`` symbols per 100 words, or if more than ``max_dup_line_percent`` %
    of its lines repeat an earlier one. It is kept if it passes all four rules and its host's
    shrunk rate of failures, by any rule, is at most ``max_failure_rate``. Null hosts are one host. A null
    text is empty and fails. Repeated rows are judged one by one, and columns of ``docs`` other
    than the three named are ignored. ``limits`` are those of ``Limits``. An empty input gives an empty result.
    """
    limits = Limits(**limits)
    measured, hosts = _judged_hosts(docs, limits, id_col, text_col, host_col)
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    return judged.select(
        F.col("id").alias(id_col),
        *MEASURES,
        "base_failed",
        (~F.col("failed") & (F.col("failure_rate") <= limits.max_failure_rate)).alias("kept"),
        "failure_rate",
    )


@F.pandas_udf(StructType([StructField(m, LongType()) for m in [*MEASURES, "n_lines"]]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(*measure(text), len(filled_lines(text))) for text in texts], columns=[*MEASURES, "n_lines"])


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``host_quality`` keeps, with all their columns.

    Texts are measured a second time where they are, so that documents only meet the table of hosts
    and no text is moved. Ids may be null or repeat; each row is judged by itself.
    """
    limits = Limits(**limits)
    _, hosts = _judged_hosts(docs, limits, id_col, text_col, host_col)
    good_hosts = hosts.where(F.col("failure_rate") <= limits.max_failure_rate).select("of_host")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _measures(F.col(text_col).cast("binary")).alias("found"))
    found = lambda name: F.col("found")[name]
    good = rows.where(~(limits.base_failed(found) | limits.noisy(found)))
    good = good.join(good_hosts, F.col("doc")[host_col].cast("string").eqNullSafe(F.col("of_host")), "left_semi")
    return good.select("doc.*")
