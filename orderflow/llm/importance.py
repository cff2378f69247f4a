"""Documents drawn by how much they resemble a target text collection.

Words and runs of two and three words are hashed into buckets. A bucket that is more frequent in the
target than in the documents speaks for a document, a rarer one against it; the sum is the
document's weight. With Gumbel noise added, the highest scores are a random sample without replacement
in which a document's chance grows with its weight.

Texts repeat many lines. For the counts, texts are therefore cut at line feeds, each distinct line of
the collection is counted once and its counts multiplied by its occurrences. Runs that cross a line feed
are added for each text by itself.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored

BUCKETS = 10_000
LONGEST_RUN = 3
GAIN_UNIT = 1000
#: A-Z become lower case; other ASCII characters than letters and digits become spaces.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def runs(found: list[bytes]) -> list[list[int]]:
    """Checksums of all runs of one, two and three words, joined by a space, by their first word."""
    spaced, sums = [b" " + word for word in found], [list(map(crc32, found))]
    for size in range(1, LONGEST_RUN):
        sums.append(list(map(crc32, spaced[size:], sums[-1])))
    return sums


def crossing_runs(lines: list[list[bytes]]) -> list[int]:
    """Checksums of the runs that begin in one line and end in a later one."""
    found: list[int] = []
    tail: list[bytes] = []
    for line in lines:
        if not line:
            continue
        head = line[: LONGEST_RUN - 1]
        near = tail + head
        for size, sums in enumerate(runs(near), 1):
            found += sums[max(0, len(tail) - size + 1) : len(tail)]
        tail = (tail + line)[-(LONGEST_RUN - 1) :]
    return found


def bucket_counts(lines: DataFrame, texts: DataFrame) -> np.ndarray:
    """How many runs fall into each bucket.

    ``lines`` has ``line`` and ``times`` with each distinct line once; ``texts`` has whole texts in ``text``,
    of which only the runs across lines are counted here.
    """

    def counted(sums: Iterator[tuple[list[int], int]]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for found, times in sums:
            np.add.at(total, np.asarray(found, np.int64) % BUCKETS, times)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return counted((sum(runs(words(line)), []), times) for batch in batches for line, times in zip(batch["line"], batch["times"]))

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return counted((crossing_runs(list(map(words, text.split(b"\n")))), 1) for batch in batches for text in batch["text"] if text)

    parts = lines.mapInPandas(within, "bucket long, n long").unionByName(texts.mapInPandas(across, "bucket long, n long"))
    total = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def run_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Runs per bucket over all texts, with each distinct line looked at once."""
    whole = texts.select(F.col(text_col).cast("binary").alias("text"))
    lines = texts.select(F.explode(F.split(F.col(text_col).cast("string"), "\n")).alias("line")).where("line != ''")
    return bucket_counts(lines.groupBy("line").agg(F.count("*").alias("times")).select(F.col("line").cast("binary"), "times"), whole)


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """What one run of each bucket adds to a weight: the log of how much likelier the target makes it."""
    of_target, of_source = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(GAIN_UNIT * math.log((t + 1) * of_source / ((s + 1) * of_target))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def _weights(gains: np.ndarray):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                lines = Counter((text or b"").split(b"\n"))
                n_words = n_features = weight = 0
                for line, times in lines.items():
                    sums = runs(words(line))
                    weight += times * int(sum(gains[np.asarray(s, np.int64) % BUCKETS].sum() for s in sums))
                    n_words += times * len(sums[0])
                if len(lines) > 1:
                    weight += int(gains[np.asarray(crossing_runs(list(map(words, text.split(b"\n")))), np.int64) % BUCKETS].sum())
                n_features = sum(max(0, n_words - size) for size in range(LONGEST_RUN))
                found.append((n_words, n_features, weight))
            yield pd.concat([batch[["id"]], pd.DataFrame(found, columns=["n_words", "n_features", "weight"], dtype="int64")], axis=1)

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, where it is drawn, its ``rank``.

    ``percent`` % of the documents with at least ``min_words`` words are drawn, in order of their
    scores; ties go to the smaller id. A null text has no words and weight 0, and is never drawn.
    Repeated rows are weighed and drawn one by one, with equal scores. Other columns are ignored. An empty
    table of documents gives an empty result; an empty target gives rare buckets the higher weight.
    """
    gains = bucket_gains(run_counts(target, text_col), run_counts(docs, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    weighed = rows.mapInPandas(_weights(gains), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-GAIN_UNIT * F.log(-F.log(draw)))
    weighed = stored(weighed, "weights")
    # A place is the partition's number followed by the row's number in it.
    placed = weighed.withColumn("score", F.col("weight") + noise).withColumn("able", F.col("n_words") >= min_words)
    placed = stored(placed.orderBy(F.desc("able"), F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id()), "scores")
    part = F.shiftrightunsigned("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    parts = parts.select("part", before.alias("before"), F.floor(F.sum("able_rows").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
