"""Near-duplicate documents by circulant MinHash, banding and exact verification.

Each document is the set of its distinct word shingles. One fixed permutation places the
shingles on the ring of 64-bit integers; a second one, shifted by one place per coordinate,
gives every coordinate of the signature its own order (C-MinHash). Documents that agree in
all rows of a band are candidates, and a candidate pair is linked only after its whole sets
have been compared.

Large groups of copies never turn into all their pairs:

* Documents with equal sets are one class, held by its smallest id.
* In each band's bucket every class is first compared with one centre only: the class whose
  buckets are largest, which in a group of edited copies is the one with the fewest edits.
  Most groups are connected after that.
* Only classes of one bucket that are still in different components are paired. A bitmap of
  each set gives an upper bound of the overlap that is never too low; pairs it rules out are
  not read. Of the others, each class is compared with its most promising partner per
  component first, and with the rest only where that left the components apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import components
from orderflow.llm.scratch import stored
from orderflow.llm.words import scramble, shared, shingles, word_hashes

BANDS, ROWS = 16, 4
PRINT = [f"print_{k}" for k in range(16)]
_BLOCK = 512


def least_hashes(members: np.ndarray, size: int, step: int | None = None) -> np.ndarray:
    """``size`` MinHash coordinates of 64-bit values, from two permutations.

    With ``step``, one row of coordinates for each run of ``step`` values.
    """
    if not len(members):
        return np.full(size if step is None else (0, size), np.iinfo(np.uint64).max, np.uint64)
    shifts, run = np.arange(size, dtype=np.uint64), step or _BLOCK
    placed = np.pad(scramble(members), (0, -len(members) % run if step or len(members) > run else 0), "edge")
    run, least = min(run, len(placed)), []
    stride = max(1, _BLOCK // run) * run
    for start in range(0, len(placed), stride):
        ring = placed[start : start + stride, None] - shifts
        ring *= np.uint64(0xD6E8FEB86659FD93)
        ring ^= ring >> np.uint64(32)
        ring *= np.uint64(0xCA5A826395121157)
        least.append(ring.reshape(-1, run, size).min(axis=1))
    rows = np.concatenate(least)
    return rows.min(axis=0) if step is None else rows


def bands(sketch: np.ndarray) -> np.ndarray:
    """One value per band; equal for two sketches if all rows of the band are equal."""
    rows = sketch.reshape(BANDS, ROWS)
    mixed = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        mixed = scramble(mixed + rows[:, k])
    return mixed


def bitmap(members: np.ndarray) -> np.ndarray:
    """A set of hashes as a bitmap of ``64 * len(PRINT)`` bits."""
    bits = np.zeros(64 * len(PRINT), bool)
    bits[members % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def possible_overlap(left: str, right: str) -> str:
    """SQL for an upper bound of the shared shingles of two rows: a bit that only one bitmap
    has stands for at least one shingle that the other set lacks."""
    only_left = " + ".join(f"bit_count({left}.{c} & ~{right}.{c})" for c in PRINT)
    only_right = " + ".join(f"bit_count({right}.{c} & ~{left}.{c})" for c in PRINT)
    return f"least({left}.n_shingles - ({only_left}), {right}.n_shingles - ({only_right}))"


def may_link(left: str, right: str, percent: int) -> str:
    """SQL that is false only for pairs whose similarity is surely below ``percent``.

    The smaller set's bound is at most the mean of both, which takes half the work to compute
    and rules out most pairs, so it is checked first.
    """
    both = f"({left}.n_shingles + {right}.n_shingles)"
    differing = " + ".join(f"bit_count({left}.{c} ^ {right}.{c})" for c in PRINT)
    by_mean = f"{100 + percent} * ({both} - ({differing})) >= {2 * percent} * {both}"
    return f"{by_mean} and {100 + percent} * {possible_overlap(left, right)} >= {percent} * {both}"


def _sketches(width: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                members = shingles(word_hashes(text), width)
                one, two = scramble(members).sum(dtype=np.uint64), scramble(~members).sum(dtype=np.uint64)
                found = bands(least_hashes(members, BANDS * ROWS)).view(np.int64) if len(members) else None
                rows.append((doc, len(members), int(one.astype(np.int64)), int(two.astype(np.int64)), found, *bitmap(members)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_a", "set_b", "bands", *PRINT])

    return sketch


def _links(width: int, percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, other = b, shingles(word_hashes(text_b), width)
                own = shingles(word_hashes(text_a), width)
                both = shared(own, other)
                if 100 * both >= percent * (len(own) + len(other) - both):
                    linked.append((a, b))
            yield pd.DataFrame(linked, columns=["a", "b"]).astype("int64")

    return compare


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts are similar enough.

    ``a`` is joined first: it has few pairs, while one ``b`` may have very many, and Spark
    splits the last join where its partitions get large.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    used = stored(texts.join(ends, "id", "left_semi"), "candidate-texts")
    with_a = pairs.join(used.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(used.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInPandas(_links(width, percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if ``100 * shared shingles >= percent * distinct shingles of
    both``. ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that has it. Words are compared without regard to the case of A-Z.

    A pair that just reaches 80 % is found with a probability of 0.9998, one at 85 % with
    0.99999; a pair that is found is never wrong. Other columns of ``docs`` are ignored. A text
    shorter than ``width`` words is one shingle. A null or blank text has no shingle and is
    linked with nothing. Rows with a null id are left out, and exact repeats of a row count
    once. Rows that share an id but not the words are compared one by one and give a row each.
    An empty input gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(f"{c} long" for c in PRINT)
    sketches = stored(texts.mapInPandas(_sketches(width), schema).dropDuplicates(["id", *same_set]), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first")), "classes")
    firsts = stored(sketches.join(classes.select(F.col("first").alias("id"), *same_set), ["id", *same_set], "left_semi"), "firsts")
    prints = firsts.select("id", "n_shingles", *PRINT)

    entries = stored(firsts.select("id", F.explode("bands").alias("bucket")), "buckets")
    sizes = stored(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    # most buckets hold a single class, so later steps read only a small part of the entries
    entries = stored(entries.join(sizes, "bucket"), "shared-buckets")
    weights = stored(entries.groupBy("id").agg(F.sum("size").alias("weight")), "weights")
    entries = stored(entries.join(weights, "id").select("id", "bucket", "weight"), "weighted-buckets")
    centres = stored(entries.groupBy("bucket").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre")), "centres")

    stars = entries.join(centres, "bucket").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    sides = stored(stars, "stars").join(prints.alias("l"), F.col("l.id") == F.col("a")).join(prints.alias("r"), F.col("r.id") == F.col("b"))
    stars = stored(sides.where(may_link("l", "r", percent)).select("a", "b"), "likely-stars")
    known = components(stored(verified(stars, texts, width, percent), "star-links"))

    def component_of(ids: DataFrame) -> DataFrame:
        return ids.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))

    labelled = stored(component_of(entries.select("id", "bucket")), "labelled")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = stored(labelled.join(mixed.select("bucket"), "bucket", "left_semi").join(prints, "id"), "open-buckets")
    rest = apart.alias("l").join(
        apart.alias("r"),
        (F.col("l.bucket") == F.col("r.bucket")) & F.expr(f"l.id > r.id and l.component != r.component and {may_link('l', 'r', percent)}"),
    )
    rest = rest.selectExpr("l.id a", "r.id b", "l.component component_a", "r.component component_b", f"{possible_overlap('l', 'r')} overlap")
    rest = stored(rest.distinct(), "rest")
    best = rest.groupBy("a", "component_b").agg(F.max_by("b", "overlap").alias("b")).select("a", "b")
    best = best.unionByName(rest.groupBy("b", "component_a").agg(F.max_by("a", "overlap").alias("a")).select("a", "b")).distinct()
    tree = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    known = components(tree.unionByName(verified(stored(best, "best"), texts, width, percent)))

    ends = known.select("node", "component")
    left_over = rest.select("a", "b").join(ends.toDF("a", "top_a"), "a", "left").join(ends.toDF("b", "top_b"), "b", "left")
    left_over = left_over.where("coalesce(top_a, a) != coalesce(top_b, b)").select("a", "b").join(best, ["a", "b"], "left_anti")
    tree = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    known = components(tree.unionByName(verified(stored(left_over, "left-over"), texts, width, percent)))

    of_class = classes.join(known.withColumnRenamed("node", "first"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    found = sketches.select("id", *same_set).join(stored(of_class, "class-components"), same_set, "left")
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
