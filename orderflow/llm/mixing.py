"""Mixing sources to target weights by repeating documents a Poisson number of times.

A source that should fill a larger share of the mix than it has gets a mean repetition rate
above one, others one below. Each document draws its number of copies from a Poisson
distribution with its source's rate, by inverting the distribution at a number hashed from
the seed and the document's id. Every run gives the same mix, and no document needs to know
of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source`` and ``size``, the characters of its texts; null sources are one source."""
    size = F.coalesce(F.length(F.col(text_col)), F.lit(0)).cast("long")
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """``source`` and ``weight``: sizes raised to an exponent below one favour small sources."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, the mean copies per document that give each source its share.

    The mix as a whole is ``epochs`` times as large as the input. A source without a positive
    weight gets the rate 0.
    """
    wanted = weights.select(F.col("source").alias("of_source"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    both = stored(sizes.join(wanted, F.col("source").eqNullSafe(F.col("of_source")), "left").fillna(0.0, ["weight"]), "mix-weights")
    total = both.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    if not total[0] or not total[1]:
        return both.select("source", F.lit(0.0).alias("rate"))
    share = F.when(F.col("size") > 0, F.col("weight") / total[1] * total[0] / F.col("size")).otherwise(0.0)
    return both.select("source", (share * epochs).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ... up to where double precision ends."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]).otherwise(F.array())


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """Documents repeated by their source's rate, in a random order over the whole result.

    ``rates`` has ``source`` and ``rate``. The result has the columns of ``docs``, and with
    ``copy_col`` the number of each copy from 1; a column of that name is replaced. The mean number of
    copies in a source is its rate; a rate of zero or a source without one gives none. Rows
    with the same id get the same number of copies, also those with a null id.
    """
    steps = rates.select(F.col("source").alias("of_source"), poisson_steps(F.col("rate")).alias("steps"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    rows = rows.join(stored(steps, "mix-rates"), F.col("source").eqNullSafe(F.col("of_source")))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) / F.lit(float(1 << 53))
    copies = rows.withColumn("copies", F.size(F.filter(F.col("steps"), lambda step: step <= point))).where("copies > 0")
    copies = copies.select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("copy"))
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != copy_col]
    return mixed.select(*kept, *([F.col("copy").alias(copy_col)] if copy_col else []))
