"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it leaves, with the
columns of ``documents``; the last one describes the token files it has written. Every stage's result is
stored before the next begins, so a lost executor never sets the work back by more than one stage.

``doc_id`` must be unique and not null: near-duplicate and benchmark decisions are matched by it.
Null texts fail the quality rules, other columns may be null, and an empty table passes through all stages.
Documents are joined by shuffles, never by broadcasting ids, whose number grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.decontaminate import contained_items
from orderflow.llm.host_quality import good_documents
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packed_tokens import read_tokens, token_files
from orderflow.llm.queries import END_ID, mix, tokenizer_path
from orderflow.llm.scratch import stored
from orderflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or come from a host that mostly fails."""
    return good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return docs.join(stored(near_duplicates(docs).where("kept").select("doc_id"), "distinct").hint("merge"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    found = contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that each source fills its share of the mix."""
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as packed token files, and list the documents as the files hold them.

    The mix is in random order already, and is written in that order.
    """
    return read_tokens(token_files(docs, tokenizer_path(), END_ID, in_given_order=True)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
