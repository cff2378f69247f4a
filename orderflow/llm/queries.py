"""The operators applied to whole tables; each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.archive import restore, write_archive
from orderflow.llm.class_model import class_model_scores
from orderflow.llm.decontaminate import contained_items
from orderflow.llm.host_quality import host_quality
from orderflow.llm.importance import resample
from orderflow.llm.language_id import identify_languages, train_language_model
from orderflow.llm.mixing import mix_sources, repetition_rates, source_sizes, tempered_weights
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packed_tokens import read_tokens, token_files
from orderflow.llm.scratch import scratch_path
from orderflow.llm.surrogates import pseudonymize
from orderflow.llm.url_filter import UrlFilter, filter_urls
from orderflow.sources.tables import read_table

#: Sites and sections whose verdict is known.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
CAPTURE_DATE = "2026-01-01T00:00:00Z"
MIX_EXPONENT = 0.7
MIX_SEED = 20260101
END_ID = 1


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each text is; a tenth of the documents is held out from learning."""
    return class_model_scores(read_table(spark, sf_dir, "documents"), held_out=fold("doc_id", 10) == 0)


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by their URLs."""
    return filter_urls(read_table(spark, sf_dir, "pages"), UrlFilter(URL_RULES))


def find_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return contained_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)


def mix(docs: DataFrame, copy_col: str | None = None) -> DataFrame:
    """Documents in a random order, with small sources repeated and large ones thinned."""
    sizes = source_sizes(docs)
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes, MIX_EXPONENT)), MIX_SEED, copy_col=copy_col)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training mix of all documents; ``copy`` numbers the copies of each."""
    return mix(read_table(spark, sf_dir, "documents"), copy_col="copy")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    return host_quality(read_table(spark, sf_dir, "documents"))


def pack_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids and list them as the files hold them."""
    return read_tokens(token_files(read_table(spark, sf_dir, "documents"), tokenizer_path(), END_ID)).withColumnRenamed("id", "doc_id")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and describe the records that the archive gives back."""
    folder = scratch_path(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), folder, CAPTURE_DATE)
    return restore(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"),
        F.sha2("record", 256).alias("record_digest"),
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; a third of them is held out from training."""
    docs, held_out = read_table(spark, sf_dir, "documents"), fold("doc_id", 3) == 1
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def replace_personal_data(spark: SparkSession, sf_dir: str, key: str = "orderflow") -> DataFrame:
    """Documents with surrogates in place of personal data; pass a secret key of your own."""
    return pseudonymize(read_table(spark, sf_dir, "documents"), key)


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights of all documents by their resemblance to the benchmark, and the twentieth that is drawn."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
