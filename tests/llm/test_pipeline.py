"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """Two hosts with clean texts, one copy and one near copy, a benchmark leak, a short text and a null."""
    rng = random.Random(8)
    words = [a + b + c for a in "bdfglmn" for b in ("ai", "o", "u") for c in "krst"]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    item = " ".join(rng.choices(words, k=20))
    texts += [texts[0], texts[1] + " more", f"{texts[2][:300]} {item} {texts[3][:300]}", "short text", None]
    folder = f"{scratch}/pipeline-tables"
    rows = [(k, text, "en", f"host{k % 2}", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_on_what_the_last_one_left(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
        docs = result.checkpoint()
        left.append({row.doc_id: row.text for row in docs.collect()})
    assert set(left[0]) == set(range(63))
    assert set(left[1]) == set(range(60)) | {62}
    assert set(left[2]) == set(range(60))
    assert set(left[3]) <= set(left[2]) and all(left[2][doc] == text for doc, text in left[3].items())


def test_whole_run_and_empty_table(spark, tables, scratch):
    tokens = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in tokens} <= set(range(60)) and len(tokens) > 40
    starts = sorted((row.start, row.n_tokens) for row in tokens)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    folder = f"{scratch}/pipeline-empty"
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
