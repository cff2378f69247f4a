"""Language identification from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, the runs of two to four bytes inside words,
hashed to a fixed number of rows. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled texts. Because the softmax is linear, the
trained model is one small table of a score per subword and language. Scores are calibrated
on sampled texts that training did not see, which also gives the score below which a
prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import SPACE, pieces

BUCKET_BITS = 16
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def subwords(text: bytes) -> np.ndarray:
    """Hashed runs of two to four bytes that lie in one word with the blanks around it."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    codes, blank = _LOWER[data], SPACE[data]
    codes[blank] = 32
    found, run, inner = [], codes, np.zeros(len(codes), bool)
    for size in (2, 3, 4):
        run = (run[:-1] << np.uint32(8)) | codes[size - 1 :]
        inner = blank[:-1] & blank[1:] if size == 2 else inner[:-1] | blank[size - 2 : len(blank) - 1]
        hashed = (run ^ np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        found.append((hashed ^ (hashed >> np.uint32(15)))[~inner] * np.uint32(0xC2B2AE35) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``scores`` has a row per subword bucket and a column per language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    accept: float

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        total, count = np.zeros(len(self.languages)), 0
        for piece in pieces(text):
            rows = subwords(piece)
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
            count += len(rows)
        shares = softmax(total / max(count, 1) + self.bias)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 16, epochs: int = 12, rate: float = 20.0, precision: float = 0.99) -> LanguageModel:
    """Train on subword bags (buckets and their shares in a text) and calibrate on every fifth."""
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    random = np.random.default_rng(0)
    table = random.uniform(-1 / dims, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    weights, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    held = np.arange(len(bags)) % 5 == 4
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for k in random.permutation(train):
            rows, shares = bags[k]
            own = table[rows]
            mean = shares @ own
            error = softmax(mean @ weights + bias)
            error[wanted[k]] -= 1
            table[rows] = own - step * shares[:, None] * (weights @ error)
            weights -= step * 0.05 * np.outer(mean, error)
            bias -= step * 0.001 * error
    scores = table @ weights
    checks = np.flatnonzero(held) if held.any() else train
    logits = np.array([bags[k][1] @ scores[bags[k][0]] + bias for k in checks])
    truth = wanted[checks]

    def loss(scale: float) -> float:
        return -np.log(softmax(logits * scale)[np.arange(len(truth)), truth] + 1e-12).mean()

    scale = min(np.geomspace(0.05, 20, 60), key=loss)
    shares = softmax(logits * scale)
    order = np.argsort(-shares.max(axis=1), kind="stable")
    right = np.cumsum(shares.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    accept = float(shares.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(languages, (scores * scale).astype(np.float32), bias * scale, accept)


def texts_per_language(counts: list[int], sample_size: int) -> float:
    """The most texts that each language may give so that all together give ``sample_size``."""
    left = sample_size
    for k, count in enumerate(sorted(counts)):
        most = left / (len(counts) - k)
        if count > most:
            return most
        left -= count
    return float(max(counts, default=0))


def train_language_model(labelled: DataFrame, sample_size: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on about ``sample_size`` of the labelled texts, chosen by a hash of their ids.

    The bound keeps training on one machine; each sampled text is used whole. Languages share the
    sample evenly, and one with fewer texts than its part is taken whole, so that rare languages
    are learned from tables of any size. Rows without a text or
    language are not used. Without any labelled text there is no model.
    """
    rows = labelled.select(F.xxhash64(F.lit(17), F.col(id_col)).alias("place"), F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    most = texts_per_language(list(counts.values()), sample_size)
    shares = F.create_map(*(F.lit(value) for lang, count in counts.items() for value in (lang, min(1.0, most / count))))
    chosen = rows.where(F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53)) < shares[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for place, text, lang in batch[["place", "text", "lang"]].itertuples(index=False):
                sums = sum(np.bincount(subwords(piece), minlength=1 << BUCKET_BITS) for piece in pieces(text))
                buckets = np.flatnonzero(sums)
                found.append((place, lang, buckets.astype("<i4").tobytes(), sums[buckets].astype("<i4").tobytes()))
            yield pd.DataFrame(found, columns=["place", "lang", "buckets", "counts"])

    sample = sorted(chosen.mapInPandas(count, "place long, lang string, buckets binary, counts binary").collect())
    bags = []
    for row in sample:
        counts = np.frombuffer(row["counts"], "<i4").astype(np.float32)
        bags.append((np.frombuffer(row["buckets"], "<i4"), counts / max(counts.sum(), 1)))
    return fit(bags, [row["lang"] for row in sample]) if bags else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred``, ``score`` and ``accepted``.

    A text that is null or has no letter, and every text without a model, gets ``und`` with score 0.
    ``accepted`` is false for these and where the score is below the model's calibrated threshold.
    Only the text is read; other columns are ignored, and repeated rows are judged one by one.
    """
    text = F.col(text_col)
    readable = F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(readable, text.cast("binary")).alias("text"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, body in zip(batch["id"], batch["text"]):
                lang, score = (UNKNOWN, 0.0) if body is None or model is None else model.predict(body)
                found.append((doc, lang, score, lang != UNKNOWN and score >= model.accept))
            yield pd.DataFrame(found, columns=["id", "lang_pred", "score", "accepted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(judge, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
