"""A class-based bigram language model with classes learned by exchange clustering.

The probability of a word is that of its class after the previous word's class, times that of
the word within its class. Exchange clustering moves each word to the class in which the words
around it are least surprising. Every word before and after it counts as context: the most frequent words each
by itself, all others in groups by hash. A word's context counts are therefore fixed, and only a small table
of counts per class and context changes from sweep to sweep. All other work is spread over the data:

1. ``chunks``: texts become word numbers, a few million words to a row, with each row's own list of words.
2. ``shards``: every word's counts and contexts from all chunks meet in one of many vocabulary shards.
3. Sweeps read the shards; a sweep's result is the table of class and context counts.
4. Each chunk gets back the classes and counts of its own words. No task holds the vocabulary.
5. Texts become sequences of classes; their transitions are counted and the texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored
from orderflow.llm.words import word_hashes

CLASSES = 64
# Words that are contexts by themselves, contexts on one side of a word, and on both.
CONTEXTS = 127
SIDE = 256
CELLS = 2 * SIDE
SWEEPS = 3
ADDED = 0.1
CHUNK_WORDS = 1_000_000
SHARD_WORDS = 4_000_000
BLOCK_WORDS = 1 << 10
END = np.uint64(0x0123456789ABCDEF)
NO_CLASS = CLASSES


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers, byte by byte of all of them, compressed; their size comes first."""
    data = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    """The numbers that ``squeeze`` stored."""
    flat = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(flat, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers, as the steps between them."""
    return squeeze(np.diff(values, prepend=0))


def expand_sorted(data: bytes) -> np.ndarray:
    """The numbers that ``squeeze_sorted`` stored."""
    return np.cumsum(expand(data))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of each one's counts; all are below 2**32."""
    both = keys.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64)
    both.sort()
    keys = (both >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat((both & np.uint64(0xFFFFFFFF)).astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of texts as word numbers: the distinct words' hashes, then the numbers of each text."""
    part, made = TaskContext.get().partitionId(), 0
    held: list[tuple[int, bool, np.ndarray]] = []

    def flush() -> pd.DataFrame:
        nonlocal made
        numbers, words = pd.factorize(np.concatenate([w for _, _, w in held]))
        order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
        words, rank = words[order], np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        numbers = rank[numbers]
        lengths = np.array([len(w) for _, _, w in held], "<i8")
        learn = np.repeat([not h for _, h, _ in held], lengths)
        row = {
            "chunk": (part << 32) + made,
            "n_learned": int(learn.sum()),
            "docs": np.array([d for d, _, _ in held], "<i8").tobytes(),
            "held_out": np.array([h for _, h, _ in held], bool).tobytes(),
            "lengths": lengths.tobytes(),
            "numbers": squeeze(numbers),
            "words": words.astype("<u8").tobytes(),
            "counts": squeeze(np.bincount(numbers[learn], minlength=len(words))),
        }
        made += 1
        held.clear()
        return pd.DataFrame([row])

    for batch in batches:
        size = sum(len(w) for _, _, w in held)
        for doc, held_out, text in batch[["id", "held_out", "text"]].itertuples(index=False):
            held.append((doc, bool(held_out), np.append(word_hashes(text), END)))
            size += len(held[-1][2])
            if size >= CHUNK_WORDS:
                yield flush()
                size = 0
    if held:
        yield flush()


CHUNK_SCHEMA = "chunk long, n_learned long, docs binary, held_out binary, lengths binary, numbers binary, words binary, counts binary"


def _frequent(chunks: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words. Each chunk proposes its own most frequent ones."""

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"]):
                count = expand(counts)
                top = np.argsort(-count, kind="stable")[: 8 * CONTEXTS]
                yield pd.DataFrame({"word": np.frombuffer(words, "<u8")[top].view(np.int64), "n": count[top]})

    top = chunks.select("words", "counts").mapInPandas(propose, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r["word"] for r in top.orderBy(F.desc("n"), "word").limit(CONTEXTS).collect()], np.int64).view(np.uint64)


def _parts(frequent: np.ndarray, shards: int):
    """Splits each chunk's words by shard, with counts of the contexts beside them."""
    by_hash = np.argsort(frequent)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words, numbers = np.frombuffer(row.words, "<u8"), expand(row.numbers)
                at = np.minimum(np.searchsorted(frequent[by_hash], words), max(len(frequent) - 1, 0))
                context = CONTEXTS + (words % np.uint64(SIDE - CONTEXTS)).astype(np.int64)
                if len(frequent):
                    context = np.where(frequent[by_hash][at] == words, by_hash[at], context)
                learn = np.repeat(~np.frombuffer(row.held_out, bool), np.frombuffer(row.lengths, "<i8"))
                own, both = context[numbers], np.flatnonzero(learn[1:] & learn[:-1])
                pairs = np.concatenate([numbers[both + 1] * CELLS + own[both], numbers[both] * CELLS + SIDE + own[both + 1]])
                pairs, seen = np.unique(pairs, return_counts=True)
                shard, counts = (words % np.uint64(shards)).astype(np.int64), expand(row.counts)
                order = np.argsort(shard, kind="stable")
                found, starts = np.unique(shard[order], return_index=True)
                place = np.empty(len(words), np.int64)
                place[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
                owner = pairs // CELLS
                pair_order = np.argsort(shard[owner], kind="stable")
                keys, seen = (place[owner] * CELLS + pairs % CELLS)[pair_order], seen[pair_order]
                cuts = np.searchsorted(shard[owner][pair_order], np.append(found, shards))
                ends = np.append(starts[1:], len(words))
                yield pd.DataFrame(
                    [
                        (row.chunk, k, words[order[a:b]].tobytes(), squeeze(counts[order[a:b]]), squeeze_sorted(keys[c:d]), squeeze(seen[c:d]))
                        for k, a, b, c, d in zip(found, starts, ends, cuts[:-1], cuts[1:])
                    ],
                    columns=["chunk", "shard", "words", "counts", "pairs", "pair_counts"],
                )

    return split


PART_SCHEMA = "chunk long, shard long, words binary, counts binary, pairs binary, pair_counts binary"


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """One vocabulary shard from the parts of all chunks."""
    each = [np.frombuffer(w, "<u8") for w in parts["words"]]
    words, inverse = np.unique(np.concatenate(each), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate([expand(c) for c in parts["counts"]]), len(words)).astype("<i8")
    starts = np.cumsum([0, *map(len, each)])
    pairs = [inverse[(p := expand_sorted(x)) // CELLS + start] * CELLS + p % CELLS for x, start in zip(parts["pairs"], starts)]
    pairs, seen = add_up(np.concatenate(pairs), np.concatenate([expand(c) for c in parts["pair_counts"]]))
    row = [int(parts["shard"].iloc[0]), int(counts.sum()), int((counts > 0).sum()), words.tobytes(), squeeze(counts), squeeze_sorted(pairs), squeeze(seen)]
    return pd.DataFrame([row], columns=["shard", "n", "n_words", "words", "counts", "pairs", "pair_counts"])


SHARD_SCHEMA = "shard long, n long, n_words long, words binary, counts binary, pairs binary, pair_counts binary"


def assign(shard, frequent: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The class of each word of a shard after the sweeps that left these tables.

    A table has the count of each context in each class. A word goes to the class that makes its contexts most
    likely, after its own counts have been taken out of the class that it is in. Class 0 is for text ends alone, and
    a word without any neighbour to learn from goes to the class with the largest share of the text.
    """
    words = np.frombuffer(shard.words, "<u8")
    pairs, seen = expand_sorted(shard.pairs), expand(shard.pair_counts).astype(np.float64)
    owner, context = pairs // CELLS, pairs % CELLS
    totals, classes = np.bincount(owner, seen, len(words)), None
    for table in tables:
        smooth = table + ADDED
        sums = smooth.sum(axis=1)
        logs = np.log(smooth / sums[:, None]).T.astype(np.float32)
        best = np.full(len(words), int(table[1:].sum(axis=1).argmax()) + 1)
        for low in range(0, len(words), BLOCK_WORDS):
            high = min(low + BLOCK_WORDS, len(words))
            a, b = np.searchsorted(owner, [low, high])
            counts = np.zeros((high - low) * CELLS, np.float32)
            counts[pairs[a:b] - low * CELLS] = seen[a:b]
            gain = counts.reshape(-1, CELLS) @ logs
            if classes is not None:
                now = classes[owner[a:b]]
                rest = np.maximum(smooth[now, context[a:b]] - seen[a:b], ADDED)
                left = np.maximum(sums[now] - totals[owner[a:b]], ADDED * CELLS)
                gain[np.arange(high - low), classes[low:high]] = np.bincount(owner[a:b] - low, np.log(rest / left) * seen[a:b], high - low)
            gain[:, 0] = -np.inf
            best[low:high] = np.where(totals[low:high] > 0, gain.argmax(axis=1), best[low:high])
        best[words == END] = 0
        classes = best
    return classes


def _sweep(shards: DataFrame, frequent: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Context counts per class after one more sweep, and per class its words and their count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples(index=False):
                classes = assign(shard, frequent, tables)
                pairs, counts = expand_sorted(shard.pairs), expand(shard.counts)
                cells = np.bincount(classes[pairs // CELLS] * CELLS + pairs % CELLS, expand(shard.pair_counts), CLASSES * CELLS)
                sizes = np.concatenate([np.bincount(classes, counts, CLASSES), np.bincount(classes, counts > 0, CLASSES)])
                every = np.concatenate([cells, sizes]).astype(np.int64)
                yield pd.DataFrame({"cell": np.flatnonzero(every), "n": every[every > 0]})

    found = np.zeros(CLASSES * CELLS + 2 * CLASSES)
    for row in shards.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        found[row["cell"]] = row["n"]
    return found[: CLASSES * CELLS].reshape(CLASSES, CELLS), found[CLASSES * CELLS :].reshape(2, CLASSES)


def _seeds(shards: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """First table: class k has the contexts of the k-th most frequent word."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples(index=False):
                words, pairs = np.frombuffer(shard.words, "<u8"), expand_sorted(shard.pairs)
                rank = np.full(len(words), -1)
                for k, word in enumerate(frequent[:CLASSES]):
                    rank[words == word] = k
                mine = rank[pairs // CELLS] >= 0
                yield pd.DataFrame({"cell": rank[pairs[mine] // CELLS] * CELLS + pairs[mine] % CELLS, "n": expand(shard.pair_counts)[mine]})

    table = np.zeros(CLASSES * CELLS)
    for row in shards.mapInPandas(pick, "cell long, n long").collect():
        table[row["cell"]] = row["n"]
    return table.reshape(CLASSES, CELLS)


def _answers(frequent: np.ndarray, tables: list[np.ndarray]):
    """For each part of a chunk, the classes and counts of its words, in its order."""

    def answer(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        shard = next(right.itertuples(index=False))
        words, classes = np.frombuffer(shard.words, "<u8"), assign(shard, frequent, tables)
        counts, rows = expand(shard.counts), []
        for chunk, own in zip(left["chunk"], left["words"]):
            at = np.searchsorted(words, np.frombuffer(own, "<u8"))
            rows.append((chunk, int(shard.shard), classes[at].astype(np.uint8).tobytes(), squeeze(counts[at])))
        return pd.DataFrame(rows, columns=["chunk", "shard", "classes", "counts"])

    return answer


def _sequences(shards: int, n: int, n_words: int, sizes: np.ndarray):
    """Each text's known words, base score, class sequence, and log probability of words in classes."""
    base = n + ADDED * (n_words + 1)
    within = sizes[0] + ADDED * (sizes[1] + 1)

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        chunk = next(left.itertuples(index=False))
        words = np.frombuffer(chunk.words, "<u8")
        shard, classes, counts = (words % np.uint64(shards)).astype(np.int64), np.zeros(len(words), np.uint8), np.zeros(len(words), np.int64)
        for part in right.itertuples(index=False):
            mine = np.flatnonzero(shard == part.shard)
            classes[mine], counts[mine] = np.frombuffer(part.classes, np.uint8), expand(part.counts)
        known = counts > 0
        plain = np.log10((counts + ADDED) / base)
        emit = np.where(known, np.log10((counts + ADDED) / within[classes]), 0.0)
        classes = np.where(known, classes, NO_CLASS).astype(np.uint8)
        numbers, lengths = expand(chunk.numbers), np.frombuffer(chunk.lengths, "<i8")
        starts, sequence = np.cumsum(lengths) - lengths, classes[numbers]
        return pd.DataFrame(
            {
                "id": np.frombuffer(chunk.docs, "<i8"),
                "held_out": np.frombuffer(chunk.held_out, bool),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(known[numbers].astype(np.int64), starts),
                "base_score": np.add.reduceat(plain[numbers], starts),
                "emitted": np.add.reduceat(emit[numbers], starts),
                "classes": [sequence[a : a + k].tobytes() for a, k in zip(starts, lengths)],
            }
        )

    return score


SEQUENCE_SCHEMA = "id long, held_out boolean, n_tokens long, n_known long, base_score double, emitted double, classes binary"


def _steps(classes: bytes) -> np.ndarray:
    """Each class after the one before it, as one number; a text starts after a text end."""
    row = np.frombuffer(classes, np.uint8).astype(np.int64)
    return np.concatenate([[0], row[:-1]]) * (CLASSES + 1) + row


def _transitions(sequences: DataFrame) -> np.ndarray:
    """How often each class follows each other one in the texts to learn from."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((CLASSES + 1) ** 2, np.int64)
        for batch in batches:
            for classes in batch["classes"]:
                total += np.bincount(_steps(classes), minlength=len(total))
        yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

    table = np.zeros((CLASSES + 1) ** 2)
    learned = sequences.where("not held_out").select("classes").mapInPandas(count, "cell long, n long")
    for row in learned.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row["cell"]] = row["n"]
    return table.reshape(CLASSES + 1, CLASSES + 1)


def log_transitions(table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smoothed log10 probability of a class, or of an unknown word, after each class.

    Transitions are mixed with the classes' overall shares. An unknown word may come from any class; each
    class keeps the same small count for it as for every word of its own.
    """
    share = (table[:, :CLASSES].sum(axis=0) + ADDED) / (table[:, :CLASSES].sum() + ADDED * CLASSES)
    follow = table[:, :CLASSES]
    after = (follow + 10 * share) / (follow.sum(axis=1, keepdims=True) + 10)
    unknown = after @ (ADDED / (sizes[0] + ADDED * (sizes[1] + 1)))
    return np.log10(np.concatenate([after, unknown[:, None]], axis=1))


def class_model_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a class bigram model learned from those that aren't held out.

    One row per document: ``id_col``, ``held_out``, ``n_tokens`` (words and one text end), ``n_known`` (tokens seen in
    the texts to learn from), ``train_tokens``, ``base_score`` and ``score``. Both scores are log10 probabilities of the text: of
    single words with 0.1 added to each count, and of the class model. Both give all unseen words together
    the place of one more word. ``perplexity`` is that of the class model per token.

    Words are compared without regard to the case of A-Z. A null text is empty and has its end alone. Rows with
    a null id are left out; a null ``held_out`` counts as false; repeated rows count and are scored each. With nothing
    to learn from, every token is unknown.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    chunks = stored(rows.where("id is not null").mapInPandas(_chunks, CHUNK_SCHEMA), "chunks")
    frequent = _frequent(chunks)
    learned = chunks.agg(F.sum("n_learned")).first()[0] or 0
    count = max(1, -(-int(learned) // SHARD_WORDS))
    parts = stored(chunks.select("chunk", "held_out", "lengths", "numbers", "words", "counts").mapInPandas(_parts(frequent, count), PART_SCHEMA), "word-parts")
    shards = stored(parts.groupBy("shard").applyInPandas(_merge, SHARD_SCHEMA), "vocabulary")

    tables, sizes = [_seeds(shards, frequent)], np.zeros((2, CLASSES))
    for _ in range(SWEEPS):
        table, sizes = _sweep(shards, frequent, tables)
        tables.append(table)
    tables.pop()
    total = shards.agg(F.sum("n").alias("n"), F.sum("n_words").alias("n_words")).first()
    n, n_words = int(total["n"] or 0), int(total["n_words"] or 0)

    asked = parts.select("chunk", "shard", "words").groupBy("shard").cogroup(shards.groupBy("shard"))
    answers = asked.applyInPandas(_answers(frequent, tables), "chunk long, shard long, classes binary, counts binary")
    texts = chunks.select("chunk", "docs", "held_out", "lengths", "numbers", "words").groupBy("chunk").cogroup(answers.groupBy("chunk"))
    sequences = stored(texts.applyInPandas(_sequences(count, n, n_words, sizes), SEQUENCE_SCHEMA), "class-sequences")
    steps = log_transitions(_transitions(sequences), sizes).ravel()

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = batch.pop("emitted") + [float(steps[_steps(classes)].sum()) for classes in batch.pop("classes")]
            yield batch

    scored = sequences.mapInPandas(finish, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
