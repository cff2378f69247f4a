"""Importance resampling against a direct computation on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

from orderflow.llm.importance import crossing_runs, resample, runs, words

SCHEMA = "doc_id long, text string, id string, weight string, line string"


def features(text):
    data = re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", data)
    return len(found), [zlib.crc32(b" ".join(found[k : k + size])) % 10_000 for size in (1, 2, 3) for k in range(len(found) - size + 1)]


def expected(docs, target, percent, min_words):
    measured = [(doc, *features(text)) for doc, text in docs]
    s, t = collections.Counter(), collections.Counter()
    for _, _, found in measured:
        s.update(found)
    for text in target:
        t.update(features(text)[1])
    of_docs, of_target = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc, n_words, found in measured:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * of_docs / ((s[b] + 1) * of_target))) for b in found)
        draw = (int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((n_words >= min_words, (doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))))))
    able = sorted((row for fits, row in rows if fits), key=lambda row: (-row[3], row[0]))
    drawn = {row: k + 1 for k, row in enumerate(able[: percent * len(able) // 100])}
    return sorted((*row, drawn.get(row)) for _, row in rows)


def test_resample_equals_direct_computation(spark):
    rng = random.Random(4)
    vocabulary = ["Apple", "été", "x1", "3,4", "漢字", "B-C", "\t", "o'k"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(40)]
    docs = [(k, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\n \n"), (303, "one\ntwo\n\nthree\nfour"), (304, " ".join(rng.choices(vocabulary, k=50_000)))]
    target = ["Apple x1 été", None, "o'k\nApple"]
    frame = spark.createDataFrame([(*row, "a", "b", "c") for row in docs], SCHEMA)
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=20, min_words=5)
    got = sorted(tuple(row) for row in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert got == expected(docs, target, 20, 5)


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five"
    frame = spark.createDataFrame([(1, text, "", "", "")] * 4, SCHEMA)
    nothing = spark.createDataFrame([], "text string")
    assert sorted(row["rank"] or 0 for row in resample(frame, nothing, percent=50, min_words=5).collect()) == [0, 0, 1, 2]
    assert resample(frame.where("doc_id < 0"), nothing).count() == 0


def test_runs_within_and_across_lines_are_all_runs():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", " ", "\n"], k=20)).encode()
        lines = [words(line) for line in text.split(b"\n")]
        parts = [value for line in lines for found in runs(line) for value in found] + crossing_runs(lines)
        assert sorted(parts) == sorted(value for found in runs(words(text)) for value in found)
