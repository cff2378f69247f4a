"""Each operator against a direct computation on small rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import archive, class_model, decontaminate, host_quality, language_id, mixing, near_duplicates, packed_tokens, surrogates, url_filter
from orderflow.llm.components import components
from orderflow.llm.words import shingles, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, kept string, id string, bucket long"


def frame(spark, rows):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, lang, source, "x", "y", 1) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, nulls, blanks, one word, one long text."""
    rng = random.Random(3)
    vocabulary = {"en": [f"w{k}a" for k in range(400)], "de": [f"ü{k}ß" for k in range(400)]}
    out = []
    for k in range(60):
        lang = ("en", "de")[k % 2]
        out.append((k, " ".join(rng.choices(vocabulary[lang], k=rng.randint(30, 120))), lang, f"s{k % 3}"))
    for k in range(60, 90):
        words = out[k % 4][1].split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = "edited"
        out.append((k, " ".join(words).upper() if k % 2 else "\t".join(words), out[k % 4][2], None))
    out += [(90, None, None, None), (91, "", "en", "s1"), (92, " \n ", None, "s1"), (93, "One", "en", "s1"), (94, "one", "en", "s1"), (95, "12 34 !!", "en", "s2")]
    out.append((96, " ".join(rng.choices(vocabulary["en"], k=30_000)), "en", "s0"))
    return out


def split(text, fold=True):
    data = (text or "").encode()
    return (data.lower() if fold else data).split()


def sets(rows, width):
    found = {}
    for doc, text, *_ in rows:
        words = split(text)
        size = min(width, max(1, len(words)))
        found[doc] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
    return found


def test_near_duplicates_equal_brute_force(spark, rows):
    docs, parent = sets(rows, 3), {r[0]: r[0] for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in docs:
        for b in docs:
            if b < a and docs[a] and 100 * len(docs[a] & docs[b]) >= 85 * len(docs[a] | docs[b]):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    got = near_duplicates.near_duplicates(frame(spark, rows + rows[:2]), width=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(d, len(s), top(d), top(d) == d) for d, s in docs.items()}
    assert len(got) == len(rows)
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_buckets_of_one_document_are_dropped_once(spark, rows, monkeypatch):
    read, store = {}, near_duplicates.stored

    def stored(df, name):
        read[name] = df.inputFiles()
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "stored", stored)
    near_duplicates.near_duplicates(frame(spark, rows), width=3, percent=85)
    assert {name for name, files in read.items() if any("/buckets-" in f for f in files)} == {"bucket-sizes", "shared-buckets"}


def test_pairs_are_ruled_out_by_the_smaller_bound(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 300, dtype=np.uint64)
    members = [np.unique(np.concatenate([base[cut:], draw.integers(0, 2**63, more, dtype=np.uint64)])) for cut in (0, 20, 45, 50, 150) for more in (0, 25, 48, 60, 200)]
    prints = [near_duplicates.bitmap(m) for m in members]
    table = spark.createDataFrame([(k, len(m), *map(int, p)) for k, (m, p) in enumerate(zip(members, prints))], ["id", "n_shingles", *near_duplicates.PRINT])
    pairs = table.alias("l").crossJoin(table.alias("r")).where(near_duplicates.may_link("l", "r", 85)).selectExpr("l.id a", "r.id b")
    found, expected = {tuple(r) for r in pairs.collect()}, set()
    bits = [np.unpackbits(p.view(np.uint8)).astype(bool) for p in prints]
    for a, (x, left) in enumerate(zip(members, bits)):
        for b, (y, right) in enumerate(zip(members, bits)):
            if 185 * min(len(x) - (left & ~right).sum(), len(y) - (right & ~left).sum()) >= 85 * (len(x) + len(y)):
                expected.add((a, b))
            assert (a, b) in found or 100 * len(np.intersect1d(x, y)) < 85 * len(np.union1d(x, y))
    assert found == expected and len(members) < len(found) < len(members) ** 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 150)}}


def test_benchmark_items_equal_brute_force(spark, rows):
    passage = rows[4][1].split()[:25]
    items = [(1, " ".join(passage)), (2, " ".join(passage[:20] + ["other"] * 3)), (3, "too short"), (4, None), (None, "a b c d e f"), (5, rows[96][1][:900])]
    docs = [*rows, (200, rows[96][1] + " " + " ".join(passage).upper(), "en", "s0")]
    wide = {d: s for d, s in sets(docs, 5).items()}
    want = set()
    for item, members in sets([i for i in items if i[0] and len(split(i[1])) >= 5], 5).items():
        want |= {(d, item) for d, s in wide.items() if 100 * len(members & s) >= 80 * len(members)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contained_items(frame(spark, docs), benchmark, block_bytes=300)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and (200, 1) in want
    assert decontaminate.contained_items(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    """Made-up questions: of a few words, and in scripts without blanks."""
    items = [(1, "Who was\nfirst?"), (2, "地球到太阳有多远？"), (3, "ใครมาก่อน"), (4, " \t"), (5, "who was first?")]
    docs = [(1, "He asked: WHO was  first? Nobody", None, None), (2, "问题是地球到太阳有多远？没有人知道", None, None), (3, "who was first?x", None, None), (4, "คำถามใครมาก่อนนะ", None, None), (5, None, None, None)]
    got = decontaminate.contained_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in got.collect()} == {(1, 1, 1.0), (1, 5, 1.0), (2, 2, 1.0), (4, 3, 1.0)}


def test_class_model_counts_equal_brute_force(spark, rows):
    held = F.col("doc_id") % 10 == 0
    got = {r.doc_id: r for r in class_model.class_model_scores(frame(spark, rows), held).collect()}
    counts = collections.Counter(w for d, t, *_ in rows if d % 10 for w in [*split(t), None])
    n, size = sum(counts.values()), len(counts)
    for doc, text, *_ in rows:
        words, row = [*split(text), None], got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (size + 1))) for w in words))
    assert class_model.class_model_scores(frame(spark, []), held).count() == 0


def test_class_model_counts_every_neighbour(spark):
    """Made-up texts with more distinct words than are contexts by themselves."""
    texts = [" ".join(f"w{(7 * k + j) % 400}" for j in range(50)) for k in range(40)]
    docs = spark.createDataFrame([(k, False, t.encode()) for k, t in enumerate(texts)], "id long, held_out boolean, text binary").coalesce(1)
    chunks = docs.mapInPandas(class_model._chunks, class_model.CHUNK_SCHEMA)
    split = class_model._parts(class_model._frequent(chunks), 3)
    parts = chunks.select("chunk", "held_out", "lengths", "numbers", "words", "counts").mapInPandas(split, class_model.PART_SCHEMA)
    seen = [class_model.expand(r.pair_counts).sum() for r in parts.groupBy("shard").applyInPandas(class_model._merge, class_model.SHARD_SCHEMA).collect()]
    assert len(seen) == 3 and sum(seen) == 2 * (40 * 51 - 1)


def test_class_model_learns_word_order(spark):
    """Made-up sentences in which articles, nouns and verbs follow each other."""
    rng = random.Random(1)
    sentence = lambda: f"{rng.choice(['the', 'a', 'this'])} noun{rng.randrange(60)} verb{rng.randrange(40)}"
    docs = frame(spark, [(k, " ".join(sentence() for _ in range(40)), None, None) for k in range(200)])
    held_out = class_model.class_model_scores(docs, F.col("doc_id") % 10 == 0).where("held_out")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.85 * base


def test_transitions_and_emissions_sum_to_one():
    sizes = np.array([[50.0, 30, 0, 20], [5.0, 3, 0, 2]])
    sizes = np.pad(sizes, ((0, 0), (0, class_model.CLASSES - 4)))
    table = np.random.default_rng(1).integers(0, 9, (class_model.CLASSES + 1,) * 2).astype(float)
    after = 10 ** class_model.log_transitions(table, sizes)
    known = (sizes[0] + 0.1 * sizes[1]) / (sizes[0] + 0.1 * (sizes[1] + 1))
    assert np.allclose(after[:, :-1] @ known + after[:, -1], 1)


def test_quality_measures_and_host_verdicts(spark):
    texts = {1: "a b c d e f g h x a b c d e f g h", 2: "x\nx\n\n \nx y", 3: "é# $ü\n", 4: None, 5: ""}
    assert host_quality.measure(texts[1].encode()) == (17, 17, 0, 0, 16)
    assert host_quality.measure(texts[2].encode()) == (4, 4, 0, 1, 0)
    assert host_quality.measure(texts[3].encode()) == (2, 4, 2, 0, 0)
    assert host_quality.measure(None) == host_quality.measure(b"") == (0, 0, 0, 0, 0)
    good = " ".join(f"w{k}" for k in range(30))
    docs = [(k, good if k % 10 == 0 else "short", "en", "bad") for k in range(100)]
    docs += [(k, "short" if k % 20 == 0 else good, "en", f"fine{k % 5}") for k in range(100, 600)] + [(600, good, "en", None), (601, "short", "en", "new"), (602, good, "en", "new")]
    got = {r.doc_id: r for r in host_quality.host_quality(frame(spark, docs)).collect()}
    assert len(got) == len(docs)
    assert all(got[d].base_failed == (t == "short") for d, t, *_ in docs)
    assert not any(got[k].kept for k in range(100)) and got[600].kept and got[602].kept
    assert host_quality.host_quality(frame(spark, [])).count() == 0


def test_symbols_and_repeated_lines_fail_texts_and_hosts(spark):
    """All texts are made up for the test."""
    good = " ".join(f"w{k}" for k in range(30))
    noisy, repeated = good + " #|#|#|#|", good + "\nmenu" * 4
    docs = [(k, good, "en", f"fine{k % 5}") for k in range(200)] + [(200, noisy, "en", "fine0"), (201, repeated, "en", "fine1"), (202, good + " #1\nmenu\nmenu", "en", "fine2")]
    docs += [(k, good if k % 10 == 0 else noisy, "en", "junk") for k in range(300, 400)]
    got = {r.doc_id: r for r in host_quality.host_quality(frame(spark, docs)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert not got[200].kept and not got[201].kept and not any(got[k].kept for k in range(300, 400))
    assert all(got[k].kept for k in range(200))
    loose = host_quality.host_quality(frame(spark, docs), max_symbol_percent=100, max_dup_line_percent=100)
    assert loose.where("kept").count() == len(docs)


def test_url_rules_and_terms(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://badexample.com/en/casino": ("badexample.com", "/en/casino", "com/", "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://x.org/casino": ("x.org", "/casino", None, "block"),
        "http://x.org/casinos-free": ("x.org", "/casinos-free", None, "allow"),
        "http://free.org/free-bets": ("free.org", "/free-bets", None, "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "z") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.filter_urls(pages, url_filter.UrlFilter(rules)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_mix_reaches_the_target_shares(spark):
    docs = frame(spark, [(k, "abcde" * 4, "en", "big" if k % 10 else None) for k in range(8000)])
    sizes = mixing.source_sizes(docs)
    weights = spark.createDataFrame([("big", 0.5), (None, 0.5)], "source string, weight double")
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(sizes, weights), seed=5, copy_col="kept")
    counts = {r.source: (r.n, r.m) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("kept").alias("m")).collect()}
    assert counts["big"][0] == pytest.approx(4000, rel=0.06) and counts[None][0] == pytest.approx(4000, rel=0.06)
    assert set(mixed.columns) == set(docs.columns)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs, mixing.repetition_rates(sizes, weights), 5, copy_col="kept").collect()), key=str)
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.5))).first()[0]
    assert steps[3] == pytest.approx(sum(math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(4)))


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packing_is_exact(bits, tmp_path):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150_001).astype(np.uint32)
    packed_tokens.write_file(str(tmp_path / "a.tok"), bits, np.array([4, 9]), np.array([1000, 149_001]), ids)
    file = packed_tokens.PackedFile(str(tmp_path / "a.tok"))
    assert (file.ids(0, len(ids)) == ids).all() and (file.ids(65_000, 131_100) == ids[65_000:131_100]).all() and len(file.ids(5, 5)) == 0


def test_token_files_equal_the_tokenizer(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(300, "it's I'll a.b).c <|endoftext|> ΣΑΣ İx é..,", "en", None), (301, "5.5$ x\x1cy", "en", None)]
    docs, start = [*odd, *rows], 0
    got = {r.id: r for r in packed_tokens.read_tokens(packed_tokens.token_files(frame(spark, docs), path, 1)).collect()}
    for doc, text, *_ in sorted(docs, key=lambda r: r[0]):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1] if doc in (300, 301, 90, 93) else None
        row = got[doc]
        assert row.start == start
        if ids:
            assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += row.n_tokens
    assert packed_tokens.read_tokens(packed_tokens.token_files(frame(spark, []), path, 1)).count() == 0


def test_new_words_are_encoded_together():
    """Made-up words: letters in few calls of the tokenizer, and the ids of each word encoded by itself."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeéèßñаб한", k=rng.randint(1, 9))) for _ in range(3000)] + ["a1b", "x-y", "e\u0301a", "\u00a0", "l\u2019eau"]
    encoder = packed_tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    ids, counts = encoder.encode([" ".join(words).encode(), b"", "abc x-y".encode()])
    expected = [tokenizer.encode(w, add_special_tokens=False).ids for w in [*words, "abc", "x-y"]]
    assert ids.tolist() == [k for each in expected for k in each]
    assert counts.tolist() == [sum(map(len, expected[:-2])), 0, sum(map(len, expected[-2:]))]
    assert len(given) < 20


def test_archive_gives_back_every_page(spark, scratch):
    shared = "<p>" + "é" * 80
    pages = {1: "tiny", 2: "tiny", 3: shared, 4: shared, 5: None, 6: "", 7: "x" * 200, 8: shared}
    folder = f"{scratch}/archive-{uuid.uuid4().hex}"
    table = spark.createDataFrame([(k, f"http://a/{k}" if k != 7 else None, h, "z") for k, h in pages.items()], "page_id long, url string, html string, digest string")
    archive.write_archive(table, folder, "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in archive.restore(spark, folder).collect()}
    for page, html in pages.items():
        body, row = (html or "").encode(), got[page]
        assert bytes(row.payload) == body and row.digest == hashlib.sha256(body).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page in (4, 8) else ("response", None))
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert block[length:] == b"\r\n\r\n" and (page in (4, 8)) == (length == 0)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_languages_on_held_out_texts(spark, rows):
    docs = frame(spark, rows)
    model = language_id.train_language_model(docs.where("doc_id % 3 != 1"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    truth = [(d, lang) for d, t, lang, _ in rows if d % 3 == 1 and d < 90]
    assert sum(got[d].lang_pred == lang for d, lang in truth) >= 0.9 * len(truth)
    assert all(got[d].lang_pred == "und" and got[d].score == 0 for d in (90, 91, 92, 95))
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    """Made-up texts; three in two thousand are in the rare language."""
    texts = [(k, "zoq zaq zuq" if k % 700 == 5 else ("the cat sat", "der hund lief")[k % 2], "rare" if k % 700 == 5 else ("en", "de")[k % 2], None) for k in range(2000)]
    model = language_id.train_language_model(frame(spark, texts), sample_size=60)
    assert model.languages == ["de", "en", "rare"]


def test_surrogates_keep_type_identity_and_the_rest(spark):
    """All personal data here is made up for the test."""
    texts = [
        "Write to anna.b@shop.example.org or call +1 (301) 555-0346.",
        "Mr. John Smith and Mrs. Mary Smith; Mr. Smith paid with 4921 1234 5678 9012 from 10.20.30.40",
        "ANNA.B@shop.example.org, nothing else",
        "clean text, 12 apples and 2026-01-01",
        None,
        "",
    ]
    rows = [(k, t, None, None) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in surrogates.pseudonymize(frame(spark, rows + rows[:1]), "key").collect()}
    assert [got[k].n_entities for k in range(6)] == [2, 7, 1, 0, 0, 0]
    assert [got[k].text for k in (3, 4, 5)] == texts[3:]
    mail = got[0].text.split()[2]
    assert mail.count("@") == 1 and "anna" not in mail and mail == got[2].text.split(",")[0]
    words = got[1].text.replace(";", "").split()
    assert words[2] == words[6] == words[8] != "Smith"
    assert words[1] in surrogates.GIVEN_NAMES["latin", "male"] and words[5] in surrogates.GIVEN_NAMES["latin", "female"]
    assert [len(w) for w in words[11:15]] == [4] * 4 and all(int(o) < 256 for o in words[-1].split("."))


def test_whole_names_and_their_repeats_are_replaced(spark):
    """All names here are made up for the test."""
    texts = {
        "Mr J. Smith met Mr O'Brien.": "Smith Brien",
        "Mr John Michael Smith and Mrs Anne-Marie Smith-Jones left": "John Michael Smith Anne Marie Jones",
        "Mr John Smith came. Smith's friend paid, then John Smith went; Smithson stayed.": "John Smith",
        "Herr Dr. Max von Braun und Frau Weber. Braun lacht.": "Max Braun Weber",
        "Mr Smith Mrs J.R. Jones": "Smith Jones",
    }
    got = {r.doc_id: r for r in surrogates.pseudonymize(frame(spark, [(k, t, None, None) for k, t in enumerate(texts)]), "key").collect()}
    for k, (text, names) in enumerate(texts.items()):
        assert not set(re.findall(r"\w+", got[k].text)) & set(names.split())
        assert re.sub(r"\w", "", got[k].text) == re.sub(r"\w", "", text)
    words = re.findall(r"\w+", got[2].text)
    assert words[1:3] == words[9:11] and words[2] == words[4] and words[-2:] == ["Smithson", "stayed"]
    assert [got[k].n_entities for k in range(5)] == [3, 7, 5, 4, 4]
    assert not got[0].text.startswith("Mr J.") and "O'" in got[0].text


def test_titles_of_any_gender_and_card_numbers(spark):
    """All names and numbers here are made up for the test."""
    texts = ["Dr. Alice Walker called", "Prof. Weber und Dr Adam Lee", "Order 1234567890123 and card 4111111111111111 86", "x@" + "a." * 20_000, "x@" + "a." * 20_000 + "a", "Mr " + "A" + "b" * 20_000]
    got = {r.doc_id: r for r in surrogates.pseudonymize(frame(spark, [(k, t, None, None) for k, t in enumerate(texts)]), "key").collect()}
    assert not {"Alice", "Walker", "Weber", "Adam", "Lee"} & set(re.findall(r"\w+", got[0].text + " " + got[1].text))
    assert got[0].text.split()[1] in surrogates.GIVEN_NAMES["latin", "female"] and got[1].text.split()[4] in surrogates.GIVEN_NAMES["latin", "male"]
    order, card, rest = re.findall(r"\d+", got[2].text)
    assert (order, rest, got[2].n_entities) == ("1234567890123", "86", 1) and card != "4111111111111111"
    digits = [int(d) for d in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert got[3].text.endswith(".example.com.") and got[4].n_entities == got[5].n_entities == 1


def test_many_given_names_stay_distinct(spark):
    """More made-up given names than are listed, in each script and gender."""
    rows = [("given", gender, a + b + c) for gender in ("male", "female") for a in ("J", "Ж", "Θ") for b in "aeiouy" for c in "bcdfgh"]
    got = surrogates.assign_surrogates(spark.createDataFrame(rows, "kind string, gender string, entity string"), "key").collect()
    assert len(got) == len(rows) == len({r.surrogate for r in got})


def test_many_short_names_stay_distinct(spark):
    names = [a + b for a in "ABCDEFGHIJ" for b in "abcdefghijklmnop"]
    entities = spark.createDataFrame([("name", "male", n) for n in names], "kind string, gender string, entity string")
    got = surrogates.assign_surrogates(entities, "key").collect()
    assert len({r.surrogate for r in got}) == len(names) and not {r.surrogate for r in got} & set(names)


def test_hashes_do_not_depend_on_pieces(monkeypatch):
    text = ("Ab  c\t" * 50 + "d" * 70 + " é\n").encode()
    whole = word_hashes(text)
    assert len(whole) == len(text.split()) and len(np.unique(whole)) == 4
    monkeypatch.setattr("orderflow.llm.words.PIECE_BYTES", 16)
    assert (word_hashes(text) == whole).all() and len(shingles(whole[:2], 3)) == 1
