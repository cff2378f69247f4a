"""Token ids in bit-packed files that numpy unpacks in blocks, for training loaders.

Every id takes as many bits as the largest id of the vocabulary needs. The ids of a file are
packed in blocks of ``BLOCK_IDS``; a table of block offsets lets a reader fetch any range of ids
without unpacking the rest. All numbers are little-endian:

=============  =========================================================
``magic``      8 bytes, ``TOKPACK1``
``header``     4 uint64: bits per id, ids per block, documents, ids
``doc_ids``    int64 per document
``doc_ends``   uint64 per document: ids up to its end
``blocks``     uint64 per block and one more: byte offsets behind this table
``payload``    the packed blocks, each from its own byte
=============  =========================================================

Tasks write files with names of their own, and only the files of tasks that succeeded enter
the manifest, so a lost executor or a repeated task leaves no trace in the result.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm.scratch import scratch_path, stored
from orderflow.llm.words import hash_spans, pieces, spans

MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 22
GROUP_BYTES = 1 << 20
CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 2_000
MANIFEST = "part int, file int, path string, n_docs long, n_ids long"
MANIFEST_ARROW = pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?$%&*#")] = True


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a string of ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


def write_file(path: str, bits: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    """One packed file; ``path`` may be any address that pyarrow's file systems open."""
    starts = range(0, len(ids), BLOCK_IDS)
    offsets = np.cumsum([0, *(-(-min(BLOCK_IDS, len(ids) - k) * bits // 8) for k in starts)])
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    with store.open_output_stream(name) as out:
        out.write(MAGIC + np.array([bits, BLOCK_IDS, len(doc_ids), len(ids)], "<u8").tobytes())
        out.write(doc_ids.astype("<i8").tobytes() + np.cumsum(lengths).astype("<u8").tobytes() + offsets.astype("<u8").tobytes())
        for k in starts:
            out.write(pack(ids[k : k + BLOCK_IDS], bits))


class PackedFile:
    """Random access to the ids of one packed file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.source = store.open_input_file(name)
        head = self.source.read(8 + 32)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a packed token file")
        self.bits, self.block_ids, n_docs, self.n_ids = (int(x) for x in np.frombuffer(head[8:], "<u8"))
        self.doc_ids = np.frombuffer(self.source.read(8 * n_docs), "<i8")
        self.doc_ends = np.frombuffer(self.source.read(8 * n_docs), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(self.source.read(8 * (-(-self.n_ids // self.block_ids) + 1)), "<u8").astype(np.int64)
        self.payload = self.source.tell()

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only the blocks that hold them."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids + 1
        self.source.seek(self.payload + int(self.offsets[first]))
        data = self.source.read(int(self.offsets[last] - self.offsets[first]))
        found = []
        for k in range(first, last):
            block = data[self.offsets[k] - self.offsets[first] : self.offsets[k + 1] - self.offsets[first]]
            found.append(unpack(block, self.bits, min(self.block_ids, self.n_ids - k * self.block_ids)))
        return np.concatenate(found)[start - first * self.block_ids : end - first * self.block_ids]


def groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that hold about ``GROUP_BYTES`` each."""
    start = size = 0
    for k, more in enumerate(sizes, 1):
        size += more
        if size >= GROUP_BYTES or k == len(sizes):
            yield start, k
            start, size = k, 0


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never joins characters across white space, and splits letters from the
    marks after them, so the ids of a text are those of its parts in order. A bounded cache
    keeps the ids of words that were seen before, by the words' hashes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.final = None
        if suffix and not self.tokenizer.model.unk_token:
            self.final = np.zeros(1 << self.bits, bool)
            self.final[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Empty the cache: sorted ``known`` hashes, the slot of each, and the ids of all slots."""
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, each encoded by itself, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words of letters alone, and how many each has.

        They are encoded as one text, which is much faster. Each ends with an id that ends a word; should
        there be more or fewer of those than words, every word is encoded by itself.
        """
        if self.final is not None:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            lasts = np.flatnonzero(self.final[ids])
            if len(lasts) == len(words) and lasts[-1] == len(ids) - 1:
                return ids, np.diff(lasts, prepend=-1)
        return self._encode_apart(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given with their sorted hashes, and keep their ids."""
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        flat, lengths, slots = [self.flat], [], np.empty(len(words), np.int64)
        order = np.argsort(~letters, kind="stable")
        slots[order] = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(words))
        for some in (order[: letters.sum()], order[letters.sum() :]):
            encode = self._encode_words if len(some) and letters[some[0]] else self._encode_apart
            for k in range(0, len(some), ENCODED_AT_ONCE):
                ids, counts = encode([words[i] for i in some[k : k + ENCODED_AT_ONCE].tolist()])
                flat.append(ids)
                lengths.append(counts)
        at = np.searchsorted(self.known, hashes)
        self.slots = np.insert(self.slots, at, slots)
        self.known = np.insert(self.known, at, hashes)
        self.flat = np.concatenate(flat)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are short together, and how many each has."""
        data = np.frombuffer(b" ".join(parts), np.uint8)
        starts, ends = spans(data)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(parts), np.int64)
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        codes, hashes = pd.factorize(hash_spans(data, starts, ends, fold=True))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        if len(self.known) > CACHED_WORDS:
            self.forget()
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        new = order[self.known[np.minimum(at, len(self.known) - 1)] != hashes[order]] if len(self.known) else order
        if len(new):
            text = data.tobytes().lower()
            words = b" ".join([text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self._learn(hashes[new], words.decode("utf-8", "replace").split(" "))
        slots = np.empty(len(hashes), np.int64)
        slots[order] = self.slots[np.searchsorted(self.known, hashes[order])]
        slot = slots[codes]
        lengths = np.diff(self.ends)[slot]
        until = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.arange(until[-1]) + np.repeat(self.ends[slot] - until[:-1], lengths)]
        part_ends = np.cumsum([len(part) + 1 for part in parts])
        return ids, np.diff(until[np.searchsorted(starts, part_ends)], prepend=0)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        parts = [(k, piece) for k, text in enumerate(texts) for piece in pieces(text)]
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for start, end in groups([len(piece) for _, piece in parts]):
            found, lengths = self._encode_parts([piece for _, piece in parts[start:end]])
            ids.append(found)
            np.add.at(counts, [k for k, _ in parts[start:end]], lengths)
        return np.concatenate(ids), counts


_ENCODERS: dict[str, WordEncoder] = {}


def _write(folder: str, tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        encoder, part, files = _ENCODERS[tokenizer], TaskContext.get().partitionId(), 0
        docs: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal files
            path = f"{folder}/{part:08d}-{files:04d}-{uuid.uuid4().hex}.tok"
            write_file(path, encoder.bits, np.concatenate(docs), np.concatenate(lengths), np.concatenate(ids))
            row = {"part": part, "file": files, "path": path, "n_docs": sum(map(len, docs)), "n_ids": sum(map(len, ids))}
            files += 1
            for held in (docs, lengths, ids):
                held.clear()
            return pa.RecordBatch.from_pylist([row], MANIFEST_ARROW)

        for batch in batches:
            texts, numbers = batch.column("text"), batch.column("id").to_numpy()
            for start, end in groups(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                found, counts = encoder.encode([text or b"" for text in texts[start:end].to_pylist()])
                ids.append(np.insert(found, np.cumsum(counts), np.uint32(end_id)).astype(np.uint16 if encoder.bits <= 16 else np.uint32))
                lengths.append(counts + 1)
                docs.append(numbers[start:end].copy())
                if sum(map(len, ids)) >= FILE_IDS:
                    yield flush()
        if docs:
            yield flush()

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", in_given_order: bool = False) -> DataFrame:
    """Encode whole texts into packed files under ``folder``; the files' manifest, in order.

    Documents are written by ascending ids, or ``in_given_order``, which moves no text. Each is followed
    by ``end_id``. The manifest has one row per file: ``part`` and ``file`` give the order, then ``path``,
    ``n_docs``, ``n_ids`` and ``start``, the ids in all files before it. ``folder`` must be shared by all
    executors. A null text is empty. Rows with a null id are left out; repeated ids are
    separate documents. An empty input writes no file.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    if not in_given_order:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(rows.mapInArrow(_write(folder, tokenizer, end_id), MANIFEST), "token-files")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """One row per document, from the files: ``id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                file = PackedFile(path)
                begins = np.concatenate([[0], file.doc_ends[:-1]])
                for k in range(0, len(begins), 2000):
                    ends = file.doc_ends[k : k + 2000]
                    ids = file.ids(int(begins[k]), int(ends[-1]))
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins[k : k + 2000] - begins[k], ends - begins[k])]
                    yield pd.DataFrame({"id": file.doc_ids[k : k + 2000], "start": start + begins[k : k + 2000], "n_tokens": ends - begins[k : k + 2000], "ids_crc32": sums})

    spread = manifest.select("path", "start").repartition(F.col("path"))
    return spread.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer: str, end_id: int, **columns) -> DataFrame:
    """Write packed files to a new folder in the shared checkpoint folder; their manifest."""
    return write_tokens(docs, scratch_path(docs.sparkSession, "packed-tokens"), tokenizer, end_id, **columns)
