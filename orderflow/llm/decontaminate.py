"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item is a small part of a long document, so their Jaccard similarity says little.
Items are therefore partitioned by size, and for each partition every document is cut into
overlapping windows a few times as long as the items. A window that holds an item has a known
least similarity to it, whatever the document's length, and the items that share a MinHash
coordinate with a window are its candidates. A candidate is reported only if enough of its
shingles are found in the whole document. Items that are too short for a shingle, which is every
item in a script without blanks, are looked up word for word.

Documents are never shuffled. The items are the stated query set: they are taken in blocks
of bounded size, and each block is searched in one pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.near_duplicates import least_hashes
from orderflow.llm.words import shared, shingles, windows, word_hashes

COORDINATES = 48
SCHEMA = "id long, item_id long, n_shared long, n_item_shingles long, containment double"


#: Characters of scripts that don't put blanks between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))


def plain(text: bytes) -> str:
    """A text with A-Z in lower case and one blank before, between and after its words."""
    return f" {b' '.join(text.translate(_LOWER).split()).decode('utf-8', 'replace')} "


class ShortItems:
    """Exact search for items of a few words."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.owners: dict[str, list[int]] = {}
        for item, text in items:
            words = plain(text)
            self.owners.setdefault(words.strip() if UNSPACED.search(words) else words, []).append(item)

    def searcher(self) -> Callable[[bytes], list[int]]:
        """A function that lists the items in a text."""
        if not self.owners:
            return lambda text: []
        automaton = ahocorasick.Automaton()
        for words, owners in self.owners.items():
            automaton.add_word(words, tuple(owners))
        automaton.make_automaton()
        return lambda text: [item for owners in {owners for _, owners in automaton.iter(plain(text))} for item in owners]


class ItemIndex:
    """MinHash coordinates of a block of items, by size partition."""

    def __init__(self, items: list[tuple[int, bytes]], width: int):
        self.width = width
        hashed = [(item, text, word_hashes(text)) for item, text in items]
        self.items = [(item, shingles(words, width)) for item, _, words in hashed if len(words) >= width]
        self.short = ShortItems([(item, text) for item, text, words in hashed if 0 < len(words) < width])
        self.partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.array([len(members).bit_length() for _, members in self.items], int)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys = np.concatenate([self.keys(least_hashes(self.items[k][1], COORDINATES)[None, :]) for k in own])
            order = np.argsort(keys.ravel(), kind="stable")
            present = np.zeros(1 << (keys.size.bit_length() + 5), bool)
            present[self.slots(keys.ravel(), len(present))] = True
            self.partitions[1 << int(size)] = keys.ravel()[order], np.repeat(own, COORDINATES)[order], present

    @staticmethod
    def keys(sketches: np.ndarray) -> np.ndarray:
        """Coordinates as values that are equal only for the same coordinate."""
        return (sketches & ~np.uint64(63)) | np.arange(COORDINATES, dtype=np.uint64)

    @staticmethod
    def slots(keys: np.ndarray, size: int) -> np.ndarray:
        """Places in a table of ``size`` flags that rules out most absent keys."""
        return (keys >> np.uint64(6)) & np.uint64(size - 1)

    def candidates(self, runs: np.ndarray) -> np.ndarray:
        """Positions of items that share a coordinate with a window of the document's shingles."""
        found: list[np.ndarray] = []
        if not self.partitions:
            return np.zeros(0, int)
        finest = min(self.partitions)
        blocks = least_hashes(runs, COORDINATES, finest)
        for most, (keys, owners, present) in self.partitions.items():
            coarse = np.minimum.reduceat(blocks, np.arange(0, len(blocks), most // finest), axis=0)
            seen = self.keys(np.minimum(coarse[:-1], coarse[1:]) if len(coarse) > 1 else coarse)
            seen = np.unique(seen[present[self.slots(seen, len(present))]])
            low, high = np.searchsorted(keys, seen, "left"), np.searchsorted(keys, seen, "right")
            found += [owners[a:b] for a, b in zip(low[high > low], high[high > low])]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, int)


def _search(index: ItemIndex, percent: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        short_items = index.short.searcher()
        for batch in batches:
            found = []
            for doc, text in zip(batch["id"], batch["text"]):
                found += [(doc, item, 1, 1, 1.0) for item in short_items(text)]
                runs = windows(word_hashes(text), index.width)
                if not len(runs) or not len(near := index.candidates(runs)):
                    continue
                members = np.unique(runs)
                for item, own in (index.items[k] for k in near):
                    both = shared(own, members)
                    if 100 * both >= percent * len(own):
                        found.append((doc, item, both, len(own), both / len(own)))
            yield pd.DataFrame(found, columns=["id", "item_id", "n_shared", "n_item_shingles", "containment"])

    return search


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of about ``block_bytes`` of text."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).toLocalIterator():
        if row[0] is None or row[1] is None:
            continue
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """One row per document and item that it contains: ids, shared shingles and containment.

    An item is contained if at least ``percent`` % of its distinct ``width``-word shingles occur
    in the document; words are compared without regard to the case of A-Z. An item that stands
    in one passage is found with a probability above 0.9999; one whose words are spread over a
    long document may be missed. An item of fewer than ``width`` words counts as one
    shingle and must stand in the document as it is, between blanks or text ends; in scripts without blanks
    it may stand anywhere. So leave items out that are a common word, or they match every text with it. Null and blank texts, null ids and other columns are ignored. Repeated
    rows of either side give repeated results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null and text is not null")
    found = [texts.mapInPandas(_search(ItemIndex(block, width), percent), SCHEMA) for block in item_blocks(benchmark, item_id_col, item_text_col, block_bytes)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], SCHEMA)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)
