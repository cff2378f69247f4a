"""Words of a text as 64-bit hashes, computed on whole byte arrays.

A word is a run of bytes outside ``\\x20`` and ``\\x09`` to ``\\x0D``. Texts come as UTF-8
bytes (``cast('binary')`` in Spark), so no text is decoded and any byte sequence works.
Equal words always have equal hashes; two different words share one with a probability
near 2**-57. Long texts are hashed in pieces that end between words, so memory stays small.
"""

from __future__ import annotations

import numpy as np

PIECE_BYTES = 1 << 20
_WORD = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_POWERS = np.cumprod(np.full(1 << 12, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(1 << 12, pow(_STEP, -1, 1 << 64), np.uint64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    global _POWERS, _INVERSES
    if size > len(_POWERS):
        size = max(size, 2 * len(_POWERS))
        _POWERS = np.cumprod(np.full(size, _STEP, np.uint64))
        _INVERSES = np.cumprod(np.full(size, pow(_STEP, -1, 1 << 64), np.uint64))
    return _POWERS, _INVERSES


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """Hashes of byte ranges; with ``fold``, A-Z count as a-z."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * powers[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def pieces(text: bytes) -> list[bytes]:
    """The text in pieces of about ``PIECE_BYTES`` that end between words."""
    if len(text) <= PIECE_BYTES:
        return [text]
    data, found, start = np.frombuffer(text, np.uint8), [], 0
    while len(text) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(text):
            gaps = np.flatnonzero(SPACE[data[end : end + PIECE_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(text), end + PIECE_BYTES)
        found.append(text[start:end])
        start = end
    return [*found, text[start:]]


def word_hashes(text: bytes | None, fold: bool = True) -> np.ndarray:
    """One hash per word, in order; none for a null or blank text."""
    found = []
    for piece in pieces(text or b""):
        data = np.frombuffer(piece, np.uint8)
        found.append(hash_spans(data, *spans(data), fold))
    return found[0] if len(found) == 1 else np.concatenate(found)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, in order; none for shorter texts."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    mixed = hashes[:count].copy()
    for k in range(1, width):
        mixed *= np.uint64(_STEP)
        mixed += hashes[k : k + count]
    return scramble(mixed)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted; a shorter text is one run as a whole."""
    return np.unique(windows(hashes, min(width, max(1, len(hashes)))))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
