"""The cheapest repair of many symbol sequences at once, over a grammar that they share.

A sequence has one symbol per turn: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any
other), in upper case if the text is truncated, or one of ``b`` and ``d`` for a blank or repeated turn.
A repair keeps (K), reroles (R) or deletes (D) each turn and inserts (I) others, until the roles read
``(s?(ua)+)?``. The letters of the edits in order are its audit.

Frequent pairs of symbols become rules, again and again (Re-Pair). Each rule has one matrix: for every
state before and after its turns, the least cost and the audit that reaches it. The matrix of a rule is
the min-plus product of its two parts' matrices, so a stretch that occurs in many conversations is
solved once. Audits are ropes, that is pairs of shared parts, and become text only at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SYMBOLS = "suaoSUAObd"
#: Longer sequences are solved in blocks of this many turns.
BLOCK = 512
#: A pair becomes a rule if it occurs at least this often.
MIN_REPEATS = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role; states that may end a conversation.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)

Rope = str | tuple
Matrix = list[dict[int, tuple[int, Rope]]]


def edits(rope: Rope) -> Iterator[str]:
    """The letters of a rope in order."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def smaller(first: Rope, second: Rope) -> bool:
    """Whether the first of two different audits, neither the start of the other, comes first."""
    left, right = [first], [second]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, str) and isinstance(b, str):
            size = min(len(a), len(b))
            if a[:size] != b[:size]:
                return a < b
            left += filter(None, [a[size:]])
            right += filter(None, [b[size:]])
            continue
        left += (a,) if isinstance(a, str) else (a[1], a[0])
        right += (b,) if isinstance(b, str) else (b[1], b[0])
    return False


def offer(row: dict, state: int, cost: int, rope: Rope) -> None:
    """Keep the cheaper way to a state; equal costs go to the smaller audit.

    No audit of equal cost is the start of another one, so the first difference decides.
    """
    held = row.get(state)
    if held is None or cost < held[0] or cost == held[0] and smaller(rope, held[1]):
        row[state] = cost, rope


def product(first: Matrix, second: Matrix) -> Matrix:
    """The best ways through two stretches, one after the other."""
    result: Matrix = []
    for row in first:
        best: dict = {}
        for middle, (cost, rope) in row.items():
            for end, (more, rest) in second[middle].items():
                offer(best, end, cost + more, (rope, rest))
        result.append(best)
    return result


def _insertions() -> Matrix:
    """The fewest insertions between two states; only users and assistants are inserted."""
    result: Matrix = []
    for start in range(4):
        row, state, count = {start: (0, "")}, start, 0
        while (state := NEXT.get((state, "u"), NEXT.get((state, "a")))) not in row:
            count += 1
            row[state] = count * INSERT, "I" * count
        result.append(row)
    return result


def _symbol(symbol: str) -> Matrix:
    """The ways through one turn."""
    result: Matrix = []
    for state in range(4):
        row: dict = {}
        offer(row, state, DELETE, "D")
        if symbol not in "bd":
            extra = TRUNCATED * symbol.isupper()
            if (state, symbol.lower()) in NEXT:
                offer(row, NEXT[state, symbol.lower()], KEEP + extra, "K")
            for role in "ua":
                if (state, role) in NEXT:
                    offer(row, NEXT[state, role], REROLE + extra, "R")
        result.append(row)
    return product(INSERTIONS, result)


INSERTIONS = _insertions()
TERMINALS = [_symbol(symbol) for symbol in SYMBOLS]
_CODES = np.zeros(128, np.int64)
_CODES[[ord(symbol) for symbol in SYMBOLS]] = np.arange(len(SYMBOLS))


def _replace(codes: np.ndarray, left: int, right: int, rule: int) -> np.ndarray:
    """The sequence with every occurrence of a pair, from left to right, as one symbol."""
    at = np.flatnonzero((codes[:-1] == left) & (codes[1:] == right))
    if left == right and len(at):
        run = np.concatenate([[0], np.flatnonzero(np.diff(at) > 1) + 1])
        offset = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[offset % 2 == 0]
    codes = codes.copy()
    codes[at] = rule
    return np.delete(codes, at + 1)


def matrices(blocks: list[str]) -> list[Matrix]:
    """One matrix per block, by the grammar of all of them."""
    codes = np.concatenate([np.append(_CODES[np.frombuffer(block.encode(), np.uint8)], -1) for block in blocks])
    solved = list(TERMINALS)
    while True:
        inside = (codes[:-1] >= 0) & (codes[1:] >= 0)
        pairs, counts = np.unique((codes[:-1] * (1 << 31) + codes[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < MIN_REPEATS:
            break
        left, right = divmod(int(pairs[counts.argmax()]), 1 << 31)
        codes = _replace(codes, left, right, len(solved))
        solved.append(product(solved[left], solved[right]))
    result = []
    for part in np.split(codes, np.flatnonzero(codes < 0) + 1)[:-1]:
        matrix = solved[part[0]]
        for code in part[1:-1]:
            matrix = product(matrix, solved[code])
        result.append(matrix)
    return result


def cheapest_repairs(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """The cost and audit of the best repair of each distinct sequence."""
    cut = {s: [s[k : k + BLOCK] for k in range(0, len(s), BLOCK)] for s in set(sequences)}
    blocks = sorted({block for parts in cut.values() for block in parts})
    solved = dict(zip(blocks, matrices(blocks))) if blocks else {}
    found = {}
    for sequence, parts in cut.items():
        row = {START: (0, "")}
        for part in parts:
            row = {end: (cost, "".join(edits(rope))) for end, (cost, rope) in product([row], solved[part])[0].items()}
        row, best = product([row], INSERTIONS)[0], {}
        for end in ENDS:
            if end in row:
                offer(best, START, *row[end])
        cost, rope = best[START]
        found[sequence] = cost, "".join(edits(rope))
    return found
