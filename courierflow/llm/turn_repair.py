"""The cheapest edits that turn a row of messages into an alternating conversation.

Walking over the messages of a conversation is a walk through four states: nothing
said yet, or last said by system, user or assistant.  What a message can do is then
a matrix: for each pair of states the least cost between them, and its edits.  Such
matrices multiply, with minimum for addition and addition for multiplication.

Conversations repeat the same few runs of messages, so all those of a batch are first
compressed by Re-Pair: the most frequent pairs of neighbours become new symbols, again
and again.  Each symbol's matrix is worked out once from its two parts and serves all
conversations.  Edits are kept as ropes, pairs of shorter ones, and written out only
for the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

START, SYSTEM, USER, ASSISTANT = range(4)
#: A message by the first letter of its role (``o``: any other), in upper case if its text is cut short.
#: ``x`` must go whatever its role.
KINDS = "suaoSUAOx"
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Symbols whose matrices a task keeps.
KEPT_SYMBOLS = 50_000

Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _earlier(one: Rope, other: Rope) -> bool:
    """Whether one rope's text comes before the other's; parts that both share are passed over."""
    ones, others = [one], [other]
    while ones and others:
        a, b = ones.pop(), others.pop()
        if a is b:
            continue
        if isinstance(a, tuple) or isinstance(b, tuple):
            ones.extend((a[1], a[0]) if isinstance(a, tuple) else (a,))
            others.extend((b[1], b[0]) if isinstance(b, tuple) else (b,))
            continue
        shared = min(len(a), len(b))
        if a[:shared] != b[:shared]:
            return a < b
        ones.extend([a[shared:]] if a[shared:] else [])
        others.extend([b[shared:]] if b[shared:] else [])
    return bool(others)


def _offer(matrix: Matrix, way: tuple[int, int], cost: int, edits: Rope) -> None:
    known = matrix.get(way)
    if known is None or cost < known[0] or (cost == known[0] and _earlier(edits, known[1])):
        matrix[way] = cost, edits


def _times(left: Matrix, right: Matrix) -> Matrix:
    product: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (begin, end), (more, further) in right.items():
            if middle == begin:
                _offer(product, (start, end), cost + more, (edits, further) if edits and further else edits or further)
    return product


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _insertions() -> Matrix:
    """Up to two messages put in between others."""
    matrix: Matrix = {}
    for state in range(4):
        end = state
        for count in range(3):
            _offer(matrix, (state, end), INSERT * count, "I" * count)
            end = _next_speaker(end)
    return matrix


def _message(kind: str) -> Matrix:
    """What can be done with one message."""
    matrix: Matrix = {}
    more = CUT_SHORT if kind.isupper() else 0
    said = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
    for state in range(4):
        _offer(matrix, (state, state), DELETE, "D")
        if kind != "x":
            _offer(matrix, (state, _next_speaker(state)), REROLE + more, "R")
            if said == (SYSTEM if said == SYSTEM and state == START else _next_speaker(state)):
                _offer(matrix, (state, said), more, "K")
    return matrix


class Repairs:
    """Finds the cheapest edits for batches of conversations and remembers the matrices of their common parts."""

    def __init__(self) -> None:
        self.insertions = _insertions()
        self._forget()

    def _forget(self) -> None:
        self.matrices = [_times(self.insertions, _message(kind)) for kind in KINDS]
        self.symbols: dict[tuple[int, int], int] = {}

    def _symbol(self, pair: tuple[int, int]) -> int:
        if pair not in self.symbols:
            self.symbols[pair] = len(self.matrices)
            self.matrices.append(_times(self.matrices[pair[0]], self.matrices[pair[1]]))
        return self.symbols[pair]

    def _compress(self, rows: list[list[int]]) -> list[list[int]]:
        """Replace pairs of neighbours that occur more than once, the most frequent first.

        Pairs overlap only if one begins with what another ends with; all others are replaced in one go.
        """
        while True:
            counts = Counter(pair for row in rows for pair in zip(row, row[1:]))
            chosen: dict[tuple[int, int], int] = {}
            begins: set[int] = set()
            ends: set[int] = set()
            for _, (left, right) in sorted((-count, pair) for pair, count in counts.items() if count > 1):
                if left not in ends and right not in begins and (left != right or left not in begins | ends):
                    chosen[left, right] = self._symbol((left, right))
                    begins.add(left)
                    ends.add(right)
            shorter = [_replace(row, chosen) for row in rows]
            if sum(map(len, shorter)) == sum(map(len, rows)):
                return rows
            rows = shorter

    def cheapest(self, conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
        """Cost and edits for each distinct row of ``KINDS``: keep, rerole, delete or insert, by first letter.

        Among equally cheap edits, the first in alphabetical order are taken.
        """
        if len(self.matrices) > KEPT_SYMBOLS:
            self._forget()
        distinct = list(dict.fromkeys(conversations))
        found = {}
        for kinds, row in zip(distinct, self._compress([[KINDS.index(kind) for kind in kinds] for kinds in distinct])):
            way: Matrix = {(START, START): (0, "")}
            for symbol in row:
                way = _times(way, self.matrices[symbol])
            done: Matrix = {}
            for (_, end), (cost, edits) in _times(way, self.insertions).items():
                if end in (START, ASSISTANT):
                    _offer(done, (START, START), cost, edits)
            cost, edits = done[START, START]
            found[kinds] = cost, _written(edits)
        return found


def _replace(row: list[int], chosen: dict[tuple[int, int], int]) -> list[int]:
    out, joined = [], False
    for pair in zip(row, [*row[1:], None]):
        if joined:
            joined = False
            continue
        symbol = chosen.get(pair)
        joined = symbol is not None
        out.append(symbol if joined else pair[0])
    return out


def _written(rope: Rope) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left.extend((part[1], part[0]))
        else:
            out.append(part)
    return "".join(out)


def edited_turns(kinds: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each message after the edits: the number of the one it was (null: inserted), and its new role, if any."""
    sources: list[int | None] = []
    roles: list[str | None] = []
    at, state = 0, START
    for edit in edits:
        if edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[kinds[at].lower()]
        elif edit != "D":
            state = _next_speaker(state)
        if edit != "D":
            sources.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else "user" if state == USER else "assistant")
        at += edit != "I"
    return sources, roles
