"""One deterministic automaton for many regular expressions over bytes.

Each expression becomes a small nondeterministic automaton; subset
construction joins all of them into one deterministic automaton, and merging
states that behave alike makes it minimal. The result is an array of
transitions, so scanning costs one look-up per byte however many expressions
there are.

The joint automaton reads a text from its end, each expression turned round. So
the state after a byte tells which expressions have a match that begins there.

Expressions may hold literals, escapes, classes, `.`, groups, `|`, `?`, `*`,
`+` and `{m}`, `{m,}`, `{m,n}`.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np

_ALL = frozenset(range(256))


def _members(items: list) -> frozenset[int]:
    """The bytes of a parsed character class."""
    found: set[int] = set()
    for op, value in items:
        if op is ops.LITERAL:
            found.add(value)
        elif op is ops.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif op is not ops.NEGATE:
            raise ValueError(f"unsupported in a class: {op}")
    return _ALL - found if items[0][0] is ops.NEGATE else frozenset(found)


class _Steps:
    """Steps of nondeterministic automata: `free` ones need no byte, `read` ones a byte of a set."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.free: list[list[int]] = []
        self.read: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.read.append(None)
        return len(self.free) - 1

    def add(self, parsed, start: int) -> int:
        """Adds a parsed expression after state `start` and returns the state where it ends."""
        for op, value in parsed[::-1] if self.backwards else parsed:
            if op in (ops.LITERAL, ops.NOT_LITERAL, ops.ANY, ops.IN):
                members = {ops.LITERAL: lambda: frozenset({value}), ops.NOT_LITERAL: lambda: _ALL - {value},
                           ops.ANY: lambda: _ALL - {10}, ops.IN: lambda: _members(value)}[op]()
                end = self.state()
                self.read[start] = (members, end)
                start = self._fresh(end)
            elif op is ops.SUBPATTERN:
                start = self.add(value[3], start)
            elif op is ops.BRANCH:
                end = self.state()
                for way in value[1]:
                    self.free[self.add(way, self._fresh(start))].append(end)
                start = self._fresh(end)
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start)
                if most is ops.MAXREPEAT:
                    again = self._fresh(start)
                    self.free[self.add(body, self._fresh(again))].append(again)
                    start = self._fresh(again)
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(body, self._fresh(start))
                    self.free[start].append(end)
                    start = self._fresh(end)
            else:
                raise ValueError(f"unsupported in an expression: {op}")
        return start

    def _fresh(self, before: int) -> int:
        """A new state after `before`, since a state reads at most one set."""
        new = self.state()
        self.free[before].append(new)
        return new

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def compile_rules(expressions: list[bytes], anywhere: bool = False, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(next state by state and byte, bits of the expressions that end in a state). State 0 is the start.

    With `anywhere` a match may start at any byte, else only at the first. `backwards` turns the expressions round.
    """
    nfa = _Steps(backwards)
    starts = [nfa.state() for _ in expressions]
    ends = {nfa.add(_parser.parse(e.decode("latin-1")), s): 1 << i for i, (e, s) in enumerate(zip(expressions, starts, strict=True))}
    sets = np.array([[b in m for b in range(256)] for m in {r[0] for r in nfa.read if r}])
    _, examples, classes = np.unique(sets, axis=1, return_index=True, return_inverse=True)  # bytes that no expression tells apart
    begin = nfa.closure(set(starts))
    numbers, table, accepts = {begin: 0}, [], []
    order = [begin]
    for state in order:
        accepts.append(sum(ends.get(s, 0) for s in state))
        reads = [r for s in state if (r := nfa.read[s])]
        row = []
        for b in examples.tolist():
            after = nfa.closure({t for members, t in reads if b in members})
            after = after | begin if anywhere else after
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        table.append(row)
    return _minimal(np.array(table)[:, classes.ravel()], np.array(accepts))


def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that accept alike and lead to merged states alike, until nothing more splits."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        split = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if split.max() == group.max():
            break
        group = split
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)  # the start stays state 0
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[group[table[first[order]]]], accepts[first[order]]


def _linked(table: np.ndarray, accepts: np.ndarray) -> list[list]:
    """One list per state that leads straight to the next state's list; the last entry holds the state's bits."""
    rows: list[list] = [[] for _ in table]
    for row, targets, bits in zip(rows, table.tolist(), accepts.tolist(), strict=True):
        row += [rows[t] for t in targets]
        row.append(bits)
    return rows


@dataclass(frozen=True)
class Search:
    """The compiled form of (`taken`, `wanted`) pairs of expressions, as arrays that can be sent to tasks.

    Matches of `taken` are leftmost, as long as possible and don't overlap. One is reported if the whole of it matches `wanted`, too.
    """

    begins: tuple[np.ndarray, np.ndarray]
    ends: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def compile(cls, pairs: list[tuple[bytes, bytes]]) -> Search:
        return cls(compile_rules([taken for taken, _ in pairs], anywhere=True, backwards=True), [compile_rules([*pair]) for pair in pairs])


class Scanner:
    """Places the matches of a search in byte strings."""

    def __init__(self, search: Search):
        self._begins = _linked(*search.begins)[0]
        self._ends = []
        for table, accepts in search.ends:
            rows = _linked(table, accepts)
            stuck = np.flatnonzero((table == np.arange(len(table))[:, None]).all(axis=1) & (accepts == 0))
            self._ends.append((rows[0], rows[stuck[0]] if len(stuck) else None))

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, number of the pair, end) of all reported matches, sorted."""
        state, begins = self._begins, []
        for after, b in enumerate(reversed(data), 1):
            state = state[b]
            if state[256]:
                begins.append((len(data) - after, state[256]))
        found, free = [], [0] * len(self._ends)
        for start, bits in reversed(begins):
            for n, first in enumerate(free):
                if bits >> n & 1 and start >= first:
                    free[n], wanted = self._end(data, start, n)
                    if wanted:
                        found.append((start, n, free[n]))
        return found

    def _end(self, data: bytes, start: int, n: int) -> tuple[int, bool]:
        """Where the longest match from `start` ends, and whether it is wanted."""
        state, stuck = self._ends[n]
        end, bits = start, 0
        for place in range(start, len(data)):
            state = state[data[place]]
            if state is stuck:
                break
            if state[256] & 1:
                end, bits = place + 1, state[256]
        return end, bits == 3
