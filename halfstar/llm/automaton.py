"""Compiles regular expressions into one deterministic automaton over bytes.

``compile_rules`` combines all rules by subset construction, minimises the
result and returns transition arrays. Rules use literals, classes, groups,
alternation and repeats over ASCII.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op  # names of the items of a parsed pattern
from re import _parser as parser

import numpy as np


class _Nfa:
    """Threads of all rules: byte steps, and free steps that read nothing."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[tuple[frozenset[int], int] | None] = []

    def node(self) -> int:
        self.free.append([])
        self.steps.append(None)
        return len(self.free) - 1

    def add(self, items, start: int, fold: bool) -> int:
        for kind, value in items:
            start = self._one(kind, value, start, fold)
        return start

    def _one(self, kind, value, start: int, fold: bool) -> int:
        if kind is op.SUBPATTERN:
            return self.add(value[3], start, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
        if kind is op.BRANCH:
            end = self.node()
            for branch in value[1]:
                self.free[self.add(branch, self._fork(start), fold)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            low, high, body = value
            for _ in range(low):
                start = self.add(body, start, fold)
            if high is parser.MAXREPEAT:
                again = self._fork(start)
                end = self.node()
                self.free[again].append(end)
                self.free[self.add(body, again, fold)].append(again)
                return end
            end = self.node()
            for _ in range(high - low):
                self.free[start].append(end)
                start = self.add(body, self._fork(start), fold)
            self.free[start].append(end)
            return end
        chars = self._bytes(kind, value)
        if fold:
            chars |= {ord(c) for b in chars for c in (chr(b).lower(), chr(b).upper()) if ord(c) < 128}
        end = self.node()
        at = self._fork(start)
        self.steps[at] = (frozenset(chars), end)
        return end

    def _fork(self, start: int) -> int:
        at = self.node()
        self.free[start].append(at)
        return at

    @staticmethod
    def _bytes(kind, value) -> set[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.IN:
            found = set()
            for k, v in value:
                found |= set(range(v[0], v[1] + 1)) if k is op.RANGE else {v} if k is op.LITERAL else set()
                if k not in (op.RANGE, op.LITERAL):
                    raise ValueError(f"unsupported class item {k}")
        else:
            raise ValueError(f"unsupported pattern item {kind}")
        if max(found) > 127:
            raise ValueError("rules are ASCII only")
        return found

    def closure(self, nodes) -> frozenset[int]:
        seen = set(nodes)
        todo = list(seen)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``steps[state, byte]`` is the next state, ``accepts[state]`` has bit k
    set if rule k matches up to here. State 0 starts; ``dead`` is the state
    that nothing leaves, if there is one."""

    steps: np.ndarray
    accepts: np.ndarray
    dead: int | None

    @cached_property
    def lists(self) -> tuple[list[list[int]], list[int]]:
        """``steps`` and ``accepts`` as plain lists, which single steps read faster."""
        return self.steps.tolist(), self.accepts.tolist()


def _minimise(steps: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no input tells apart, by refining their classes."""
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        signature = np.column_stack((block, block[steps]))
        refined = np.unique(signature, axis=0, return_inverse=True)[1].reshape(-1)
        if refined.max() == block.max():
            break
        block = refined
    # number the classes by first use, so that state 0 stays the start
    first = np.full(block.max() + 1, len(block))
    np.minimum.at(first, block, np.arange(len(block)))
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[block[steps[first[order]]]], accepts[first[order]]


def compile_rules(patterns: list[str], anywhere: bool) -> Automaton:
    """One automaton for all patterns. With ``anywhere`` a match may begin at
    any byte; otherwise it begins at the first."""
    nfa = _Nfa()
    starts, ends = [], {}
    for k, pattern in enumerate(patterns):
        begin = nfa.node()
        parsed = parser.parse(pattern)
        ends[nfa.add(parsed, begin, bool(parsed.state.flags & re.I))] = k
        starts.append(begin)
    first = nfa.closure(starts)
    # bytes that every step treats alike need one column only; bytes beyond
    # ASCII are in no rule
    members = np.zeros((256, len(nfa.steps)), bool)
    for n, step in enumerate(nfa.steps):
        if step:
            members[list(step[0]), n] = True
    _, sample, column = np.unique(members, axis=0, return_index=True, return_inverse=True)
    number, todo, rows, accepts = {first: 0}, [first], [], []
    while todo:
        now = todo.pop()
        readers = [(n, nfa.steps[n]) for n in now if nfa.steps[n]]
        row = []
        for b in sample.tolist():
            to = nfa.closure(end for _, (chars, end) in readers if b in chars)
            if anywhere:
                to |= first
            if to not in number:
                number[to] = len(number)
                todo.append(to)
            row.append(number[to])
        rows.append((number[now], row))
        accepts.append((number[now], sum(1 << ends[n] for n in now if n in ends)))
    steps = np.array([row for _, row in sorted(rows)], np.int64)
    steps, accept = _minimise(steps, np.array([a for _, a in sorted(accepts)], np.int64))
    stuck = [s for s in range(len(steps)) if (steps[s] == s).all() and not accept[s]]
    return Automaton(steps[:, column.reshape(-1)].astype(np.uint16), accept.astype(np.int32),
                     stuck[0] if stuck and not anywhere else None)
