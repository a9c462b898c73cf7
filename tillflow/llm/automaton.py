"""Byte automata: several regular expressions as one minimal transition table.

The patterns may use literals, escapes, sets, groups, ``|``, ``?``, ``*``,
``+`` and counts such as ``{3}`` or ``{3,}``, all on ASCII characters.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from tillflow.llm.words import mix


@lru_cache(maxsize=None)
def _chars(source: str) -> frozenset[int]:
    """The ASCII characters that a one-character pattern matches."""
    return frozenset(i for i in range(128) if re.fullmatch(source, chr(i)))


class _Parser:
    """Builds a nondeterministic automaton: moves on byte sets and free moves."""

    def __init__(self, backwards: bool):
        self.moves: list[tuple[int, frozenset[int], int]] = []
        self.free: list[tuple[int, int]] = []
        self.states, self.backwards = 0, backwards

    def state(self) -> int:
        self.states += 1
        return self.states - 1

    def build(self, pattern: str) -> tuple[int, int]:
        self.text, self.at = pattern, 0
        return self._either()

    def _either(self) -> tuple[int, int]:
        begin, end = self.state(), self.state()
        while True:
            a, b = self._chain()
            self.free += [(begin, a), (b, end)]
            if self.text[self.at:self.at + 1] != "|":
                return begin, end
            self.at += 1

    def _join(self, parts: list[tuple[int, int]]) -> tuple[int, int]:
        if not parts:
            parts = [(s := self.state(), s)]
        if self.backwards:
            parts = parts[::-1]
        self.free += [(a[1], b[0]) for a, b in zip(parts, parts[1:])]
        return parts[0][0], parts[-1][1]

    def _chain(self) -> tuple[int, int]:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            begin = self.at
            part = self._atom()
            end = self.at
            count = re.compile(r"[?*+]|\{(\d+)(,?)\}").match(self.text, self.at)
            if count:
                self.at = count.end()
                least = int(count[1]) if count[1] else int(count[0] == "+")
                copies = [part] + [self._again(begin, end) for _ in range(max(least, 1) - 1)]
                if count[0] in "*+" or count[2]:
                    self.free.append((copies[-1][1], copies[-1][0]))
                if least == 0:
                    self.free.append(part)
                parts += copies if not self.backwards else copies[::-1]
            else:
                parts.append(part)
        return self._join(parts)

    def _again(self, begin: int, end: int) -> tuple[int, int]:
        after, self.at = self.at, begin
        part = self._atom()
        assert self.at == end
        self.at = after
        return part

    def _atom(self) -> tuple[int, int]:
        c = self.text[self.at]
        if c == "(":
            self.at += 1
            # A group's ends are its own, so that loops around it stay apart.
            inner = self._either()
            self.at += 1
            return inner
        if c == "[":
            end = self.text.index("]", self.at + 2)
            source = self.text[self.at:end + 1]
        else:
            source = re.compile(r"\\x..|\\.|.", re.S).match(self.text, self.at)[0]
        self.at += len(source)
        a, b = self.state(), self.state()
        self.moves.append((a, _chars(source), b))
        return a, b


class Automaton:
    """One table for all patterns.

    ``anywhere``: a match may begin at any byte; else only at the first.
    ``backwards``: reads texts from their ends. ``table[state * width +
    kinds[byte]]`` is the next state, state 0 the first, and ``accepts[state]``
    has bit k set where pattern k matches up to here.
    """

    def __init__(self, patterns: list[str], anywhere: bool = True, backwards: bool = False):
        parser = _Parser(backwards)
        ends = [parser.build(p) for p in patterns]
        out: dict[int, list] = {}
        for a, chars, b in parser.moves:
            out.setdefault(a, []).append((chars, b))
        free: dict[int, list[int]] = {}
        for a, b in parser.free:
            free.setdefault(a, []).append(b)

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for b in free.get(todo.pop(), ()):
                    if b not in seen:
                        seen.add(b)
                        todo.append(b)
            return frozenset(s for s in seen if s in out or s in finals)

        finals = {b: k for k, (_, b) in enumerate(ends)}
        # Bytes that no set tells apart are of one kind; kind 0 is in no set.
        sets = list(dict.fromkeys(chars for _, chars, _ in parser.moves))
        kinds = {(): 0}
        self.kinds = np.array([kinds.setdefault(tuple(k for k, s in enumerate(sets) if i in s), len(kinds))
                               for i in range(256)], np.uint8)
        examples = [int(np.flatnonzero(self.kinds == k)[0]) if (self.kinds == k).any() else 255 for k in range(len(kinds))]
        first = closed({a for a, _ in ends})
        again = first if anywhere else frozenset()
        after = {s: [closed({b for chars, b in moves if byte in chars}) for byte in examples] for s, moves in out.items()}
        numbers, rows, todo = {first: 0}, [], [first]
        for state in todo:
            row, moves = [], [after[s] for s in state if s in after]
            for kind in range(len(examples)):
                to = again.union(*[m[kind] for m in moves if m[kind]])
                if to not in numbers:
                    numbers[to] = len(numbers)
                    todo.append(to)
                row.append(numbers[to])
            rows.append(row)
        table = np.array(rows)
        accepts = np.array([sum(1 << finals[s] for s in state if s in finals) for state in todo])
        self._minimise(table, accepts)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Merge states that no text tells apart, keeping state 0 first."""
        group = np.unique(accepts, return_inverse=True)[1]
        rng = np.random.default_rng(7)
        codes, weights = rng.integers(1, 2**63, len(table), np.uint64), rng.integers(1, 2**63, table.shape[1], np.uint64)
        while True:
            # States stay together while they and all their next states do; a row's 64-bit hash stands for the row.
            own = codes[group]
            rows = mix(own) + (own[table] * weights).sum(axis=1)
            _, first, finer = np.unique(rows, return_index=True, return_inverse=True)
            if len(first) == group.max() + 1:
                break
            group = finer
        order = np.argsort(first)  # state 0 is the first of its group
        number = np.argsort(order)
        self.width = table.shape[1]
        self.table = number[finer[table[first[order]]]].reshape(-1)
        self.accepts = accepts[first[order]]
        self.dead = self._dead()

    def states(self, data: np.ndarray, lane: int = 512) -> np.ndarray:
        """The state after each byte.

        The bytes are cut into lanes that all advance together, each from state
        0. A lane whose predecessor ended elsewhere runs again from there until
        it meets the states it had.
        """
        lanes = max(1, -(-len(data) // lane))
        kinds = np.zeros(lanes * lane, np.uint8)
        kinds[:len(data)] = self.kinds[data]
        kinds = np.ascontiguousarray(kinds.reshape(lanes, lane).T)
        table, seen = self.table * self.width, np.empty((lane, lanes), np.int32)
        state = np.zeros(lanes, np.int64)
        for t in range(lane):
            state = table[state + kinds[t]]
            seen[t] = state
        begun = np.zeros(lanes, np.int64)
        while True:
            entry = np.append(0, seen[-1, :-1])
            wrong = np.flatnonzero(entry != begun)
            if not len(wrong):
                return (seen.T.reshape(-1)[:len(data)] // self.width)
            begun[wrong] = state = entry[wrong]
            for t in range(lane):
                state = table[state + kinds[t, wrong]]
                differs = seen[t, wrong] != state
                if not differs.any():
                    break
                seen[t, wrong] = state

    def longest(self, data: bytes) -> int:
        """How many of the bytes the longest match from the first one takes; 0 without one."""
        state, found = 0, 0
        for n, byte in enumerate(data, 1):
            state = int(self.table[state * self.width + int(self.kinds[byte])])
            if self.accepts[state]:
                found = n
            elif state == self.dead:
                break
        return found

    def _dead(self) -> int:
        """The state that no match leaves, or -1."""
        rows = self.table.reshape(-1, self.width)
        stuck = np.flatnonzero((rows == np.arange(len(rows))[:, None]).all(axis=1) & (self.accepts == 0))
        return int(stuck[0]) if len(stuck) else -1
