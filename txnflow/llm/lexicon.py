"""A lexicon of frequent words as a minimal acyclic transducer, stored as one array file.

Words share both prefixes and suffixes.  Arcs carry numbers that add up to a
word's place in sorted order, which leads to its output ids.  The file is
memory-mapped, so the Python workers of a machine share one copy, and a whole
array of words is looked up at once, byte by byte.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Build the transducer of non-empty words with their ids; see ``Lexicon`` for the layout."""
    known: dict[tuple, int] = {}  # what follows a state: its number
    sizes, arcs_of = [0, 0], [(), ()]  # words that follow each state; 0 fails, 1 is the root

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of the state with just these continuations, new or shared."""
        key = (final, *arcs)
        if key not in known:
            known[key] = len(sizes)
            sizes.append(final + sum(sizes[to] for _, to in arcs))
            arcs_of.append(key)
        return known[key]

    path: list[list] = [[False, []]]  # along the latest word: is it a word's end, finished arcs
    before = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((before[len(path) - 1], settle(final, arcs)))

    spelled = sorted(words)
    for word in spelled:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        before = word
    close(0)
    arcs_of[1] = (False, *path[0][1])

    used = sorted({b for word in spelled for b in word})
    column = np.zeros(256, np.int32)
    column[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    to, skipped = np.zeros((len(sizes), width), np.int32), np.zeros((len(sizes), width), np.int32)
    for state, (final, *arcs) in ((s, a) for s, a in enumerate(arcs_of) if a):
        passed = int(final)
        for byte, target in arcs:
            to[state, column[byte]], skipped[state, column[byte]] = target, passed
            passed += sizes[target]
    ends = np.array([bool(a and a[0]) for a in arcs_of], np.int32)
    ids = [words[w] for w in spelled]
    first = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    flat = np.array([i for word in ids for i in word], np.int32)
    return np.concatenate([np.array([len(sizes), width, len(ids)], np.int32), column, to.ravel(), skipped.ravel(), ends, first, flat])


class Lexicon:
    """A compiled lexicon: sizes, byte columns, arc targets, arc numbers, final states, ids."""

    def __init__(self, stored: np.ndarray):
        states, self.width, words = (int(x) for x in stored[:3])
        at = np.cumsum([3, 256, states * self.width, states * self.width, states, words + 1])
        self.column, self.to, self.skipped, self.ends, self.first, self.ids = np.split(stored, at)[1:]

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each byte span among the sorted words, or -1."""
        found = np.full(len(start), -1, np.int64)
        left, at, stop = np.arange(len(start)), start, end
        state, number = np.ones(len(start), np.int64), np.zeros(len(start), np.int64)
        while len(left):
            arc = state * self.width + self.column[data[at]]
            number = number + self.skipped[arc]
            state = self.to[arc].astype(np.int64)
            at = at + 1
            done = at == stop
            good = done & (self.ends[state] > 0)
            found[left[good]] = number[good]
            go = np.flatnonzero(~done & (state > 0))
            left, at, stop, state, number = left[go], at[go], stop[go], state[go], number[go]
        return found
