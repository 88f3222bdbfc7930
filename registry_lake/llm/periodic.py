"""Periodic runs of words: stretches such as menus, tables and stuck generators that repeat themselves.

A suffix automaton grows word by word. Its suffix links form a tree, and the path from a prefix to
the root holds all of the prefix's suffixes. Each state remembers where its strings ended last.
Appending a word gives the whole path to the new prefix a new last end; a link-cut tree does that
at once for every segment of the path whose states ended last at the same place. Where the distance
between that place and the new end is a length in the segment, the suffix of that length stands
twice in a row. Such a square is then extended to the whole run.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_SCHEMA = "struct<start:long,length:long,period:long>"


class LastEnds:
    """A suffix automaton that tells, for each suffix of what was appended, where it ended before.

    State 0 stands for none and state 1 for the empty string. ``left``, ``right`` and ``up`` hold the
    link-cut tree: each segment of a path is a splay tree ordered by length, whose root knows the
    segment's last end and whose ``up`` leads to the segment above.
    """

    def __init__(self):
        self.next: list[dict[Hashable, int]] = [{}, {}]
        self.length, self.link = [-1, 0], [0, 0]
        self.left, self.right, self.up, self.end = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last = 1

    def _state(self, length: int, link: int, moves: dict[Hashable, int]) -> int:
        for column, value in ((self.next, moves), (self.length, length), (self.link, link), (self.left, 0),
                              (self.right, 0), (self.up, link), (self.end, -1)):
            column.append(value)
        return len(self.length) - 1

    def _splay(self, v: int) -> None:
        """Make ``v`` the root of its segment."""
        left, right, up = self.left, self.right, self.up

        def rotate(x: int) -> None:
            p = up[x]
            g = up[p]
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            else:
                self.end[x] = self.end[p]
            near, far = (left, right) if left[p] == x else (right, left)
            near[p] = child = far[x]
            if child:
                up[child] = p
            far[x] = p
            up[p], up[x] = x, g

        while (p := up[v]) and (left[p] == v or right[p] == v):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == v) else v)
            rotate(v)

    def _split_off(self, state: int, word: Hashable, target: int) -> int:
        """A copy of ``target`` for its suffixes that are one longer than ``state``, set above it."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self._splay(target)
        self.left[copy], self.up[copy] = self.left[target], target
        if self.left[copy]:
            self.up[self.left[copy]] = copy
        self.left[target] = self.link[target] = copy
        while state and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def append(self, word: Hashable) -> list[tuple[int, int, int]]:
        """Add a word; return (last end, longest, shortest) of the suffixes that occurred before.

        Each entry covers all suffixes of lengths ``shortest`` to ``longest``; ends count from 0.
        """
        at = self.length[self.last]
        state, new = self.last, self._state(at + 1, 0, {})
        while state and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if not state:
            above = 1
        else:
            above = self.next[state][word]
            if self.length[above] != self.length[state] + 1:
                above = self._split_off(state, word, above)
        self.link[new] = self.up[new] = above
        self.last = new

        # Join all segments on the way to the root into one, which ended last here.
        found, below, v = [], new, above
        while v:
            self._splay(v)
            if deeper := self.right[v]:
                self.end[deeper] = self.end[v]
            self.right[v] = below
            found.append((self.end[v], self.length[v], self.length[self.up[v]] + 1))
            below, v = v, self.up[v]
        self.end[below] = at
        return found


def repeated_stretches(words: Sequence[Hashable], size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches whose strings of ``size`` words all occur more than once."""
    if len(words) <= size:
        return
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + code[i:i + len(grams)]
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    for stretch in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
        if len(stretch):
            yield int(stretch[0]), int(stretch[-1]) + size


def periodic_runs(words: Sequence[Hashable], exponent: int = 4, shortest: int = 6
                  ) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    A run is a stretch with smallest period p, at least ``exponent`` (2 or more) times p and
    ``shortest`` words long, that can't be extended. Strings of a few words repeat inside every run,
    so only stretches where they do are searched.
    """
    size = min(max(shortest, exponent * p) - 2 * p + 1 for p in range(1, shortest + 1))
    runs = []
    for begin, stop in repeated_stretches(words, max(1, size)):
        part, known, reached = words[begin:stop], LastEnds(), {}
        for i, word in enumerate(part):
            for end, longest, least in known.append(word):
                period = i - end
                # Shorter suffixes ended later, so this square's half has no period of its own.
                if least <= period <= longest and reached.get(period, -1) < i:
                    last = i + 1
                    while last < len(part) and part[last] == part[last - period]:
                        last += 1
                    reached[period] = last - 1
                    length = last - (i - longest - period + 1)
                    if length >= max(shortest, exponent * period):
                        runs.append((begin + last - length, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    dropped = np.cumsum(change[:-1]) > 0
    stretches = ((key, sum(1 for _ in same)) for key, same in groupby(dropped.tolist()))
    kept, at = [], 0
    for drop, n in stretches:
        if not drop:
            kept += words[at:at + n]
        at += n
    return kept


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", exponent: int = 4,
                       shortest: int = 6) -> DataFrame:
    """Periodic runs of each text, and the text without their repetitions.

    Returns ``key``, ``runs`` (an array of start, length and period, counted in words), ``strongest``
    (the run with the most periods; among equals the first, then that of the shorter period; null
    without a run) and ``collapsed`` (the remaining words, one space apart). Words are separated by
    ASCII white space. A null or empty text has no run and collapses to an empty text. Each row
    stands for itself, whatever its key; other columns are ignored. Nothing is shuffled. A task needs
    about half a kilobyte for each word of a stretch that repeats itself.
    """
    names = [key, "runs", "strongest", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                found, best, left = [], [], []
                for value in batch.column(1).to_pylist():
                    words = (value or "").encode().split()
                    runs = periodic_runs(words, exponent, shortest)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    best.append(min(found[-1], key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]),
                                    default=None))
                    left.append(b" ".join(collapse(words, runs) if runs else words).decode())
                yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(RUN)), pa.array(best, RUN),
                                       pa.array(left, pa.string())], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, runs array<{RUN_SCHEMA}>, strongest {RUN_SCHEMA}, collapsed string")
