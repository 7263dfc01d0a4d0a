"""Stretches of text that repeat the same few words over and over, found exactly.

The words of a text go into a suffix automaton, whose states are sets of
substrings that end at the same places.  Each word then recolours the path from
its prefix's state to the root with its own position: the colour of a state is
where its substrings ended last.  The paths are those of a link-cut tree, so one
step replaces a whole stretch of equal colour.  If a substring of length L ended
last at a distance d of at most L, the text holds a square of period d there, and
every run of repetitions begins with one.

A run repeats each of its words, so rare words cut the text into stretches
first, and only stretches that can hold a run get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.batches import keyed_texts, text_slices

LEAST_WORDS = 6
LEAST_TIMES = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The link and the longest length of every state, and the state of each prefix; the root is state 0."""
    steps, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        state, at = len(link), last
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if longest[old] > longest[at] + 1:
                copy = len(link)
                steps.append(steps[old].copy())
                link.append(link[old])
                longest.append(longest[at] + 1)
                link[old] = copy
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
                old = copy
            link[state] = old
        prefixes.append(state)
        last = state
    return link, longest, prefixes


class PathTree:
    """A tree of states cut into paths of one colour each; a path is a splay tree ordered by depth."""

    def __init__(self, link: list[int]):
        self.above = link[:]  # within a path's splay tree, or from its top to the next path
        self.left, self.right = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)  # held by the top of each splay tree

    def splay(self, x: int) -> None:
        """Make ``x`` the top of its path's splay tree."""
        above, left, right = self.above, self.left, self.right
        while (p := above[x]) >= 0 and (left[p] == x or right[p] == x):
            g = above[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            for y in ((p, x) if (left[p] == x) == (left[g] == p) else (x, x)) if inner else (x,):
                q = above[y]
                r = above[q]
                if left[q] == y:
                    moved = left[q] = right[y]
                    right[y] = q
                else:
                    moved = right[q] = left[y]
                    left[y] = q
                if moved >= 0:
                    above[moved] = q
                if r >= 0:
                    if left[r] == q:
                        left[r] = y
                    elif right[r] == q:
                        right[r] = y
                above[q], above[y] = y, r
                self.colour[y] = self.colour[q]

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give one colour to the path from ``x`` to the root.

        Yields the lowest state and the former colour of each stretch of it.
        """
        below = -1
        while x >= 0:
            self.splay(x)
            rest = self.right[x]
            if rest >= 0:
                self.colour[rest] = self.colour[x]
            self.right[x] = below
            yield x, self.colour[x]
            below, x = x, self.above[x]
        self.colour[below] = colour


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """Position of the last word and period of squares, at least all whose half repeats nothing itself."""
    link, longest, prefixes = suffix_automaton(words)
    tree = PathTree(link)
    for end, state in enumerate(prefixes):
        for low, before in tree.recolour(state, end):
            if before >= 0 and end - before <= longest[low]:
                yield end, end - before


def stretches(words: np.ndarray, times: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts in which every word occurs at least ``times`` times."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < least:
            continue
        _, names, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[names] < times) + start
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[start - 1], rare, [end]])
        wide = np.flatnonzero(np.diff(edges) > least)
        waiting += zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist())


def runs_of(words: list, times: int = LEAST_TIMES, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by start and then period.

    A run holds at least ``least`` words and its period at least ``times`` times.
    """
    names: dict = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words], np.int64)
    found: dict[tuple[int, int], int] = {}
    for first, end in stretches(ids, times, max(least, times)):
        part = ids[first:end].tolist()
        known: dict[int, int] = {}  # for each period, where its last run ends
        for at, period in squares(part):
            if at < known.get(period, 0) or period * times > len(part):
                continue
            start, stop = at - 2 * period + 1, at + 1
            while start and part[start - 1] == part[start - 1 + period]:
                start -= 1
            while stop < len(part) and part[stop] == part[stop - period]:
                stop += 1
            known[period] = stop
            if stop - start >= max(least, times * period):
                place = first + start, stop - start
                found[place] = min(period, found.get(place, period))
    return sorted(((start, length, period) for (start, length), period in found.items()),
                  key=lambda r: (r[0], r[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  times: int = LEAST_TIMES, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every row's whole text, and the text with each run cut to one period.

    Words are what stands between ASCII white space and are numbered from 0.  A run
    is a stretch of at least ``least`` words in which words one period apart are
    equal, at least ``times`` periods long, that can't be made longer; its period is
    the smallest.  One row per input row: ``doc_id``, ``runs`` (start, length and
    period, by start and then period) and ``collapsed`` (the words left, one space
    between them).  A null text counts as empty and has no runs.  Other columns are
    left behind.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found, texts = [], []
            for text in rows["text"].to_pylist():
                words = text.encode().split()
                runs = runs_of(words, times, least)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapsed(words, runs) if runs else words).decode())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(found, pa.list_(RUN)), pa.array(texts)], ["doc_id", "runs", "collapsed"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        collapse, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
