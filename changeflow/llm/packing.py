"""Packing of documents into training sequences of a fixed length.

Each task packs blocks of documents.  The lengths of a block, counted in units
of 1/64 of a sequence, form a histogram.  All combinations of up to three
lengths that fill a sequence are listed, and non-negative least squares finds
how often to use each so that together they use up the histogram.  The counts
are rounded down and filled with documents.  The few documents left over are
cut to fill the small gaps, so most documents stay in one piece and no sequence
needs padding.  What remains at the end of a task is cut into lengths that are
powers of two, which need none either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.batches import keyed_texts, text_slices
from changeflow.llm.tokens import word_tokenizer

UNITS = 64
DEPTH = 3
BLOCK_TOKENS = 4_000_000
PIECES = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 1e-12)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
        x = trial
    return x


@lru_cache(maxsize=1)
def combinations(units: int = UNITS, depth: int = DEPTH) -> np.ndarray:
    """One column for each way to fill ``units`` with up to ``depth`` lengths; rows count lengths."""
    def parts(left: int, most: int, deep: int) -> Iterator[list[int]]:
        if not left:
            yield []
        elif deep:
            for size in range(min(left, most), 0, -1):
                for rest in parts(left - size, size, deep - 1):
                    yield [size, *rest]

    return np.array([np.bincount(p, minlength=units + 1)[1:] for p in parts(units, units, depth)]).T


class Packer:
    """Fills sequences of ``window`` tokens; ``emit`` gets each as a list of (document, from, to)."""

    def __init__(self, window: int, emit):
        self.window, self.emit = window, emit

    def pack(self, lengths: list[int], last: bool) -> list[tuple[int, int, int]]:
        """Pack one block.  Returns the cuts that wait for the next block, none if it is the last."""
        whole, loose = [], []
        for doc, length in enumerate(lengths):
            full = length - length % self.window
            for at in range(0, full, self.window):
                self.emit([(doc, at, at + self.window)])
            if full < length:
                whole.append((doc, full, length))
        planned, loose = self.plan(whole)
        size = lambda cuts: sum(b - a for _, a, b in cuts)
        planned.sort(key=size)
        gaps = sum(self.window - size(p) for p in planned)
        spare = size(loose)
        while planned and gaps > spare:  # give up the emptiest sequences to fill the others
            given = planned.pop(0)
            loose += given
            gaps, spare = gaps - self.window + size(given), spare + size(given)
        loose.sort(key=lambda c: c[1] - c[2])
        for cuts in planned:
            self.emit(cuts + self.take(loose, self.window - size(cuts)))
        left = size(loose)
        while left >= self.window:
            self.emit(self.take(loose, self.window))
            left -= self.window
        if last:
            while left:
                power = 1 << left.bit_length() - 1
                self.emit(self.take(loose, power))
                left -= power
        return loose

    def plan(self, cuts: list[tuple]) -> tuple[list[list[tuple]], list[tuple]]:
        """Sequences by the rounded solution, and the cuts it does not use."""
        unit = -(-self.window // UNITS)
        by_units = defaultdict(list)
        for cut in cuts:
            by_units[-(-(cut[2] - cut[1]) // unit)].append(cut)
        ways = combinations(self.window // unit)
        counts = np.array([len(by_units[u]) for u in range(1, len(ways) + 1)], float)
        planned = []
        for way, times in zip(ways.T, np.floor(least_squares(ways.astype(float), counts) + 1e-6)):
            sizes = np.repeat(np.arange(1, len(way) + 1), way).tolist()
            for _ in range(int(times)):
                if any(len(by_units[u]) < way[u - 1] for u in sizes):
                    break
                planned.append([by_units[u].pop() for u in sizes])
        return planned, [c for left in by_units.values() for c in left]

    @staticmethod
    def take(loose: list[tuple], tokens: int) -> list[tuple]:
        """Remove so many tokens from the end of ``loose``, cutting at most one document."""
        taken = []
        while tokens:
            doc, a, b = loose.pop()
            if b - a > tokens:
                loose.append((doc, a + tokens, b))
                b = a + tokens
            taken.append((doc, a, b))
            tokens -= b - a
        return taken


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A document is its ids followed by ``end_id``, so a null or empty text still
    has one token.  One row per piece: ``doc_id``, ``start`` and ``length`` in
    the document, ``tokens`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Rows that share an id are
    packed as documents of their own.  ``window`` must be a multiple of 64.
    """
    if window % UNITS:
        raise ValueError(f"window must be a multiple of {UNITS}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = word_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        names, tokens, origin, held = [], [], [], 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, tokens, origin, held
            sequences: list[list[tuple]] = []
            waiting = Packer(window, sequences.append).pack([len(t) for t in tokens], last)
            for at in range(0, len(sequences), 250):
                rows = []
                for cuts in sequences[at:at + 250]:
                    offset = 0
                    for doc, a, b in cuts:
                        before, total = origin[doc]
                        rows.append((names[doc], before + a, b - a, tokens[doc][a:b].tobytes(), total,
                                     sequence, offset))
                        offset += b - a
                    sequence += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 3 else pa.int64())
                     for i, c in enumerate(zip(*rows))],
                    ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            names, tokens, origin = ([names[d] for d, _, _ in waiting],
                                     [tokens[d][a:b].copy() for d, a, b in waiting],
                                     [(origin[d][0] + a, origin[d][1]) for d, a, _ in waiting])
            held = sum(map(len, tokens))

        for rows in text_slices(batches):
            for name, ids in zip(rows["doc_id"].to_pylist(),
                                 tokenizer.packed(rows["text"].to_pylist())):
                names.append(name)
                tokens.append(np.append(ids, np.uint32(end_id)))
                origin.append((0, len(ids) + 1))
                held += len(ids) + 1
            if held > BLOCK_TOKENS:
                yield from packed(last=False)
        if names:
            yield from packed(last=True)

    return keyed_texts(docs, id_col, text_col).mapInArrow(pack, PIECES)
