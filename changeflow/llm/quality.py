"""A quality score from statistics of a text, by gradient-boosted trees over histograms.

Every text becomes a row of statistics: shares of character classes, word and
line shapes, repetition.  Each statistic is cut into bins at quantiles of the
training rows, and each tree is grown level by level from per-bin sums of
slopes.  A tree is complete, so it flattens into one array of statistics, one of
thresholds and one of leaf values, and numpy walks all rows down together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import few_at_once, keyed_texts, lists, text_slices

TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.2
LABELLED_ROWS = 20_000
# Characters whose share of a text is a statistic of its own.
MARKS = "!?.,;:|*#$%&@=_-/\\<>{}[]()\"'0\n"
CLASSES = ("lower", "upper", "digit", "space", "other")
SHAPES = ("log bytes", "words", "bytes per word", "distinct words", "runs of unusual marks",
          "upper-case words", "words per line", "distinct lines")
STATISTICS = [*MARKS, *CLASSES, *SHAPES]
MARKED = re.compile(rb"[|*#$%&@=_/\\<>{}\[\]]+")


def byte_classes() -> np.ndarray:
    """The class of each byte; bytes of characters beyond ASCII count as other."""
    kind = np.full(256, 4)
    for code in range(128):
        char = chr(code)
        kind[code] = (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
                      else 3 if char.isspace() else 4)
    return kind


KIND = byte_classes()
MARK_CODES = np.frombuffer(MARKS.encode(), np.uint8)


def statistics(text: str) -> np.ndarray:
    """The statistics of one whole text, in the order of ``STATISTICS``; zeros if it is empty."""
    data = text.encode()
    if not data:
        return np.zeros(len(STATISTICS), np.float32)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    classes = np.bincount(KIND, counts, 5)
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    distinct = set(words)
    some = max(len(words), 1)
    marked, upper = len(MARKED.findall(data)), sum(map(bytes.isupper, words))
    shapes = [np.log1p(len(data)), np.log1p(len(words)), len(data) / some, len(distinct) / some,
              marked / some, upper / some, some / max(len(lines), 1),
              len(set(lines)) / max(len(lines), 1)]
    return np.concatenate([counts[MARK_CODES] / len(data), classes / len(data), shapes]).astype(np.float32)


@dataclass
class Forest:
    """Complete trees as arrays: [trees, inner nodes] and [trees, leaves]."""

    start: float
    column: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for column, limit, leaf in zip(self.column, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, column[node]] > limit[node])
            total += leaf[node - len(column)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Fit the trees to logistic loss, one after another."""
    if not len(rows):
        return Forest(0.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T)], 1)
    width, inner = rows.shape[1], 2 ** depth - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    forest = Forest(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                    np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(rows), forest.start)
    cells = binned + np.arange(width) * BINS
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * BINS + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, width), many * width * BINS)
                    .reshape(many, width, BINS).cumsum(2) for v in (slope, curve)]
            (g, h), (all_g, all_h) = sums, [s[:, :1, -1:] for s in sums]
            gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(many, -1).argmax(1)
            for k, cell in enumerate(best):
                column, cut = divmod(int(cell), BINS)
                if gain[k, column, cut] > 1e-6 and cut < len(edges[column]):
                    forest.column[tree, first + k] = column
                    forest.limit[tree, first + k] = edges[column][cut]
            column, limit = forest.column[tree][node], forest.limit[tree][node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), column] > limit)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        forest.leaf[tree] = RATE * g / (h + 1)
        total += forest.leaf[tree][leaf]
    return forest


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", rows: int = LABELLED_ROWS) -> Forest:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and a label of 0 or 1; null labels are passed
    over.  Without any labelled document, every text will score 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            stats = [statistics(t) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], lists(stats, pa.float32())],
                                             ["doc_id", "label", "stats"])

    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = (labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
              .where("label is not null and doc_id is not null").distinct().orderBy(*order).limit(rows))
    sample = (keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "label", "text")
              .mapInArrow(measure, "doc_id bigint, label double, stats array<float>")
              .orderBy(*order, "stats").limit(rows).toPandas())
    if sample.empty:
        return grow(np.zeros((0, len(STATISTICS))), np.zeros(0), trees=0)
    return grow(np.stack(sample["stats"]), sample["label"].to_numpy(float))


def scored(texts: list[str], forest: Forest) -> np.ndarray:
    return forest.scores(np.stack([statistics(t) for t in texts]))


def score_quality(docs: DataFrame, forest: Forest, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``score`` from 0 to 1 of every row's whole text; a null text counts as empty.

    Other columns are left behind.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(scored(rows["text"].to_pylist(), forest))], ["doc_id", "score"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, forest: Forest, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_col):
            scores = scored([t or "" for t in rows[text_col].to_pylist()], forest)
            yield rows.filter(pa.array(scores >= least))

    return few_at_once(docs).mapInArrow(keep, docs.schema)
