"""Embeddings on uncorrelated axes of equal variance, from covariances computed across the cluster.

Entries are put on a grid of whole numbers first, so sums are exact and equal
vectors can be counted once.  Tasks add up products of centred vectors; the
matrix of one covariance, whose size depends on the dimensions only, goes to the
driver.  Householder reflections make it tridiagonal there, counts of sign
changes enclose its largest eigenvalues, and inverse iteration gives their
vectors.  These few axes are broadcast, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import MATRIX_LINES, matrix_lines, summed_lines
from changeflow.llm.shared_files import stored

GRID = 256
COMPONENTS = 4
LARGEST = 2.0**63 - 1024  # the largest double below 2^63
EPSILON = np.finfo(float).eps
WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it.

    The k-th reflection is a unit vector over all dimensions after the k-th, or zero.
    """
    a, size, mirrors = matrix.astype(float).copy(), len(matrix), []
    for k in range(size - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues of the tridiagonal matrix are less (Sturm's count)."""
    tiny = EPSILON * EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-200)
    pivot = diagonal[0] - at
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = d - at - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, each bisected to the precision of doubles."""
    radius = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(many, (diagonal - radius).min())
    high = np.full(many, (diagonal + radius).max())
    rank = len(diagonal) - 1 - np.arange(many)  # how many eigenvalues are smaller
    least = EPSILON * np.abs([low, high]).max() / 4
    while (high - low > np.maximum(least, EPSILON * np.abs(low))).any():
        middle = low + (high - low) / 2
        above = count_below(diagonal, off, middle) > rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return low + (high - low) / 2


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Elimination with row exchanges; a zero pivot is replaced by ``tiny``."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # the entries on and right of the diagonal
    x, row = right.copy(), np.array([diagonal[0], off[0] if size > 1 else 0.0, 0.0])
    for k in range(size - 1):
        below = np.array([off[k], diagonal[k + 1], off[k + 1] if k + 2 < size else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[k], x[k + 1] = x[k + 1], x[k]
        row[0] = row[0] or tiny
        factor = below[0] / row[0]
        rows[k] = row
        x[k + 1] -= factor * x[k]
        row = np.append((below - factor * row)[1:], 0.0)
    rows[-1] = row
    rows[-1, 0] = rows[-1, 0] or tiny
    for k in range(size - 1, -1, -1):
        known = x[k + 1:k + 3]
        x[k] = (x[k] - rows[k, 1:1 + len(known)] @ known) / rows[k, 0]
    return x


def leading_components(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other after each step of inverse iteration.
    """
    scale = np.abs(matrix).max(initial=0)
    many = min(many, len(matrix))
    if not scale:
        return np.zeros(many), np.eye(len(matrix))[:, :many]
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, many)
    vectors, cluster = np.zeros((len(matrix), many)), 0
    draw = np.random.default_rng(3)
    width = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * width:
            cluster = k
        near, vector = vectors[:, cluster:k], draw.normal(size=len(matrix))
        for _ in range(6):
            vector -= near @ (near.T @ vector)
            vector = solve_tridiagonal(diagonal - value, off, vector / np.linalg.norm(vector), EPSILON * width)
            vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values * scale, vectors


def on_grid(values: np.ndarray) -> np.ndarray:
    """Entries in whole steps of 1/256, rounded down; those beyond 64 bits count as the last number within."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(GRID * values.astype(float)), -LARGEST, LARGEST).astype(np.int64)


def exactly(x: np.ndarray, times: int) -> np.ndarray:
    """The same whole numbers, as Python's where multiples this large could leave 64 bits."""
    return x if int(np.abs(x).max(initial=0)) * times < 2**62 else x.astype(object)


@dataclass
class Space:
    """What the distinct vectors of one length have in common."""

    n: int
    sums: list[int]
    axes: np.ndarray | None = None  # a column per component, scaled to unit variance; NaN without variance
    explained: np.ndarray | None = None
    error: float = np.nan

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sums of (n x - S)^2 over the dimensions; null where they leave 64 bits."""
        sums = np.array(self.sums, np.int64 if max(map(abs, self.sums)) < 2**62 else object)
        away = exactly(x, self.n) * self.n - sums
        away = exactly(away, int(np.abs(away).max(initial=0)) * len(self.sums))
        return [v if v < 2**63 else None for v in (away * away).sum(1).tolist()]


def by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors held as the bytes of 64-bit numbers: each length, their positions and one matrix of them."""
    data = column.to_pylist()
    sizes = np.array([len(d) // 8 for d in data], int)
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, at, np.frombuffer(b"".join(data[i] for i in at), np.int64).reshape(-1, size)


def counted(points: DataFrame) -> dict[int, Space]:
    """The number and the exact sums of the vectors of each length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for size, _, x in by_length(rows["x"]):
                sums = [Decimal(v) for v in exactly(x, len(x)).sum(0).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size] * size), pa.array(range(size)), pa.array([len(x)] * size),
                     pa.array(sums, pa.decimal128(38, 0))], ["size", "place", "n", "total"])

    found = (points.mapInArrow(add, "size bigint, place bigint, n bigint, total decimal(38,0)")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    found.sort(key=lambda r: r.place)
    return {size: Space(next(r.n for r in found if r.size == size), [int(r.total) for r in found if r.size == size])
            for size in {r.size for r in found}}


def products(points: DataFrame, prepare: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of all outer products of the rows that ``prepare(size, x)`` makes, per length of vectors.

    A task adds up its own vectors; the tasks' matrices are added line by line.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for size, _, x in by_length(rows["x"]):
                y = prepare(size, x)
                sums[size] = sums.get(size, 0) + y.T @ y
        yield from matrix_lines(sums)

    return summed_lines(points.mapInArrow(add, MATRIX_LINES))


def fit(points: DataFrame, components: int = COMPONENTS) -> dict[int, Space]:
    """The axes for each length of the vectors in column ``x`` of ``points``, and how well they whiten them."""
    spaces = counted(points)
    for size, total in products(points, lambda size, x: spaces[size].centred(x)).items():
        space, trace = spaces[size], np.trace(total) / spaces[size].n
        values, vectors = leading_components(total / space.n, components)
        real = values > size * EPSILON * trace
        space.axes = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), np.nan)
        space.explained = np.maximum(values, 0) / trace if trace else np.full(len(values), np.nan)
    whitened = products(points, lambda size, x: spaces[size].centred(x) @ spaces[size].axes)
    for size, total in whitened.items():
        away = np.abs(total / spaces[size].n - np.eye(len(total)))
        spaces[size].error = away[~np.isnan(away)].max(initial=0) if not np.isnan(away).all() else np.nan
    return spaces


def whiten(vectors: DataFrame, folder: str, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector's place on the leading principal axes, scaled to variance 1.

    Entries are taken in whole steps of 1/256.  The axes are fitted to each
    distinct vector once, so copies don't bend them.  One row per vector and
    component: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the
    number of distinct vectors; ``deviation``, the sum of (n x - S)^2 over the
    dimensions, with S the sums of the distinct vectors (null beyond 64 bits);
    ``whitened``; ``explained``, the component's share of the total variance; and
    ``identity_error``, how far the covariance of all whitened distinct vectors is
    from the identity at most.

    A vector that is null or holds a null or non-finite number is left out; an
    empty one has no components.  Vectors of another length are whitened among
    themselves.  A component without variance has a null ``whitened``.  Other
    columns are left behind; ``folder`` takes the table of distinct vectors.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].alias("vector")).where(usable)

    def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = on_grid(batch["vector"].flatten().to_numpy()).tobytes()
            ends = np.append(0, np.cumsum(batch["vector"].value_lengths().to_numpy())) * 8
            points = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(points, pa.binary())], ["vec_id", "x"])

    points = rows.mapInArrow(grid, "vec_id bigint, x binary")
    spaces = vectors.sparkSession.sparkContext.broadcast(
        fit(stored(points.select("x").distinct(), f"{folder}/distinct"), components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, x in by_length(batch["x"]):
                space = spaces.value[size]
                many = len(space.explained)
                each = np.repeat(np.arange(len(x)), many)
                known = lambda values: pa.array(values, pa.float64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(at[each])),
                     pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), space.n)),
                     pa.array(space.deviation(x), pa.int64()).take(pa.array(each)),
                     known((space.centred(x) @ space.axes).ravel()), known(np.tile(space.explained, len(x))),
                     known(np.full(len(each), space.error))],
                    [c.split()[0] for c in WHITENED.split(", ")])

    return points.mapInArrow(project, WHITENED)
