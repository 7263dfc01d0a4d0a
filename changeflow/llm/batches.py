"""Arrow helpers shared by the operators that run Python on text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000
ROWS_AT_ONCE = 1000
MATRIX_LINES = "size bigint, line bigint, cells array<double>"


def few_at_once(docs: DataFrame) -> DataFrame:
    """The same rows, of which Spark hands Python at most ``ROWS_AT_ONCE`` together, as texts can be long.

    This lowers the session's setting, which Spark reads when the plan runs.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    settings = docs.sparkSession.conf
    if not 0 < int(settings.get(name)) <= ROWS_AT_ONCE:
        settings.set(name, str(ROWS_AT_ONCE))
    return docs


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Only the id and the text of each row, as ``doc_id`` and ``text``, and ``more``; a null text is empty."""
    return few_at_once(docs).select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"), *more)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
                         .astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def held_out(id_col: Column, folds: int = 5) -> Column:
    """True for the fixed fifth of ids that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def tiled(rows: DataFrame, group: str, tiles: str) -> DataFrame:
    """Rows dealt so that every two rows of a group meet in one tile pair, however large the group is.

    Each row falls into one of its group's ``tiles`` by its hash and is copied to
    the pairs of that tile with every tile, itself included.  ``pair`` names the
    pair and ``side`` is 0 or 1, or null in the pair of a tile with itself.  The
    rows of a pair are next to each other within a partition.
    """
    own = F.pmod(F.xxhash64("row"), F.col(tiles))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(tiles) - 1))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    pair = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") != F.col("other"), (F.col("own") > F.col("other")).cast("int"))
    return (dealt.withColumn("pair", F.struct(F.col(group).alias("of"), F.least("own", "other").alias("i"),
                                              F.greatest("own", "other").alias("j")))
            .withColumn("side", side).withColumn("key", pair).drop("own", "other", group, tiles)
            .repartition("key").sortWithinPartitions("key", "pair").drop("key"))


def runs(batches: Iterable[pa.RecordBatch], column: str = "pair") -> Iterator[pa.Table]:
    """The rows of each run of equal values in ``column``, also where batches cut a run."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch[column].flatten()
        new = np.zeros(batch.num_rows - 1, bool)
        for part in parts:
            values = part.to_numpy(zero_copy_only=False)
            new |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            value = batch[column][a].as_py()
            if waiting and value != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = value
    if waiting:
        yield pa.Table.from_batches(waiting)


def summed_lines(lines: DataFrame) -> dict[int, np.ndarray]:
    """The sums of matrices that tasks made, one for each ``size``.

    ``lines`` has ``size``, ``line`` and ``cells``, an array.  Lines are added up on
    the cluster, so the driver gets one matrix per size.
    """
    def merge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, some = 0, None
        for rows in tables:
            if rows.num_rows:
                some = rows.slice(0, 1)
                total = total + rows["cells"].flatten().to_numpy().reshape(rows.num_rows, -1).sum(0)
        yield pa.RecordBatch.from_arrays([some["size"], some["line"], pa.array([total])], some.schema.names)

    found = sorted(lines.groupBy("size", "line").applyInArrow(merge, MATRIX_LINES).collect(), key=lambda r: r.line)
    return {size: np.array([r.cells for r in found if r.size == size]) for size in {r.size for r in found}}


def matrix_lines(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A task's matrices as rows for ``summed_lines``."""
    for size, matrix in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * len(matrix)), pa.array(range(len(matrix))), pa.array(list(matrix))],
            ["size", "line", "cells"])


class Forest:
    """Joins numbers 0 to n - 1 into sets, each known by its smallest member."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def root(self, x: int) -> int:
        while self.above[x] != x:
            self.above[x] = x = self.above[self.above[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        """False if they were joined before."""
        a, b = sorted((self.root(a), self.root(b)))
        self.above[b] = a
        return a != b
