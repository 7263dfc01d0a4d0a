"""Near duplicates among embeddings: every pair of a label above a cosine, without all products.

The dimensions are turned so that the first carry most of the vectors' length.
Tiles of vectors are multiplied over these leading dimensions only.  What the
others can still add is at most the product of the two remaining lengths, so
most pairs are out before their other dimensions are touched.  The cosine of the
rest is computed in full, from the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.batches import MATRIX_LINES, Forest, matrix_lines, runs, summed_lines, tiled
from changeflow.llm.components import connected
from changeflow.llm.shared_files import stored

TILE = 4096
BLOCK = 256  # vectors of one tile that are compared with the other tile at once
STEPS = (8, 16, 32)
SLACK = 1e-6  # for rounding in the turned vectors


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, axes in order of the length that unit vectors have along them."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            sizes = rows["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                x = rows["vector"].filter(pa.array(sizes == size)).flatten().to_numpy().astype(float).reshape(-1, size)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                sums[size] = sums.get(size, 0) + x.T @ x
        yield from matrix_lines(sums)

    sums = summed_lines(vectors.select("vector").mapInArrow(products, MATRIX_LINES))
    return {size: np.linalg.eigh(total)[1][:, ::-1] for size, total in sums.items()}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs whose cosine is at least ``cosine``."""
    long_a, long_b = (np.sqrt((v * v).sum(1)) for v in (a, b))
    turned_a, turned_b = (v / n[:, None] @ axes for v, n in ((a, long_a), (b, long_b)))
    size, first = a.shape[1], min(STEPS[0], a.shape[1])
    rest = lambda v, at: np.sqrt(np.maximum((v[:, at:] ** 2).sum(1), 0))
    bound = turned_a[:, :first] @ turned_b[:, :first].T
    bound += np.outer(rest(turned_a, first), rest(turned_b, first))
    i, j = np.nonzero(bound >= cosine - SLACK)
    done = np.zeros(len(i))
    for start, end in zip((0, *STEPS), STEPS):
        if start >= size or not len(i):
            break
        done += np.einsum("nd,nd->n", turned_a[i, start:end], turned_b[j, start:end])
        kept = done + rest(turned_a, end)[i] * rest(turned_b, end)[j] >= cosine - SLACK
        i, j, done = i[kept], j[kept], done[kept]
    exact = np.concatenate([np.zeros(0), *(
        np.einsum("nd,nd->n", a[i[k:k + 100_000]], b[j[k:k + 100_000]]) for k in range(0, len(i), 100_000))])
    kept = exact / (long_a[i] * long_b[j]) >= cosine
    return i[kept], j[kept]


def near_duplicate_vectors(vectors: DataFrame, folder: str, cosine: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine in double precision is at least ``cosine``.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest id it reaches by links, its own included) and
    ``kept`` (it has that id).  A vector that is null, empty, zero or holds a null
    or a non-finite number links with nothing, nor does one without a label or
    of another length.  Equal vectors are compared once and counted as often as
    they occur.  Other columns are left behind; ``folder`` takes the
    intermediate tables.
    """
    raw = vectors.select(vectors[id_col].alias("vec_id"), vectors[label_col].alias("label"),
                         vectors[vector_col].alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = raw.withColumn("vector", F.when(usable, F.col("vector")))
    good = rows.where("vector is not null")
    distinct = stored(good.groupBy("label", "vector").agg(F.min("vec_id").alias("lowest"),
                                                         F.count("*").alias("copies"))
                      .withColumn("row", F.monotonically_increasing_id())
                      .withColumn("of", F.xxhash64("label", F.size("vector"))), f"{folder}/distinct")
    axes = principal_axes(distinct)
    groups = distinct.groupBy("of").agg(F.ceil(F.count("*") / TILE).alias("tiles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in runs(batches):
            side = pair["side"].to_numpy()
            own = np.isnan(side.astype(float))
            left, right = np.flatnonzero(own | (side == 0)), np.flatnonzero(own | (side == 1))
            if not len(left) or not len(right):
                continue
            x = pair["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(side), -1)
            blocks = [(left[k:k + BLOCK], close_pairs(x[left[k:k + BLOCK]], x[right], axes[x.shape[1]], cosine))
                      for k in range(0, len(left), BLOCK)]
            i, j = (np.concatenate(c) for c in zip(*((some[a], right[b]) for some, (a, b) in blocks)))
            i, j = (i[i < j], j[i < j]) if own.any() else (i, j)
            if not len(i):
                continue
            copies, names = pair["copies"].to_numpy(), pair["row"].to_numpy()
            links = (np.bincount(i, copies[j], len(side)) + np.bincount(j, copies[i], len(side))).astype(int)
            forest = Forest(len(side))
            for a, b in zip(i.tolist(), j.tolist()):
                forest.join(a, b)
            linked = np.flatnonzero(links)
            roots = names[[forest.root(a) for a in linked.tolist()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[linked]), pa.array(roots), pa.array(links[linked])], ["a", "b", "links"])

    found = stored(tiled(distinct.join(groups, "of").select(
        "of", "tiles", "row", "vector", "copies"), "of", "tiles")
        .mapInArrow(compare, "a bigint, b bigint, links bigint"), f"{folder}/found")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "row")
    joined = connected(found.select("a", "b"), f"{folder}/components").withColumnRenamed("node", "row")
    lowest = stored(joined.join(distinct, "row").groupBy("component").agg(F.min("lowest").alias("reached")),
                    f"{folder}/lowest")
    linked = links.join(joined, "row").join(lowest, "component").select("row", "links", "reached")
    classes = stored(distinct.join(linked, "row", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("reached", "lowest").alias("component_id")), f"{folder}/classes")
    result = rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
