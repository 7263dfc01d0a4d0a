"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.shared_files import stored


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` for every number in the columns ``a`` and ``b`` of ``links``.

    Nodes of one component share a number that says nothing else.  In each
    round every node steps to the lowest of its neighbours and itself, and links
    between merged nodes go.  Names are shuffled between rounds by a hash that
    maps 64-bit numbers one to one, so long chains shrink as fast as other
    shapes and the rounds grow with the logarithm of the graph.  Each round is
    stored under ``folder``.
    """
    mixed = lambda c: F.xxhash64(c)
    links = stored(links.select(mixed("a").alias("a"), mixed("b").alias("b"), F.col("a").alias("x"),
                                F.col("b").alias("y")), f"{folder}/links")
    at = stored(links.select("x", "a").union(links.select("y", "b")).distinct()
                .toDF("node", "component"), f"{folder}/nodes-0")
    edges, step = links.select("a", "b").where("a != b"), 0
    while not edges.isEmpty():
        step += 1
        lowest = stored(edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
                        .select("a", F.least("a", "b").alias("to")), f"{folder}/steps-{step}")
        first = lowest.toDF("a", "to_a")
        second = lowest.toDF("b", "to_b")
        edges = stored(edges.join(first, "a").join(second, "b").where("to_a != to_b")
                       .select(mixed(F.least("to_a", "to_b")).alias("a"),
                               mixed(F.greatest("to_a", "to_b")).alias("b")).distinct(),
                       f"{folder}/links-{step}")
        at = stored(at.join(lowest.toDF("component", "to"), "component", "left")
                    .select("node", mixed(F.coalesce("to", "component")).alias("component")),
                    f"{folder}/nodes-{step}")
    return at
