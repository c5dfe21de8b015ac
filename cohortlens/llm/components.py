"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that one task handles, some tens of megabytes.
TASK_ROWS = 1_000_000


def held(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows, written once, in no more partitions than their number asks for. What
    fits one task so needs no shuffle in the steps that follow."""
    rows = rows.checkpoint()
    return rows.coalesce(rows.count() // task_rows + 1)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an
    edge to another one; edges have the columns ``a`` and ``b``.

    Every round hangs the larger neighbours of each node on its smallest one, then
    the smaller neighbours likewise, until only stars are left. Rounds grow with the
    logarithm of the longest path. No node's neighbours meet in one task: minima are
    combined before the shuffle and joins of a hot node can be split.
    """
    edges = held(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).distinct()
    edges = edges.checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        tasks = now[0] // TASK_ROWS + 1
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Each node and its smaller neighbours, all on the smallest of these.
        edges = large.join(_least_neighbour(large), "a").select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).where(
            "a <> b").distinct().checkpoint()
    edges = edges.coalesce(before[0] // TASK_ROWS + 1)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("b").alias("component")))
