"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaytrace.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``, both long).

    ``component`` is the smallest node reachable. Every round sends each node
    to its smallest neighbour, follows those pointers to their ends, and
    contracts the graph to the end nodes. Stars and dense groups vanish in one
    or two rounds. Each round's tables are
    staged, so that plans stay short and a lost executor costs no more
    than the running step. A node with a large share of all edges is only ever
    aggregated with map-side combining or joined, where Spark splits its rows.
    An empty graph, self-loops and repeated edges are fine; null ends are left out.
    """
    live = staged(_proper(edges))
    labels = None
    while not live.isEmpty():
        ends = live.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            live.select(F.col("b").alias("node"), F.col("a").alias("other")))
        roots = _follow(staged(ends.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("root"))))
        labels = roots.select("node", F.col("root").alias("component")) if labels is None else _relabel(
            labels, "component", roots)
        live = staged(_proper(_relabel(_relabel(live, "a", roots), "b", roots)))
        labels = staged(labels)
    if labels is None:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _proper(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _follow(roots: DataFrame) -> DataFrame:
    """Let every pointer skip ahead until all of them end at a node that points to itself."""
    while True:
        ahead = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(ahead, "root").select(
            "node", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")))
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def _relabel(frame: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace ``column`` by its root where it has one."""
    to = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return frame.join(to, column, "left").withColumn(column, F.coalesce("_root", column)).select(*frame.columns)
