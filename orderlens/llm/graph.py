"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node's smaller neighbours, and the node itself, to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(lowest, "high").where(F.col("low") > F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(lowest.select("high", F.col("root").alias("low"))).distinct()


def spanning_links(links: DataFrame, nodes_held: int = 500_000) -> DataFrame:
    """Fewer links (two LONG columns) that still connect the same nodes.

    Each task drops a link between nodes that its earlier links connect already. So a group in which all are
    linked leaves about one link per member, not one per pair. A task that has met ``nodes_held`` nodes forgets
    them and starts anew, which may keep more links but loses none.
    """

    def joining(batches):
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[above]
            return node

        for batch in batches:
            keep = []
            for at, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                a, b = root(a), root(b)
                if a != b:
                    parent[a] = b
                    keep.append(at)
            yield batch.take(pa.array(keep, pa.int64()))
            if len(parent) > nodes_held:
                parent.clear()

    return links.mapInArrow(joining, links.schema)


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node in ``links`` (two LONG columns): root is the smallest node reachable.

    Alternates large-star and small-star steps until every node points at its root. Each step emits
    at most as many rows as it reads, and is stored, so a lost executor repeats one step only.
    Self-links and repeated links change nothing; a root itself is not listed.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, before = stored(pairs.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
