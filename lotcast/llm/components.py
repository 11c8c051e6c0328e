"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.storage import shuffled, store


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest one among them and the node.

    The large star moves neighbours above the node, the small star those below it and
    the node itself. ``edges`` run from the larger end ``a`` to the smaller end ``b``.
    """
    if smaller_only:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(shuffled(lowest), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.join(shuffled(lowest), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: its component's smallest node.

    Each pass shrinks the links towards one star per component, so the number of passes
    grows with the logarithm of a component's size. Minima combine before each shuffle and
    the joins are plain equi-joins, so a node with very many links is split by adaptive
    execution. No links give no rows; links with a null end are ignored.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        edges = store(_star(_star(edges, smaller_only=False), smaller_only=True))
        previous, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
