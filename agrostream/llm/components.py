"""Connected components of a large graph by alternating star steps.

Every step replaces edges by edges to the smallest neighbour, so the graph shrinks to
one star per component in a few rounds. No neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import materialise


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each node of column ``u`` its smallest neighbour or itself, joined to its edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("node"), F.least("u", "least").alias("least"))
    return edges.join(least, edges.u == least.node).select("u", "v", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    star = _to_smallest(edges)
    links = star.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
        star.select("u", F.col("least").alias("v")))
    return links.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type, in any direction. Loops, repeated
    edges and nulls are ignored; no edges give no rows.
    """
    a, b = edges.columns
    current = materialise(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    state = None
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums[0] == 0 or tuple(sums) == state:
            break
        state = tuple(sums)
        current = materialise(_small_star(_large_star(current)), "edges")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
