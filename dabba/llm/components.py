"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.storage import compacted


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the least node among the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node in ``edges`` (a, b); ``root`` is its component's least node.

    Alternates between linking the larger and the smaller neighbours of each node to the least
    one, until every node points at its root. A node with very many neighbours costs one row for
    each of them, and the number of passes grows with the logarithm of the longest path.
    """
    links = compacted(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        # Nodes below all their neighbours lose no link: they are the ones linked to.
        near = near.distinct()
        far = _to_least(near)
        links = compacted(
            far.select("a", F.col("least").alias("b"))
            .union(far.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if seen == mark:
            break
        mark = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
