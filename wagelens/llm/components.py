"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with one node of its component.

    Nodes are 64-bit hashes. Returns (node, component), one row per node that has
    a link to another node.

    Each round points every node at the smallest of itself and its neighbours and
    replaces the ends of each link by what they point at, until no link is left
    between different nodes. Since hashes are in random order, the graph shrinks
    by a constant factor each round, long chains included. A node with very many
    links is grouped by partial aggregation, and never gathered in one place.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
        points = written(ends.select(F.col("a").alias("node"), F.least("a", "low").alias("to")), "pointers")
        left = points.withColumnsRenamed({"node": "a", "to": "new_a"})
        right = points.withColumnsRenamed({"node": "b", "to": "new_b"})
        links = written(
            links.join(left, "a").join(right, "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
            "links",
        )
        if labels is None:
            labels = points.withColumnRenamed("to", "component")
        else:
            hop = points.withColumnsRenamed({"node": "component", "to": "next"})
            labels = labels.join(hop, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
    return labels
