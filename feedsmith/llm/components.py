"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that can reach a smaller one.

    ``links`` has two columns of one orderable type; each row joins two nodes.
    Returns ``node, component``. Null ends and links of a node to itself add
    nothing, repeated links count once, and an empty table gives an empty one.

    Alternates two contractions that replace links by links to the smallest
    neighbour, until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the shared work folder, so a lost executor costs one
    round at most, and no component is ever gathered in one place.
    """
    one, other = links.columns
    a, b = F.col(one), F.col(other)
    edges = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links"
    )
    while True:
        wide = edges.union(edges.select(F.col("to"), F.col("node")))
        nearest = wide.groupBy("node").agg(F.min("to").alias("least"))
        large = (
            wide.join(nearest, "node").where("to > node").select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        )
        nearest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (
            large.join(nearest, "node")
            .select(F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
            .select("e.*").where("node != to").distinct()
        )
        following = materialize(small, "links")
        if _signature(following) == _signature(edges):
            return following.select("node", F.col("to").alias("component"))
        edges = following


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of links; one row, whatever their number."""
    code = F.xxhash64("node", "to")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 20))).first())
