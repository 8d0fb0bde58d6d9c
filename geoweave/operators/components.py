"""Connected components of a link table, by repeated star contraction.

Every round re-links each node to the smallest node it knows, so chains and
webs of links collapse into stars around their smallest member. Rounds needed
grow with the logarithm of the longest chain. Neighbour lists are never
gathered: a round is two (partial aggregate, join) pairs, so a node with very
many links is spread over tasks like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.storage import store


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("_low"))
    return (
        both.join(smallest, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("node", "_low").alias("root"))
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("_low"))
    neighbours = links.join(smallest, "node").where(F.col("root") > F.col("_low"))
    return neighbours.select(F.col("root").alias("node"), F.col("_low").alias("root")).unionByName(
        smallest.select("node", F.col("_low").alias("root"))
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): the smallest node reachable from each linked node.

    Nodes that are their own root are left out, so unlinked nodes and an
    empty link table give no rows. Links with a null end are ignored.
    """
    links = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    links = store(links.distinct(), "links")
    before = _signature(links)
    while before[0]:
        links = store(_link_smaller(_link_larger(links).distinct()).distinct(), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links
