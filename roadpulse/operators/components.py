"""Connected components of a link table, as repeated grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import stored


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to see when nothing moves any more."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _point_to_minimum(edges: DataFrame, pointing: DataFrame) -> DataFrame:
    """Replace every edge (a, b) by (b, smallest neighbour of a or a itself).

    The minima are written first, so that the join reads two plain tables
    and Spark can split the edges of a node that has very many of them.  They
    grow with the nodes, so they are never sent through the driver.
    """
    minima = stored(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "minima")
    return pointing.join(minima.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` holds undirected links in its two first columns, of one
    orderable type; links with a null end and links of a node to itself
    don't count.  Returns ``node, component`` for every node with a link,
    the component being its smallest node.  Uses alternating large and
    small stars (Kiveris et al., 2014): the rows never exceed twice the
    links, and the number of passes grows with the logarithm of the
    longest path.
    """
    one, two = links.columns[:2]
    edges = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where(
        F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two))
    )
    edges = stored(edges.distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_point_to_minimum(both, both.where("b > a")).distinct(), "large-star")
        down = large.unionByName(large.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a"), F.col("a").alias("b")))
        edges = stored(_point_to_minimum(large, down).distinct(), "small-star")
        state, before = _state(edges), state
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
