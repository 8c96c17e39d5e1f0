"""Connected components of an edge list too large for one machine.

The star contraction of Kiveris et al. (SoCC 2014): each round replaces the links of every
node by links to the smallest node nearby, first among its larger neighbours, then among
its smaller ones. Components become stars around their smallest node in a logarithmic
number of rounds, whatever their diameter. Only per-node minima are shuffled by node; a
hub's links are spread over tasks by adaptive skew splitting of the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import cut_lineage


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(hi, lo) links with hi > lo, each once; loops go."""
    pair = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    return pair.where(F.col("hi") > F.col("lo")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours link to the smallest node among the node and its neighbours."""
    smallest = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
    joined = links.join(smallest, links["lo"] == smallest["node"], "left")
    return _ordered(joined.select("hi", F.coalesce("low", "lo").alias("lo")), "hi", "lo")


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours link to the smallest of them."""
    smallest = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
    joined = links.join(smallest, links["hi"] == smallest["node"])
    return _ordered(joined.select("lo", "low").union(smallest.select("node", "low")), "lo", "low")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest reachable node.

    ``edges`` may hold loops, repeated links and both directions. Nodes may be of any
    orderable type. No edges give no rows. Each round is checkpointed to the shared folder.
    """
    links = cut_lineage(_ordered(edges, a, b))
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        # Finished when no node is both the centre of a star and linked to something smaller.
        inner = links.join(links.select(F.col("hi").alias("lo")), "lo", "left_semi")
        several = links.groupBy("hi").agg(F.count("*").alias("n")).where(F.col("n") > 1)
        if inner.isEmpty() and several.isEmpty():
            break
    centres = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centres)
