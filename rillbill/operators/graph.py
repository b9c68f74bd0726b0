"""Connected components of large graphs with DataFrame joins and aggregates.

The method alternates the large-star and small-star edge rewrites (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014). Each rewrite is one
aggregate, which merges map-side, and one join; a hub node of huge degree is handled by adaptive skew-join
splitting rather than by sending its whole neighbourhood to one task. The rounds stop when an edge set
repeats, and each round is checkpointed to the session's reliable checkpoint folder so lineage stays short
and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("src").agg(F.min("dst").alias("m"))
    low = low.select("src", F.least("src", "m").alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    down = both.where(F.col("dst") < F.col("src"))
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = down.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller), without self loops."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    """Count and hash of an edge set, equal for equal sets in any order."""
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("src", "dst")), F.lit(0))).first()
    return row[0], row[1]


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node of the connected component of every node that has an edge to another.

    edges: columns `src`, `dst` of the same orderable type (numbers, text or structs). Returns `node`,
    `component`. The rounds go on until an edge set repeats, however many that takes.
    """
    current = _canonical(edges).checkpoint()
    state = _state(current)
    while state[0]:
        current = _canonical(_small_star(_large_star(current))).checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    return (_both_ways(current).groupBy("src").agg(F.min("dst").alias("m"))
            .select(F.col("src").alias("node"), F.least("src", "m").alias("component")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    nodes: one column `node`; edges: as for `component_labels`. Returns `node`, `component`. A node without
    edges is its own component.
    """
    return (nodes.select("node").distinct().join(component_labels(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
