"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star rounds of Kiveris et al.,
*Connected Components in MapReduce and Beyond* (SoCC 2014), until every
component is a star around its smallest node.  Edges are kept once, pointing
from the larger node to the smaller.  Each round is a few aggregations and
joins on the edge table; the edge table is checkpointed after every round so
that lineage stays short and a lost executor costs at most one round.  The
number of rounds grows with log^2 of the node count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(d: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = d.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        d.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    up = d.select(F.col("b").alias("u"), F.col("a").alias("v"))
    return up.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(d: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    spokes = d.join(m, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(m.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(d: DataFrame) -> bool:
    """Whether no node has two parents, or a parent and children."""
    ends = d.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        d.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` has column ``node``; ``edges`` columns ``a`` and ``b``.
    Returns node and component, the smallest node of its component."""
    checkpoint_root(nodes.sparkSession)
    d = _downward(edges).distinct().checkpoint()
    while not _is_star_forest(d):
        d = _small_star(_large_star(d)).checkpoint()
    return (nodes.join(d, nodes["node"] == d["a"], "left")
            .select("node", F.coalesce("b", "node").alias("component")))
