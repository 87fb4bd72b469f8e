"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: each step points the larger or the smaller neighbours of every
node to the smallest node around it.  The number of rounds grows with the logarithm of the longest chain, not
with its length, and every step is one hash aggregation and one join, so a node with very many neighbours
is never gathered in one place.  Repeated edges are dropped once a round; neither step adds any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import brief_shuffles, checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours point to the smallest of the node and its neighbours."""
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = edges.select(F.inline(F.array(F.struct("src", "dst"), back)))
    least = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
    return both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours point to the smallest of them; edges lead from larger to smaller nodes."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    pointing = F.when(F.col("dst") > F.col("least"), F.col("dst")).otherwise(F.col("src"))
    return edges.join(least, "src").select(pointing.alias("src"), F.col("least").alias("dst"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points to one other at most, and none that is pointed to points on."""
    ends = [F.struct(F.col(end).alias("node"), F.lit(out).alias("out")) for end, out in (("src", 1), ("dst", 0))]
    nodes = edges.select(F.inline(F.array(*ends))).groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    with brief_shuffles(edges.sparkSession):
        return nodes.filter("out > 1 or out = 1 and least = 0").isEmpty()


def component_labels(edges: DataFrame, most: int | None = None) -> DataFrame:
    """(src, dst) for every node that has a smaller one in its component, ``dst`` being the component's smallest node.

    ``edges`` has the columns ``src`` and ``dst`` in any direction.  Nodes that are the smallest of their
    component, or have no edge, have no row.  Every round is checkpointed, and rounds go on until all components are stars.
    ``most`` is the largest possible number of edges, if known; few edges are then kept in few files.
    """
    edges = checkpointed(edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), most)
    while not _all_stars(edges):
        edges = checkpointed(_small_star(_large_star(edges)).distinct(), most)
    return edges
