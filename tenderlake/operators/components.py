"""Connected components of a graph held in a DataFrame, in a logarithmic number of rounds.

Every round rewires the edges twice.  First each node links its larger
neighbours to the smallest node it knows; then each node links its smaller
neighbours to the smallest of them.  Both keep the components and shorten
every path, until each component is a star around its smallest node.  A
node's neighbours are never gathered in a list: the smallest one is an
aggregate, and the links are made by a join, so a hub with very many
neighbours is combined map-side and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import WorkTables


def _relink_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("hub"))
    return (both.filter("dst > src").join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("hub").alias("dst")).distinct())


def _relink_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (``dst < src`` holds)."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("hub"))
    moved = (edges.join(smallest, "src").filter("dst > hub")
             .select(F.col("dst").alias("src"), F.col("hub").alias("dst")))
    return smallest.select("src", F.col("hub").alias("dst")).unionByName(moved).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``edges`` has ``src`` and ``dst`` of one orderable type, in any direction;
    self-links, nulls and repeated links don't matter.
    """
    work = WorkTables(edges.sparkSession, "components")
    links = work.save(edges.filter("src <> dst")
                      .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                      .distinct(), "links-0")
    seen, step = None, 0
    while True:
        # Two different sets of links with equal counts and hash sums would need a 64-bit collision.
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
        seen, step = mark, step + 1
        links = work.save(_relink_smaller(_relink_larger(links)), f"links-{step}")
        work.drop(f"links-{step - 1}")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component."""
    stars = component_stars(edges)
    return (nodes.join(stars, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))
