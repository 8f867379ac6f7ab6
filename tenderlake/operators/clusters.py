"""Clusters of raw buyer spellings that name the same buyer, transitively.

Raw spellings with equal normalized forms are one node from the start.  Two
forms are linked when they appear on lines of the same tender id; each id
links its forms as a star around its smallest form, so an id with many
spellings adds one edge per spelling, never all pairs.  The clusters are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import normalize_text
from tenderlake.operators.components import connected_components
from tenderlake.operators.store import current_tenders


def alias_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raw spelling -> form, edges between forms) from the export lines."""
    raw = (lines.filter(F.col("organism").isNotNull())
           .select(F.col("organism").alias("organism_raw"), "id"))
    forms = raw.select("organism_raw").distinct().withColumn("form", normalize_text("organism_raw"))
    per_id = (raw.filter(F.col("id").isNotNull()).select("id", "organism_raw").distinct()
              .join(forms, "organism_raw").select("id", "form").distinct())
    hub = per_id.groupBy("id").agg(F.min("form").alias("hub"))
    star = (per_id.join(hub, "id").filter(F.col("form") != F.col("hub"))
            .select(F.col("form").alias("src"), F.col("hub").alias("dst")).distinct())
    both_ways = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return forms, both_ways


def organism_alias_clusters(lines: DataFrame) -> DataFrame:
    """Per raw buyer spelling: its cluster (smallest normalized form) and the cluster's size."""
    forms, edges = alias_edges(lines)
    nodes = forms.select(F.col("form").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    clustered = forms.join(labels.withColumnRenamed("node", "form"), "form")
    sizes = clustered.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (clustered.join(sizes, "label")
            .select("organism_raw", F.col("label").alias("cluster"), F.col("size").cast("bigint").alias("size")))


def buyer_cluster_spend(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Current tenders and budgets per buyer cluster and currency.

    Stored buyer names are normalized forms, and every form is one node of
    the alias graph, so a form maps to exactly one cluster; a stored form that
    no export line spells keeps itself as its cluster.
    """

    forms, edges = alias_edges(lines)
    nodes = forms.select(F.col("form").alias("node")).distinct()
    labels = connected_components(nodes, edges).withColumnRenamed("node", "organism")
    tenders = current_tenders(store, ["organism", "currency", "budget"])
    keyed = (tenders.join(labels, "organism", "left")
             .withColumn("cluster", F.coalesce("label", "organism")))
    return keyed.groupBy("cluster", "currency").agg(
        F.count_distinct("organism").alias("buyer_names"),
        F.count(F.lit(1)).alias("tenders"),
        F.sum(F.col("budget").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_budget"))
