"""Near-duplicate tenders of one buyer, by Jaccard similarity of their product sets.

A set-similarity self-join with prefix filtering: order every product by how
rare it is within the buyer, and index each set only by its first
``|A| - ceil(t * |A|) + 1`` products.  Two sets with Jaccard >= t always share
one of those prefix products, so the candidates are exact for the threshold,
while the most common products (which would pair everything with everything)
sit at the end of the order and are never indexed.  A length filter drops
pairs whose sizes differ too much to reach the threshold.  Candidates are
then verified with the exact Jaccard value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.store import current_tenders


def product_sets(store: DataFrame, min_size: int = 3) -> DataFrame:
    """Per current tender: buyer and the set of its distinct non-empty descriptions."""
    t = current_tenders(store, ["organism", "products"])
    descs = F.array_distinct(F.filter(F.col("products.desc"), lambda d: d.isNotNull() & (d != "")))
    return (t.select("id", "organism", F.array_sort(descs).alias("items"))
            .filter(F.size("items") >= min_size))


def prefix_length(size_col, threshold: float):
    """Products to index for a set of the given size at the given Jaccard threshold."""
    # A product such as 0.55 * 100 may come out just above the whole number that it is.
    return size_col - F.ceil(size_col * F.lit(threshold) - 1e-9).cast("int") + 1


def near_duplicate_tenders(store: DataFrame, threshold: float = 0.8, min_size: int = 3) -> DataFrame:
    """Pairs of same-buyer tenders with Jaccard similarity >= ``threshold``, exact value."""
    if not 0 < threshold <= 1 or math.isnan(threshold):
        raise ValueError("threshold must lie in (0, 1]")
    sets = product_sets(store, min_size)
    tokens = sets.select("id", "organism", F.explode("items").alias("item"))
    freq = tokens.groupBy("organism", "item").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (tokens.join(freq, ["organism", "item"])
              .groupBy("id", "organism")
              .agg(F.array_sort(F.collect_list(F.struct("freq", "item"))).alias("order")))
    size = F.size("order")
    prefixes = ranked.select(
        "id", "organism", size.alias("size"),
        F.explode(F.slice("order", 1, prefix_length(size, threshold))).alias("p")
    ).select("id", "organism", "size", F.col("p.item").alias("item"))
    a = prefixes.alias("a")
    b = prefixes.alias("b")
    # Length filter: Jaccard is at most min(|A|, |B|) / max(|A|, |B|), so the sizes must be within t.
    sizes_close = ((F.col("a.size") >= F.lit(threshold) * F.col("b.size") - 1e-9)
                   & (F.col("b.size") >= F.lit(threshold) * F.col("a.size") - 1e-9))
    candidates = (a.join(b, (F.col("a.organism") == F.col("b.organism")) & (F.col("a.item") == F.col("b.item"))
                         & (F.col("a.id") < F.col("b.id")) & sizes_close)
                  .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
                          F.col("a.organism").alias("organism"))
                  .distinct())
    sa = sets.select(F.col("id").alias("id_a"), F.col("items").alias("items_a"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("items").alias("items_b"))
    scored = (candidates.join(sa, "id_a").join(sb, "id_b")
              .withColumn("inter", F.size(F.array_intersect("items_a", "items_b")))
              .withColumn("union", F.size(F.array_union("items_a", "items_b")))
              .withColumn("jaccard", F.col("inter") / F.col("union")))
    return scored.filter(F.col("jaccard") >= threshold).select("id_a", "id_b", "jaccard")
