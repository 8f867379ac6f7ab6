"""Which embeddings can be compared at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite components, not all zero, and the commonest number of them."""
    infinite = F.lit(float("inf"))
    x = F.col(column)
    sound = vectors.filter(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < infinite)) & F.exists(x, lambda v: v != 0))
    sizes = sound.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.filter(F.size(x) == (sizes["size"] if sizes else 0))
