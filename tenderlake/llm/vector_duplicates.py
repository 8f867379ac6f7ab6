"""Near-duplicate embeddings by cosine, from products of quantised tiles.

Vectors of one label are dealt into tiles, and every pair of tiles meets in
one task.  There the vectors are rounded to 8-bit integers, whose products
are cheap and exact, and each vector knows how long its rounding error is.
That bounds how far the true cosine can be from the rounded one, so only pairs
that may reach the threshold are computed again in double precision: no pair
is missed and none is linked wrongly.

A task returns counts and just enough links to connect what belongs together,
never all pairs.  Equal vectors are compared once, as one with a weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.vectors import comparable
from tenderlake.operators.components import component_stars
from tenderlake.session import WorkTables

#: Vectors in a tile, about.
TILE = 1_500


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the step each stands for, and the length of each vector's rounding error."""
    steps = np.abs(vectors).max(1) / 127
    rounded = np.rint(vectors / steps[:, None]).astype(np.int8)
    return rounded, steps, np.linalg.norm(vectors - rounded * steps[:, None], axis=1)


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose cosine is at least ``threshold``."""
    (a, a_step, a_error), (b, b_step, b_error) = quantised(left), quantised(right)
    exact = np.float32 if left.shape[1] * 127 ** 2 < 2 ** 24 else np.float64  # holds the integer sums without rounding
    about = (a.astype(exact) @ b.astype(exact).T) * a_step[:, None] * b_step
    # |xy - x'y'| <= |x - x'||y| + |x'||y - y'| with unit x and y, and |x'| <= 1 + |x - x'|.
    slack = a_error[:, None] + (1 + a_error[:, None]) * b_error + 1e-6
    one, two = np.nonzero(about + slack >= threshold)
    keep = [np.zeros(0, bool)]
    for start in range(0, len(one), 100_000):
        part = slice(start, start + 100_000)
        keep.append((left[one[part]] * right[two[part]]).sum(1) >= threshold)
    keep = np.concatenate(keep)
    return one[keep], two[keep]


def _connect(one: np.ndarray, two: np.ndarray, ids: np.ndarray) -> set[tuple[int, int]]:
    """Links (id, smallest id) that connect the same groups as the pairs of positions do."""
    label = ids.copy()
    while True:
        before = label.copy()
        least = np.minimum(label[one], label[two])
        np.minimum.at(label, one, least)
        np.minimum.at(label, two, least)
        if (label == before).all():
            return {(i, r) for i, r in zip(ids.tolist(), label.tolist()) if i != r}


def vector_classes(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """(key, n_links, component_id) for every row of ``vectors``.

    Vectors of one label whose cosine is at least ``threshold`` are linked.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest key
    reachable by links.  A row without a label or a usable vector has none.
    """
    work = WorkTables(vectors.sparkSession, "vector-duplicates")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = comparable(rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull()), "vector")
    distinct = work.save(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct")
    tiles = distinct.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, "label").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    meeting = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .select("label", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                       "tile", "id", "copies", "vector"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(pair["vector"].to_numpy()).astype(float)
        unit /= np.abs(unit).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies = pair["id"].to_numpy(), pair["copies"].to_numpy()
        low = np.flatnonzero(pair["tile"] == pair["low"])
        high = np.flatnonzero(pair["tile"] == pair["high"])
        one, two = linked(unit[low], unit[high], threshold)
        one, two = low[one], high[two]
        one, two = one[one != two], two[one != two]
        counts = np.bincount(one, copies[two], len(ids))
        if pair["low"].iloc[0] != pair["high"].iloc[0]:
            counts += np.bincount(two, copies[one], len(ids))
        found = np.flatnonzero(counts)
        links = _connect(one, two, ids)
        return pd.DataFrame({"id": [*ids[found], *(i for i, _ in links)], "n": [*counts[found].astype(int), *(0 for _ in links)],
                             "linked": [*ids[found], *(r for _, r in links)]})

    found = work.save(meeting.groupBy("label", "low", "high").applyInPandas(compare, "id long, n long, linked long"), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = component_stars(found.select(F.col("id").alias("src"), F.col("linked").alias("dst"))).withColumnRenamed("node", "id")
    of_vector = (distinct.join(counts, "id", "left").join(roots, "id", "left")
                 .select(F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
                         (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(of_vector, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
