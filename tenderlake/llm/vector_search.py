"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors lie in lists around centroids.  The centroids come from halving a
bounded sample again and again at the median of its widest direction, so the
lists are about equally long.  A vector near the border of several lists is
put into each of them.  A query walks a graph of the centroids, held in
memory, to the nearest ones, and reads the lists whose centroid is not much
farther away than the nearest.  One more component makes the nearest vector
by distance the one with the largest inner product.

Every vector is indexed.  Equal vectors share a place: only the smallest ids
among them can be an answer, so a frequent vector doesn't fill a list.  Long
lists are read in blocks by different tasks, and so are the queries of a list
that many look into.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.vectors import comparable
from tenderlake.session import WorkTables

#: Vectors that the centroids are learned from, at most about.
SAMPLE = 50_000
#: Vectors of a list, and queries that look into it, that one task compares with each other, about.
BLOCK = 5_000
#: Queries whose scores are held at once.
SLICE = 500


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (a power of two) equally large parts of the sample."""
    parts = [sample]
    while len(parts) < lists and min(map(len, parts)) > 1:
        halves = []
        for part in parts:
            _, _, directions = np.linalg.svd(part[:2000] - part.mean(0), full_matrices=False)
            order = np.argsort(part @ directions[0], kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.stack([part.mean(0) for part in parts])


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and a few far ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, near: int = 24, far: int = 8) -> CentroidGraph:
        squares = (centroids ** 2).sum(1)
        distances = squares[:, None] + squares - 2 * centroids @ centroids.T
        nearest = np.argsort(distances, 1)[:, :near + 1]
        jumps = np.random.default_rng(0).integers(0, len(centroids), (len(centroids), far))
        return cls(centroids, np.concatenate([nearest, jumps], 1))

    def nearest(self, query: np.ndarray, reach: float, least: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """Centroids up to ``1 + reach`` times as far as the nearest, nearest first, and their distances.

        The walk always goes on from the nearest centroid not yet left, past
        the first ``least`` only while it stays within reach.
        """
        def distance(at: np.ndarray) -> np.ndarray:
            return np.sqrt(((self.centroids[at] - query) ** 2).sum(1))

        seen = np.zeros(len(self.centroids), bool)
        seen[0] = True
        ahead, left = [(float(distance(np.array([0]))[0]), 0)], []
        nearest = ahead[0][0]
        while ahead and (len(left) < least or ahead[0][0] <= (1 + reach) * nearest):
            away, at = heapq.heappop(ahead)
            left.append((away, at))
            new = np.unique(self.links[at])
            new = new[~seen[new]]
            seen[new] = True
            for d, n in zip(distance(new).tolist(), new.tolist()):
                heapq.heappush(ahead, (d, n))
                nearest = min(nearest, d)
        left.sort()
        return np.array([at for _, at in left]), np.array([away for away, _ in left])


def assign_lists(vectors: np.ndarray, centroids: np.ndarray, border: float, copies: int) -> Iterator[np.ndarray]:
    """For each vector its nearest list, then others about as near that are not next to one already taken."""
    squares = (vectors ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * vectors @ centroids.T
    distances = np.sqrt(np.maximum(squares, 0))
    order = np.argsort(distances, 1)[:, :4 * copies]
    for row, near in zip(distances, order):
        taken = [near[0]]
        for at in near[1:]:
            if row[at] > (1 + border) * row[near[0]] or len(taken) == copies:
                break
            if (((centroids[taken] - centroids[at]) ** 2).sum(1) > 0.25 * row[at] ** 2).all():
                taken.append(at)
        yield np.array(taken)


def _best_of_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` largest inner products of each query with the block's vectors, ties to smaller ids."""
    if queries.empty or block.empty:
        return
    ids, vectors = block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(float)
    asked = np.stack(queries["vector"].to_numpy()).astype(float)
    products = (row for start in range(0, len(asked), SLICE) for row in asked[start:start + SLICE] @ vectors.T)
    for query, vector, scores in zip(queries["id"], asked, products):
        least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
        near = np.flatnonzero(scores >= least - 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else ids == ids)
        near = near[ids[near] != query]
        exact = (vectors[near] * vector).sum(1)  # summed alike wherever the vector stands
        for at in np.lexsort((ids[near], -exact))[:k]:
            yield query, ids[near[at]], exact[at]


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                             vector: str = "embedding", border: float = 0.15, reach: float = 0.15) -> DataFrame:
    """(query_id, rank, key, score): for each of ``queries`` its ``k`` nearest among the other ``vectors``.

    ``border`` and ``reach`` say how much farther than the nearest centroid
    another may be for a vector to be put there, and for a query to look there.
    Vectors that are null, zero or not finite take no part.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "vector-search")
    rows = comparable(vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    # A query may be one of the equal vectors itself, hence one more than k.
    alike = Window.partitionBy("vector").orderBy("id")
    rows = work.save(rows.withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= k + 1).drop("nth"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, largest = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")

    def lifted(array: np.ndarray) -> np.ndarray:
        return np.column_stack([array, np.sqrt(np.maximum(largest - (array ** 2).sum(1), 0))])

    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / n) * (1 << 30))).select("vector").toPandas()
    lists = 1 << max(0, int(np.log2(max(1.0, min(np.sqrt(n), len(drawn) / 4)))))
    sample = np.stack(drawn["vector"].to_numpy()) if len(drawn) else np.zeros((1, len(rows.first()["vector"])))
    graph = CentroidGraph.of(balanced_centroids(lifted(sample), lists))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                found = list(assign_lists(lifted(np.stack(part["vector"].to_numpy())), graph.centroids, border, 6))
                sizes = [len(f) for f in found]
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), sizes), "list": np.concatenate(found),
                                    "first": np.concatenate([np.arange(s) == 0 for s in sizes]),
                                    "vector": part["vector"].repeat(sizes).to_numpy()})

    postings = work.save(rows.mapInPandas(place, "id long, list int, first boolean, vector array<double>"), "postings")
    sizes, own = np.zeros(len(graph.centroids), int), np.zeros(len(graph.centroids), int)
    for row in postings.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("own")).collect():
        sizes[row["list"]], own[row["list"]] = row["n"], row["own"]
    blocks = -(-sizes // BLOCK)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query, asked in zip(batch["id"], batch["vector"]):
                near, away = graph.nearest(np.append(asked, 0.0), reach)
                enough = int(np.searchsorted(own[near].cumsum(), k + 1)) + 1
                if enough > len(near):
                    near = np.arange(len(own))  # too few vectors nearby: read every list
                else:
                    near = near[:max(enough, int((away <= (1 + reach) * away[0]).sum()))]
                out += [(query, at, block, asked) for at in near.tolist() for block in range(blocks[at])]
            yield pd.DataFrame(out, columns=["id", "list", "block", "vector"])

    asked = comparable(queries.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    wanted = work.save(asked.mapInPandas(look, "id long, list int, block int, vector array<double>"), "wanted")
    shares = np.zeros(len(graph.centroids), int)
    for row in wanted.filter("block = 0").groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect():
        shares[row["list"]] = -(-row["n"] // BLOCK)

    def dealt(numbers: np.ndarray) -> Column:
        return F.pmod(F.xxhash64("id"), F.element_at(F.lit(numbers.tolist()), F.col("list") + 1)).cast("int")

    wanted = wanted.withColumn("share", dealt(shares))
    of_list = F.element_at(F.lit(shares.tolist()), F.col("list") + 1).cast("int")
    held = (postings.withColumn("block", dealt(blocks)).filter(of_list > 0)
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.greatest(of_list, F.lit(1)) - 1))))

    def compare(questions: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_best_of_block(questions, block, k), columns=["query_id", "id", "score"])

    found = (wanted.groupBy("list", "block", "share").cogroup(held.groupBy("list", "block", "share"))
             .applyInPandas(compare, "query_id long, id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
