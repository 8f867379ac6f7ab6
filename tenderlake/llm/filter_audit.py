"""What each document filter removes in every order of the filters.

A filter's failing documents are kept as sorted lists of row numbers, one
list for each part of the corpus and range of rows.  From these lists a task
works out how many documents fail a filter and none of some others, for every
set of others.  Such a difference is found by galloping: the members of the
shorter list are looked up in the longer one by binary search.  Ranges don't
overlap, so their sizes add up, and every order of the filters follows from
the sums alone; no document is looked at once per order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import WorkTables

#: Rows of a range: so many bits of their number.
RANGE_BITS = 16
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"


def text_failures(texts: pd.Series) -> pd.DataFrame:
    """A: under 200 words; B: under half of them distinct; C: over 3 % capitals; D: a character of markup or tables.

    Words are separated by ASCII white space.
    """
    found = []
    for text in texts:
        data = text.encode()
        words = data.split()
        capitals = len(data) - len(data.translate(None, UPPER_CASE))
        found.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
                      len(data.translate(None, MARKUP)) < len(data)))
    return pd.DataFrame(found, columns=["A", "B", "C", "D"])


def document_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, A, B, C, D, E) for each row of ``docs``; E: a document with a smaller id has the same text.

    A null text is empty and a null part the empty string.  A row without an
    id is never a repeat, and rows with one id don't repeat each other.
    """
    work = WorkTables(docs.sparkSession, "document-failures")
    text = F.coalesce("text", F.lit(""))
    seen = work.save(docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"),
                                 F.pandas_udf(text_failures, "A boolean, B boolean, C boolean, D boolean")(text).alias("fails"),
                                 F.unhex(F.sha2(text, 256)).alias("digest")), "documents")
    # Written apart, so that the join below can split a text that very many documents share.
    copied = work.save(seen.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
                       .filter("n > 1").drop("n"), "copied")
    return seen.join(copied, "digest", "left").select(
        "doc_id", "part", "fails.*", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The members of a sorted list that another sorted list lacks."""
    if len(ids) <= len(others):
        return ids[others.take(np.searchsorted(others, ids), mode="clip") != ids] if len(ids) else ids
    at = np.searchsorted(ids, others)
    return np.delete(ids, at[ids.take(at, mode="clip") == others])


def surviving(lists: list[np.ndarray], n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every set of the other lists, as a bit mask: the members of list ``n`` that are in none of them."""
    found = [(0, lists[n])]
    for other in range(len(lists)):
        if other != n:
            found += [(mask | 1 << other, without(ids, lists[other])) for mask, ids in found]
    return iter(found)


def failure_counts(failures: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """(part, filter, earlier, documents, *marks): documents that fail a filter but none of those in ``earlier``.

    ``failures`` has ``part`` and a boolean column for each filter and mark;
    null counts as false.  ``earlier`` is a bit mask over ``filters``, and each
    mark's column counts the marked documents among them.
    """
    work = WorkTables(failures.sparkSession, "failure-lists")
    numbered = work.save(failures.select("part", *filters, *marks, F.monotonically_increasing_id().alias("row")), "rows")
    lists = numbered.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(
        *[F.array_sort(F.collect_list(F.when(F.col(name), F.col("row")))).alias(name) for name in [*filters, *marks]])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, *found in batch[["part", *filters, *marks]].itertuples(index=False):
                failing, marked = found[:len(filters)], found[len(filters):]
                for n in range(len(filters)):
                    rows += [(part, n, mask, len(ids), *(len(ids) - len(without(ids, ones)) for ones in marked))
                             for mask, ids in surviving(failing, n)]
            yield pd.DataFrame(rows, columns=["part", "filter", "earlier", "documents", *marks])

    sizes = lists.drop("range").mapInPandas(
        count, "part string, filter int, earlier int, documents long" + "".join(f", {mark} long" for mark in marks))
    return sizes.groupBy("part", "filter", "earlier").agg(*[F.sum(name).alias(name) for name in ["documents", *marks]])


def audit_filters(failures: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step in it, saying what that step's filter does there.

    ``kept``: documents left after the step; ``removed``: removed by it;
    ``redundant``: fail its filter but had gone before; ``unique_fails``: fail
    no other filter; ``<mark>_lost``: removed and marked; ``shapley``: removed
    by the filter in all orders together.  ``failures`` is read as in
    ``failure_counts``.  The result has ``n * n!`` rows a part for ``n``
    filters, so keep them few; a part without documents has no rows.
    """
    work, spark = WorkTables(failures.sparkSession, "filter-audit"), failures.sparkSession
    failures = work.save(failures.select("part", *filters, *marks), "failures")
    counts = work.save(failure_counts(failures, filters, marks), "counts")
    sizes = failures.groupBy("part").agg(F.count(F.lit(1)).alias("all"))
    steps = [("".join(filters[n] for n in order), step + 1, n, sum(1 << m for m in order[:step]))
             for order in permutations(range(len(filters))) for step, n in enumerate(order)]
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter int, earlier int")

    def failing(others: Column, name: str) -> DataFrame:
        return counts.filter(F.col("earlier") == others).select("part", "filter", F.col("documents").alias(name))

    every = F.lit((1 << len(filters)) - 1) - F.pow(F.lit(2), F.col("filter")).cast("int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (orders.join(counts.withColumnRenamed("documents", "removed"), ["filter", "earlier"]).join(sizes, "part")
            .join(failing(F.lit(0), "failing"), ["part", "filter"]).join(failing(every, "unique_fails"), ["part", "filter"])
            .select("part", "filter_order", "step", (F.col("all") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                    (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
                    *[F.col(mark).alias(f"{mark}_lost") for mark in marks],
                    F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")))
