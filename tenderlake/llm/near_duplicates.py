"""Near-duplicate documents by weighted minwise hashing of word shingles with thrown darts.

A document is the multiset of its runs of five words; a run weighs as often
as it occurs.  Two documents are near-duplicates if the weighted Jaccard
similarity of these multisets reaches the threshold.

*Signatures.*  Every shingle owns a region as high as its weight on an axis
of ranks.  Hashing throws the same darts into the same region in every
document, each at a rank and for one coordinate of the signature; the
earliest dart of each coordinate is kept.  Two documents agree on a
coordinate with a chance equal to their similarity.  Ranks are opened up slab
by slab until every coordinate has a dart, so a signature costs time in
proportion to the document plus the signature, not to their product.

*Candidates.*  Coordinates are grouped into bands; documents that agree on a
whole band meet.  Documents with equal multisets count as one from the start.
In each band, everybody is compared with one document only, a different one
in every band.  Those that remain apart from it after all links are followed
are then compared with everyone they met, so no candidate is skipped, yet a
large group of near copies never emits all its pairs.

*Check.*  Candidates are compared exactly, and a class is a connected group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.components import component_stars
from tenderlake.session import WorkTables

BANDS, ROWS = 32, 8
#: Documents on each side of a tile, about.
TILE = 400
#: Ranks below this are searched first; each further slab doubles the ranks searched.
FIRST_SLAB = 0.5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.arange(1, 65).astype(np.uint64) * _ODD


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


@cache
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x100000001B3, np.uint64))


def shingle_units(text: str, words: int = 5) -> np.ndarray:
    """A 64-bit number for every run of ``words`` words, different for each repetition of a run.

    Words are runs of characters other than white space, in lower case.  A
    shorter text is one run; a text without words has none.
    """
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = sizes.cumsum() - sizes
    longest = int(sizes.max())
    powers = _powers(1 << max(6, longest.bit_length()))
    place = np.arange(len(points)) - np.repeat(starts, sizes)
    hashes = _mix(np.add.reduceat((points + np.uint64(1)) * powers[place], starts))
    n = min(words, len(parts))
    runs = np.zeros(len(parts) - n + 1, np.uint64)
    for k in range(n):
        runs = runs * _ODD + hashes[k:k + len(runs)]
    runs = np.sort(_mix(runs))
    new = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    again = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    return _mix(runs + again.astype(np.uint64) * _ODD)


@cache
def _dart_chances(length: float) -> np.ndarray:
    """Running chances of 0, 1, 2, ... darts in a slab of a unit region (a Poisson count)."""
    n = int(length + 12 * length ** 0.5 + 12)
    terms = np.cumsum(np.concatenate([[-length], np.log(length) - np.log(np.arange(1, n))]))
    return np.cumsum(np.exp(terms))


def _throw(units: np.ndarray, slabs: range) -> tuple[np.ndarray, np.ndarray]:
    """All darts of the units in these slabs of ranks, and their ranks."""
    seeds, counts, lows, lengths = [], [], [], []
    for slab in slabs:
        low = 0.0 if slab == 0 else FIRST_SLAB * 2.0 ** (slab - 1)
        length = low or FIRST_SLAB
        scrambled = _mix(units + _SEEDS[slab])
        number = np.searchsorted(_dart_chances(length), _uniform(scrambled), "right")
        hit = np.flatnonzero(number)
        seeds.append(scrambled[hit])
        counts.append(number[hit])
        lows.append(np.full(len(hit), low))
        lengths.append(np.full(len(hit), length))
    count = np.concatenate(counts)
    nth = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count) + 1
    darts = _mix(np.repeat(np.concatenate(seeds), count) + nth.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return darts, (np.repeat(np.concatenate(lows), count)
                   + np.repeat(np.concatenate(lengths), count) * _uniform(_mix(darts + np.uint64(1))))


def dart_signature(units: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate; ``units`` are distinct regions of height one, at least one."""
    signature, empty = np.zeros(size, np.uint64), np.ones(size, bool)
    enough = size * (np.log(size) + 1) / len(units)  # ranks below this most likely hold a dart for every coordinate
    slabs = range(max(1, int(np.ceil(np.log2(enough / FIRST_SLAB))) + 1))
    while empty.any():
        darts, ranks = _throw(units, slabs)
        darts = darts[np.argsort(-ranks)]
        at = (darts % np.uint64(size)).astype(np.int64)
        earliest, found = np.zeros(size, np.uint64), np.zeros(size, bool)
        earliest[at] = darts  # of several, the last one stays, which is the earliest
        found[at] = True
        found &= empty
        signature[found] = earliest[found]
        empty &= ~found
        slabs = range(slabs.stop, slabs.stop + 1)
    return signature


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One number per band; equal for documents that agree on all its coordinates."""
    rows = signature.reshape(bands, -1)
    return _mix((rows * _powers(rows.shape[1])).sum(1) + _SEEDS[:bands]).view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """(key, size, print, bands) of each of ``docs`` (key, text); a text without words has size 0 and no bands."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                units = shingle_units(text, words)
                prints = np.array([units.sum(), _mix(units + _ODD).sum()], np.uint64).tobytes()
                rows.append((key, len(units), prints, band_keys(dart_signature(units)) if len(units) else []))
            yield pd.DataFrame(rows, columns=["key", "size", "print", "bands"])

    return docs.mapInPandas(measure, f"key {docs.dtypes[0][1]}, size long, print binary, bands array<long>")


def _with_units(docs: DataFrame, words: int) -> DataFrame:
    """(key, units) of ``docs``: the shingles as short hashes, distinct for repetitions."""

    def units_of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique((shingle_units(t, words) >> np.uint64(32)).astype(np.uint32).view(np.int32))
                          for t in texts])

    return docs.select("key", F.pandas_udf(units_of, "array<int>")("text").alias("units"))


def _similar(pairs: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) whose multisets are as similar as ``threshold``."""
    left = units.select(F.col("key").alias("src"), F.col("units").alias("src_units"))
    right = units.select(F.col("key").alias("dst"), F.col("units").alias("dst_units"))
    common = F.size(F.array_intersect("src_units", "dst_units"))
    return (pairs.join(right, "dst").join(left, "src")
            .filter(common >= threshold * (F.size("src_units") + F.size("dst_units") - common))
            .select("src", "dst"))


def similar_in_tile(units: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, column) of documents, by position, that are as similar as ``threshold``.

    Common shingles are counted for all pairs at once, by products of
    matrices that say which document has which shingle.
    """
    sizes = np.array([len(u) for u in units])
    owner = np.repeat(np.arange(len(units)), sizes)
    _, shingle, counts = np.unique(np.concatenate(units), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    owner, shingle = owner[shared[shingle]], place[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common, width = np.zeros((len(rows), len(columns)), np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(shingle, (start, start + width)))
        has = np.zeros((len(units), width), np.float32)
        has[owner[part], shingle[part] - start] = 1
        common += has[rows] @ has[columns].T
    one, two = np.nonzero(common >= threshold * (sizes[rows][:, None] + sizes[columns] - common))
    return rows[one], columns[two]


def _links_of_strays(placed: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """Links (src, dst) between each stray and the other components that it met in a band.

    ``placed`` has a row for each document of a band.  The strays and the
    members of a band meet tile by tile, within tasks, so their pairs are
    compared but never become rows.
    """
    sizes = placed.groupBy("band").agg(F.count_if("stray").alias("strays"), F.count(F.lit(1)).alias("members")).filter("strays > 0")
    tiles = sizes.select(
        "band", F.ceil(F.col("strays") / TILE).cast("int").alias("high"), F.ceil(F.col("members") / TILE).cast("int").alias("wide"))
    entries = placed.join(tiles, "band")
    number = F.xxhash64("key")
    as_member = entries.select("band", "key", "component", F.lit(False).alias("asks"),
                               F.explode(F.sequence(F.lit(0), F.col("high") - 1)).alias("down"),
                               F.pmod(number, "wide").cast("int").alias("across"))
    as_stray = entries.filter("stray").select("band", "key", "component", F.lit(True).alias("asks"),
                                              F.pmod(number, "high").cast("int").alias("down"),
                                              F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("across"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, band in tile.groupby("band"):
            keys, components = band["key"].to_numpy(), band["component"].to_numpy()
            asks = band["asks"].to_numpy()
            if asks.any() and not asks.all():
                for a, b in zip(*similar_in_tile(list(band["units"]), np.flatnonzero(asks), np.flatnonzero(~asks), threshold)):
                    if components[a] != components[b]:
                        found.add((keys[a], components[b]))
        return pd.DataFrame(list(found), columns=["src", "dst"])

    key_type = dict(placed.dtypes)["key"]
    # Small bands share a task; a large band's tiles go to tasks of their own.
    return (as_member.unionByName(as_stray).join(units, "key")
            .withColumn("share", F.pmod("band", F.lit(4096)))
            .groupBy("share", "down", "across").applyInPandas(compare, f"src {key_type}, dst {key_type}"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """(key, class_id) for every row of ``docs``: the smallest key among its near-duplicates, itself included.

    Null texts and texts without words are alike to nothing.  The chance that
    two documents of similarity 0.8 never meet in a band is 0.3 percent, and
    falls quickly above that.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    sketches = work.save(sketch(texts, words), "sketches")
    same = (sketches.filter("size > 0").groupBy("print")
            .agg(F.min(F.struct("key", "size", "bands")).alias("first")))
    distinct = work.save(same.select("print", "first.*"), "distinct")

    entries = distinct.select("key", "size", F.explode("bands").alias("band"))
    # Written apart, so that the join below deals both sides anew and can split a band that very many share.
    shared = work.save(entries.groupBy("band").agg(F.min_by("key", F.xxhash64("key", "band")).alias("hub"), F.count(F.lit(1)).alias("n"))
                       .filter("n > 1").drop("n"), "shared")
    met = work.save(entries.join(shared, "band"), "met")
    # Candidates grow with the corpus, so they are never sent to every task, however few they are.
    candidates = met.select("key").distinct().hint("merge")
    units = work.save(_with_units(texts.join(candidates, "key", "left_semi"), words), "units")

    sizes = distinct.select(F.col("key").alias("hub"), F.col("size").alias("hub_size"))
    to_hub = (met.filter("key <> hub").groupBy("hub", "key").agg(F.first("size").alias("size")).join(sizes, "hub")
              .filter(F.least("size", "hub_size") >= threshold * F.greatest("size", "hub_size"))
              .select(F.col("key").alias("src"), F.col("hub").alias("dst")))
    links = work.save(_similar(to_hub, units, threshold), "links")

    joined = component_stars(links)
    placed = (met.join(joined.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    hubs = placed.filter("key = hub").select("band", F.col("component").alias("hub_component"))
    placed = work.save(placed.join(hubs, "band").select(
        "band", "key", "component", (F.col("component") != F.col("hub_component")).alias("stray")), "placed")
    more = work.save(_links_of_strays(placed, units, threshold), "more-links")

    classes = component_stars(links.unionByName(more)).withColumnRenamed("node", "key")
    work.drop("shared", "met", "units", "links", "placed", "more-links")
    of_print = distinct.select("print", "key").join(classes, "key", "left").select(
        "print", F.coalesce("component", "key").alias("class_id"))
    found = work.save(sketches.select("key", "size", "print").join(of_print, "print", "left").select(
        F.col("key").alias(key), F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("key")).alias("class_id")), "classes")
    work.drop("sketches", "distinct")
    return found
