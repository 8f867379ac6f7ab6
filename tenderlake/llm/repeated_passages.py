"""Removal of passages that repeat anywhere in a corpus, by merging sorted suffix runs.

Texts are bytes.  Every byte covered by a string of ``length`` bytes that also
starts somewhere else is removed, in all places.  Matches never cross texts.

Sorting the suffixes at every byte would exchange hundreds of times the
corpus, so suffixes start at anchors only.  The anchor of a window of
``length`` bytes is where the smallest hash of ``GRAM`` bytes inside it
starts; equal windows have their anchors at the same place, and neighbouring
windows with one anchor form a tile.  Most tiles are settled by counts alone:
an anchor seen once repeats nothing, and a tile that equals another repeats
as a whole.  One tile of each other kind, where copies start to differ, goes
through a distributed merge sort: tasks sort the suffixes at its anchors and
exchange them as front-coded runs (each suffix without the bytes it shares
with the one before); a loser tree merges the runs and carries along how much
each suffix shares with the last one taken, so known common prefixes are never
compared again.  Suffixes with a common beginning come out side by side, with
the length of their common prefix, and only windows within that length are
compared with each other.

A tile enters the sort as two suffixes, one from its anchor and one from
further left, each with the windows that mostly lie behind its start.  Equal
windows then have more than half their bytes in common from there on, so a
short string that very many texts share, each in other surroundings, is spread
over all tasks.  Where even those bytes are shared by more suffixes than one
task merges, their windows are counted by hash instead, so no task has to hold
all places of a frequent passage.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import WorkTables

GRAM = 64
#: Tiles merged by one task, about; suffixes that begin alike are merged up to this number.
TILES_A_TASK = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257).astype(np.uint64) * _BASE)


def tiles_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, anchor, first, last) of the tiles of a text; windows ``first`` to ``last`` share the anchor.

    The key is a hash of the ``GRAM`` bytes at the anchor.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    grams, base, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), _BASE, 1
    while size < GRAM:
        grams, size = grams[:-size] * base + grams[size:], size * 2
        base = np.uint64(int(base) ** 2 % 2 ** 64)
    grams = _mix(grams)
    # The position in the lower half makes the leftmost of equal hashes the smallest.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, wide = 1, length - GRAM + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], len(anchors)) - 1
    return grams[anchors[first]], anchors[first], first, last


def suffixes_of_tile(anchor: int, first: int, last: int, length: int) -> Iterator[tuple[int, int, int]]:
    """(start, first, last): where a tile's suffixes start, and the windows that each stands for."""
    back = (length - GRAM) // 2 + 1
    if first <= anchor - back:
        yield anchor - back, first, min(last, anchor - back)
    if last > anchor - back:
        yield anchor, max(first, anchor - back + 1), last


def _common(length: int) -> int:
    """Bytes that equal windows share from their suffixes' start on, at least."""
    return GRAM + (length - GRAM) // 2


def _beginning(data: bytes, start: int, length: int) -> int:
    """A number for the bytes that a suffix has in common with those of equal windows."""
    return zlib.crc32(data[start:start + _common(length)]) >> 1


def _tiles(docs: DataFrame, length: int) -> DataFrame:
    """One row per different tile of each of ``docs`` (key, data), with a hash of all the bytes its windows cover.

    ``begins`` has the number of each of its suffixes' beginnings.

    ``again`` lists where a tile starts again in the same text, so a line that
    fills a text moves as one row.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), max(1, len(batch) // 500)):
                found = [tiles_of(data, length) for data in batch["data"].iloc[part]]
                contents = [int.from_bytes(hashlib.blake2b(data[a:b + length], digest_size=8).digest(), "little", signed=True)
                            for data, (_, _, first, last) in zip(batch["data"].iloc[part], found)
                            for a, b in zip(first.tolist(), last.tolist())]
                begins = [[_beginning(data, start, length) for start, _, _ in suffixes_of_tile(*tile, length)]
                          for data, (_, *places) in zip(batch["data"].iloc[part], found)
                          for tile in zip(*(p.tolist() for p in places))]
                columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
                tiles = pd.DataFrame({"text": np.repeat(part, [len(f[0]) for f in found]),
                                      "gram": columns[0].view(np.int64), "content": np.array(contents, np.int64),
                                      "anchor": columns[1], "first": columns[2], "last": columns[3], "begins": pd.Series(begins, dtype=object)})
                seen = tiles.duplicated(["text", "content"])
                starts = tiles[seen].groupby(["text", "content"])["first"].agg(list).astype(object).rename("again")
                tiles = tiles[~seen].join(starts, on=["text", "content"])
                tiles["key"] = batch["key"].to_numpy()[tiles["text"]]
                tiles["again"] = tiles["again"].astype(object).where(tiles["again"].notna(), None)
                yield tiles.drop(columns="text")

    return docs.mapInPandas(cut, f"key {docs.dtypes[0][1]}, gram long, content long, anchor int, first int, last int, "
                                 "begins array<int>, again array<int>")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: what each shares with the one before, and the rest of it."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))][:len(suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded sorted runs of (shared, rest, payload) into (shared, whole string, payload).

    ``heads`` holds each run's next string and what it shares with the string
    it was last beaten by, or taken after.  Of two that were beaten by the
    same string, the one that shares more with it is smaller; only equally
    long shares are compared, from there on.
    """
    heads: list[tuple[int, bytes, object] | None] = [None] * len(runs)

    def advance(run: int, before: bytes) -> None:
        found = next(runs[run], None)
        heads[run] = found and (found[0], before[:found[0]] + found[1], found[2])

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers what it shares with the winner."""
        one, two = heads[a], heads[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if one[0] != two[0]:
            return (a, b) if one[0] > two[0] else (b, a)
        shared = common_prefix(one[1], two[1], one[0])
        if one[1][shared:shared + 1] <= two[1][shared:shared + 1]:
            heads[b] = (shared, *two[1:])
            return a, b
        heads[a] = (shared, *one[1:])
        return b, a

    n = len(runs)
    for run in range(n):
        advance(run, b"")
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        taken = heads[best]
        yield taken
        advance(best, taken[1])
        node = (best + n) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _window_hashes(data: bytes, left: int, length: int) -> np.ndarray:
    """A hash of each window of ``data``, the same for equal windows equally far from the byte at ``left``."""
    powers = np.cumprod(np.full(length + len(data), _BASE | np.uint64(1)))[length - left:][:len(data)]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * powers)])
    return sums[length:] - sums[:-length]


def _repeated_windows(group: list[tuple[int, bytes, tuple]], length: int) -> Iterator[tuple[object, int, int]]:
    """(key, first, last): runs of windows that occur in more than one tile of the group.

    The group's suffixes begin alike; each comes with what it shares with the
    suffix before it.
    """
    members, places, hashes = [], [], []
    for n, (shared, suffix, (key, first, left)) in enumerate(group):
        reach = max(shared if n else 0, group[n + 1][0] if n + 1 < len(group) else 0)
        windows = len(left) + min(reach, len(suffix)) - length + 1
        if windows > 0:
            members.append(np.full(windows, n))
            places.append(np.arange(windows) - len(left))
            hashes.append(_window_hashes(left + suffix, len(left), length)[:windows])
    if len(members) < 2:
        return
    member, place = np.concatenate(members), np.concatenate(places)
    both = _mix(np.concatenate(hashes) + place.astype(np.uint64) * _BASE)
    _, at, counts = np.unique(both, return_inverse=True, return_counts=True)
    member, place = member[counts[at] > 1], place[counts[at] > 1]
    if len(member):
        cuts = np.flatnonzero((np.diff(member) != 0) | (np.diff(place) != 1)) + 1
        for run in np.split(np.arange(len(member)), cuts):
            key, first, left = group[member[run[0]]][2]
            start = first + len(left)
            yield key, start + int(place[run[0]]), start + int(place[run[-1]])


def _with_tiles(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """(key, data, tiles) of the texts that have chosen tiles."""
    return texts.join(chosen.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("tiles")), "key")


def _merge_tiles(texts: DataFrame, chosen: DataFrame, length: int, tasks: int, frequent: frozenset[int]) -> DataFrame:
    """Spans (key, start, end) of the chosen tiles' windows that repeat, by the merge sort described above.

    Suffixes with one of the ``frequent`` beginnings are left to ``_count_windows``.
    """
    key_type, common = dict(texts.dtypes)["key"], _common(length)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts: dict[int, list] = {}
            for key, data, tiles in zip(batch["key"], batch["data"], batch["tiles"]):
                for tile in tiles:
                    for start, first, last in suffixes_of_tile(tile["anchor"], tile["first"], tile["last"], length):
                        begin = _beginning(data, start, length)
                        if begin not in frequent:
                            parts.setdefault(begin % tasks, []).append(
                                (data[start:last + length], key, first, data[first:start]))
            out = []
            for part, found in parts.items():
                found.sort(key=lambda row: row[0])
                shared, rests = front_code([row[0] for row in found])
                out.append((part, shared, rests, *([row[n] for row in found] for n in (1, 2, 3))))
            yield pd.DataFrame(out, columns=["part", "shared", "rests", "keys", "firsts", "lefts"])

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        ordered = merge_runs([zip(r.shared, r.rests, zip(r.keys, r.firsts, r.lefts)) for r in runs.itertuples()])
        spans, group = [], []
        for found in ordered:
            if group and found[0] < common:
                spans.extend(_repeated_windows(group, length))
                group = []
            group.append(found)
        spans.extend(_repeated_windows(group, length))
        return pd.DataFrame([(k, a, b + length) for k, a, b in spans], columns=["key", "start", "end"])

    return (_with_tiles(texts, chosen)
            .mapInPandas(sort, f"part int, shared array<int>, rests array<binary>, keys array<{key_type}>, "
                               "firsts array<int>, lefts array<binary>")
            .groupBy("part").applyInPandas(merge, f"key {key_type}, start int, end int"))


def _count_windows(texts: DataFrame, chosen: DataFrame, length: int, frequent: frozenset[int], work: WorkTables) -> DataFrame:
    """Spans (key, start, end) of the repeated windows of suffixes with one of the ``frequent`` beginnings.

    Windows are equal if their hashes and their places relative to the
    suffix's start are.
    """
    key_type = dict(texts.dtypes)["key"]

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((key, first, first - start,
                      _window_hashes(data[first:last + length], start - first, length).view(np.int64))
                     for key, data, tiles in zip(batch["key"], batch["data"], batch["tiles"]) for tile in tiles
                     for start, first, last in suffixes_of_tile(tile["anchor"], tile["first"], tile["last"], length)
                     if _beginning(data, start, length) in frequent)
            for rows in batched(found, 1000):
                yield pd.DataFrame(rows, columns=["key", "first", "place", "hashes"])

    having = chosen.filter(F.exists("begins", lambda begin: begin.isin(*frequent)))
    windows = work.save(_with_tiles(texts, having).mapInPandas(
        hash_windows, f"key {key_type}, first int, place int, hashes array<long>"), "windows")
    each = (windows.select("key", "first", "place", F.posexplode("hashes").alias("at", "hash"))
            .withColumn("place", F.col("place") + F.col("at")))
    # Written apart, so that the join below can split a window that very many texts share.
    repeated = work.save(each.groupBy("place", "hash").count().filter("count > 1").drop("count"), "repeated-windows")
    ats = each.join(repeated, ["place", "hash"]).groupBy("key", "first").agg(F.array_sort(F.collect_list("at")).alias("ats"))
    low = F.array_except("ats", F.transform("ats", lambda at: at + 1))
    high = F.array_except("ats", F.transform("ats", lambda at: at - 1))
    return (ats.select("key", "first", F.explode(F.arrays_zip(low.alias("low"), high.alias("high"))).alias("run"))
            .select("key", (F.col("first") + F.col("run.low")).alias("start"),
                    (F.col("first") + F.col("run.high") + length).alias("end")))


def repeated_spans(docs: DataFrame, length: int, work: WorkTables) -> DataFrame:
    """(key, start, end), possibly overlapping: the bytes of ``docs`` (key, data) to remove."""
    tiles = work.save(_tiles(docs, length), "tiles")
    starts = F.concat(F.array("first"), F.coalesce("again", F.array().cast("array<int>")))
    number = F.sum(F.size(starts))
    # Written apart, so that the join below deals both sides anew and can split a very frequent anchor.
    anchors = work.save(tiles.groupBy("gram").agg(
        number.alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .filter("n > 1").select("gram", (F.col("low") != F.col("high")).alias("differ")), "anchors")
    repeated = work.save(tiles.join(anchors, "gram"), "repeated")
    work.drop("tiles")
    kinds = work.save(repeated.groupBy("gram", "content").agg(
        number.alias("n"), F.first("differ").alias("differ"),
        F.min(F.struct("key", "anchor", "first", "last", "begins")).alias("tile")), "kinds")
    whole = (repeated.join(kinds.filter("n > 1").select("gram", "content"), ["gram", "content"])
             .select("key", F.explode(starts).alias("start"), (F.col("last") - F.col("first") + length).alias("size"))
             .select("key", "start", (F.col("start") + F.col("size")).alias("end")))
    chosen = kinds.filter("differ").select("tile.*")
    tasks = max(1, -(-chosen.count() // TILES_A_TASK))
    begins = chosen.select(F.explode("begins").alias("begin")).groupBy("begin").count()
    frequent = frozenset(row["begin"] for row in begins.filter(F.col("count") > TILES_A_TASK).collect())
    found = whole.unionByName(_merge_tiles(docs, chosen, length, tasks, frequent))
    return found.unionByName(_count_windows(docs, chosen, length, frequent, work)) if frequent else found


def remove_repeated_passages(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, kept, removed, kept_text) for each row of ``docs``.

    ``kept`` are the remaining bytes, joined, and ``kept_text`` is their text,
    without characters that a cut has split; ``removed`` lists the maximal
    removed runs as (start, end).  ``key`` identifies a row; a null text is
    empty, and from a row with a null key nothing is removed.
    """
    work = WorkTables(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))
    spans = work.save(repeated_spans(texts, length, work).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")
    work.drop("anchors", "repeated", "kinds", "windows", "repeated-windows")

    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        # Few texts at a time: each is held as bytes, as what is kept of them and as text.
        for batch in batches:
            for part in batched(zip(*batch), 500):
                out = []
                for data, found in part:
                    runs: list[list[int]] = []
                    for span in found if found is not None else ():
                        if runs and span["start"] <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], span["end"])
                        else:
                            runs.append([span["start"], span["end"]])
                    edges = [0, *(edge for run in runs for edge in run), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((len(data), kept, [{"start": a, "end": b} for a, b in runs], kept.decode("utf-8", "ignore")))
                yield pd.DataFrame(out, columns=["n_bytes", "kept", "removed", "kept_text"])

    # A function of columns, so that texts stay where the join has put them.
    cut = F.pandas_udf(remove, "n_bytes long, kept binary, removed array<struct<start:int,end:int>>, kept_text string")
    return texts.join(spans, "key", "left").select(F.col("key").alias(key), cut("data", "spans").alias("cut")).select(key, "cut.*")
