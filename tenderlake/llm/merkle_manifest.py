"""A manifest of a data set as a tree of digests, with which any document can be proved to belong to it.

The documents of a part are the leaves of a tree: every eight consecutive
nodes become one, the digest of theirs, until one is left.  The parts' last
nodes are the leaves of one more tree, whose last node stands for the whole
data set.  A document's proof are the siblings it meets on its way up.

A tree is cut into blocks of 8^4 leaves.  A first pass reduces each block to
its top node; the tops are the leaves of a next, much smaller layer, and so on
until a tree has one node.  On the way back every block is cogrouped with the
nodes outside it that its proofs need, and finishes its own levels: it joins
the siblings inside to those outside, and folds every document's claimed
digest up to the root.  No task holds more than a block, however large a part is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import WorkTables

#: Nodes that become one.
FANOUT = 8
HEX = 64
PATH = "array<struct<before:string,after:string>>"
Path = list[tuple[str, str]]


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values as text, each after its length in bytes; a null is a dash."""
    fields = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(block: pd.DataFrame, height: int) -> list[str]:
    """The joined nodes of every level of a block, from its leaves to its top.

    The only block of a tree ends at the tree's last node; others have all
    ``height`` levels above the leaves, even if one node is left earlier.
    """
    levels, row = ["".join(block["digest"])], FANOUT * HEX
    alone = block["size"].iloc[0] <= FANOUT ** height
    while len(levels[-1]) > HEX if alone else len(levels) <= height:
        last = levels[-1]
        levels.append("".join([_digest(last[at:at + row]) for at in range(0, len(last), row)]))
    return levels


def path_within(levels: list[str], n: int) -> Path:
    """What stands before and after a block's ``n``-th leaf, and then its parents, among the nodes that become one."""
    path = []
    for level in levels[:-1]:
        first, at = n // FANOUT * FANOUT * HEX, n * HEX
        path.append((level[first:at], level[at + HEX:first + FANOUT * HEX]))
        n //= FANOUT
    return path


def fold(digest: str, path: Path) -> str:
    """The node at the path's end if ``digest`` is the one at its beginning."""
    for before, after in path:
        digest = _digest(before + digest + after)
    return digest


def _places(rows: DataFrame, group: str, order: list[str], work: WorkTables, name: str) -> DataFrame:
    """``rows`` with ``at``, their place in their group from 0, its ``size``, and ``tree``, which rises with the groups.

    The rows are sorted over all tasks, so a large group is spread, and numbered by their task's place and theirs in it.
    """
    rows = work.save(rows.repartitionByRange(group, order[0]).sortWithinPartitions(group, *order)
                     .withColumn("row", F.monotonically_increasing_id()), name)
    share, same = F.shiftright("row", 33), Window.partitionBy("group")
    shares = rows.groupBy(F.col(group).alias("group"), share.alias("share")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "group", "share", "first", F.sum("n").over(same).alias("size"), F.min("first").over(same).alias("tree"),
        F.coalesce(F.sum("n").over(same.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (rows.join(shares, F.col(group).eqNullSafe(F.col("group")) & (share == F.col("share")))
            .withColumn("at", F.col("row") - F.col("first") + F.col("before")).drop("row", "group", "share", "first", "before"))


def _block(height: int) -> Column:
    return F.floor(F.col("at") / FANOUT ** height).alias("block")


def _layers(nodes: DataFrame, height: int, work: WorkTables, name: str) -> list[DataFrame]:
    """``nodes`` (tree, at, size, digest) and the layers of their blocks' tops, up to one node a tree."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, width = block.sort_values("at"), FANOUT ** height
        first = block.iloc[0]
        return pd.DataFrame([(first["tree"], first["at"] // width, -(-first["size"] // width), block_levels(block, height)[-1])],
                            columns=["tree", "at", "size", "digest"])

    layers = [nodes]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = layers[-1].select("tree", "at", "size", "digest").groupBy("tree", _block(height)).applyInPandas(
            reduce, "tree long, at long, size long, digest string")
        layers.append(work.save(tops, f"{name}-{len(layers)}"))
    return layers


def _with_paths(layers: list[DataFrame], ends: DataFrame, height: int, work: WorkTables, name: str) -> DataFrame:
    """(tree, at, path, subroot, root) of the nodes of the lowest of ``layers``.

    ``ends`` has the same columns for the one node that each tree has in the layer above these.
    """

    def extend(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outer.iloc[0]
        levels, outside = block_levels(nodes, height), list(above["path"])
        inside = [[{"before": before, "after": after} for before, after in path_within(levels, n)] for n in range(len(nodes))]
        return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "path": [path + outside for path in inside],
                             "subroot": above["subroot"], "root": above["root"]})

    for n, layer in reversed(list(enumerate(layers))):
        blocks = layer.select("tree", "at", "size", "digest").groupBy("tree", _block(height))
        ends = work.save(blocks.cogroup(ends.groupBy("tree", F.col("at").alias("block"))).applyInPandas(
            extend, f"tree long, at long, path {PATH}, subroot string, root string"), f"{name}-{n}")
    return ends


def prove_documents(docs: DataFrame, part: str = "lang", key: str = "doc_id", height: int = 4) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``docs`` has ``part``, ``key``, ``leaf`` and ``claimed``: the digests (as
    in ``record_digest``) of the document in the manifest and of the one to be
    checked.  Parts are ordered by their bytes, a null part first; within a
    part, rows are ordered by key, a null key first, and then by leaf.  A
    document is verified if its claimed digest and proof lead to the root.
    Blocks of ``8 ** height`` nodes are reduced at once.
    """
    work = WorkTables(docs.sparkSession, "manifest")
    # Written before it is sorted, since sorting reads its input twice.
    digests = work.save(docs.select(F.col(part).alias("part"), F.col(key).alias("key"), "leaf", "claimed"), "digests")
    leaves = work.save(_places(digests, "part", ["key", "leaf", "claimed"], work, "sorted")
                       .select("tree", "at", "size", F.col("leaf").alias("digest"), "claimed", F.col("key").cast("string").alias("key")), "leaves")
    layers = _layers(leaves, height, work, "nodes")
    subroots = layers[-1] if len(layers) > 1 else leaves.select("tree", "at", "size", "digest")
    parts = work.save(_places(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("part_tree"), "digest"), "all", ["part_tree"],
                              work, "sorted-parts"), "parts")
    top = _layers(parts, height, work, "top-nodes")
    root = top[-1].select("tree", "at", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"),
                          F.col("digest").alias("root"))
    ends = _with_paths(top[:-1], root, height, work, "top-paths").join(parts.select("at", "part_tree", "digest"), "at").select(
        F.col("part_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    outer = _with_paths(layers[1:-1], ends, height, work, "paths")

    def prove(group: tuple, nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outside.iloc[0]
        levels = block_levels(nodes, height)
        rest = [(step["before"], step["after"]) for step in above["path"]]
        outer_siblings, to_root = "".join(before + after for before, after in rest), cache(lambda digest: fold(digest, rest))
        proofs, roots = [], []
        for n, claimed in enumerate(nodes["claimed"]):
            path = path_within(levels, n)
            proofs.append(_digest("".join([before + after for before, after in path]) + outer_siblings))
            roots.append(to_root(fold(claimed, path)))
        return pd.DataFrame({"key": nodes["key"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": roots, "verified": [found == above["root"] for found in roots]})

    return (leaves.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", F.col("at").alias("block")))
            .applyInPandas(prove, "key string, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string, verified boolean")
            .withColumn("key", F.col("key").cast(digests.schema["key"].dataType)).withColumnRenamed("key", key))
