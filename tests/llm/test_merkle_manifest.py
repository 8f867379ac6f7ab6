"""The manifest's tree against one built whole; all documents are made up."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from tenderlake.llm import merkle_manifest, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The last node above ``nodes``, and for each of them the siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k in range(len(run)):
                for n in members[at + k]:
                    paths[n].append((run[:k], run[k + 1:]))
            above.append(h(*run))
            joined.append([n for group in members[at:at + 8] for n in group])
        nodes, members = above, joined
    return nodes[0], paths


def by_hand(docs):
    parts = sorted({d[2] for d in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [sorted(d for d in docs if d[2] == lang) for lang in parts]
    climbed = [climb([leaf_of(*d) for d in tree]) for tree in trees]
    root, tops = climb([subroot for subroot, _ in climbed])
    found = {}
    for tree, (subroot, paths), outside in zip(trees, climbed, tops):
        for doc, path in zip(tree, paths):
            text = doc[4]
            if zlib.crc32(str(doc[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(*doc[:4], text)
            for before, after in path + outside:
                node = h(*before, node, *after)
            proof = h(*(n for before, after in path + outside for n in before + after))
            found[doc[0]] = (leaf_of(*doc), subroot, root, proof, node, node == root)
    return found


@pytest.mark.parametrize(("height", "n", "langs"), [
    (1, 700, ["en", "é", "z", None, *map(str, range(9))]), (2, 150, ["en"]), (5, 60, [None, "", "en"]), (1, 1, ["en"]), (1, 3, ["a", "b", "c"])])
def test_tree_and_proofs_equal_those_of_a_whole_tree(spark, tmp_path, height, n, langs):
    rng = random.Random(n)
    docs = [(k * 5 - 40, rng.choice(["web", None]), langs[k % len(langs)] if n < 9 or rng.random() < 0.5 else langs[0], rng.choice([None, 7]),
             rng.choice([None, "", "ÁB", "straße Ä", f"Text {k}"])) for k in range(n)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.verified_documents(spark, str(tmp_path), height).collect()}
    assert got == by_hand(docs)


def test_no_documents_and_repeated_or_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), ((1 << 60) + 1, "b", "y")],
                                 "doc_id long, lang string, text string").withColumn("leaf", merkle_manifest.record_digest("text"))
    proved = merkle_manifest.prove_documents(rows.withColumn("claimed", merkle_manifest.record_digest("text")))
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in proved.collect()) == [(0, True), (1, True), (1, True), ((1 << 60) + 1, True)]
    assert merkle_manifest.prove_documents(rows.withColumn("claimed", rows["leaf"]).limit(0)).count() == 0
