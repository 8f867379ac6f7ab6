"""Vector and conversation operators against brute force; all vectors and chat turns are made up."""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle

from tenderlake.llm import preferences, vector_duplicates, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def vectors(seed, n=700):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(n):
        v = centres[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.06, 0.3])
        rows.append((i, [float(x) for x in np.float32(v if i % 7 else centres[i % 3])], i % 3, "x", None))
    bad = [None, [], [0.0] * 16, [1.0] * 15 + [float("nan")], [1.0] * 15 + [float("inf")], [1.0] * 15 + [None]]
    return rows + [(n + k, v, 1, "x", None) for k, v in enumerate(bad)] + [(n + 9, rows[5][1], None, "x", None)], n


def test_vector_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 60)
    rows, n = vectors(1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in vector_duplicates.vector_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([r[1] for r in rows[:n]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    root = np.arange(n)
    for _ in range(n):
        new = np.minimum(root, np.where(near, root, n).min(1))
        if (new == root).all():
            break
        root = new
    want = {i: (int(near[i].sum()), int(root[i])) for i in range(n)} | {r[0]: (0, r[0]) for r in rows[n:]}
    assert got == want
    assert vector_duplicates.vector_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vector_search_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 40)
    rows, n = vectors(2)
    df = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest_by_inner_product(df, df.filter("vec_id % 20 = 0"), k=20).collect()
    x = np.array([r[1] for r in rows[:n]] + [rows[5][1]], float)
    ids = np.array([*range(n), n + 9])
    hits = total = 0
    for q in range(0, n, 20):
        scores = (x * x[q]).sum(1)
        want = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 21))
        assert [m[1:] for m in mine] == sorted((m[1:] for m in mine), key=lambda m: (-m[1], m[0]))
        hits += len({ids[i] for i in want} & {m[1] for m in mine})
        total += 20
    assert hits / total >= 0.9
    few = spark.createDataFrame(rows[:5], SCHEMA)
    assert vector_search.nearest_by_inner_product(few, few.filter("vec_id = 0")).count() == 4
    assert vector_search.nearest_by_inner_product(few.limit(0), few).count() == 0


def test_no_task_compares_all_queries_of_a_list(spark, monkeypatch):
    compare = vector_search._best_of_block

    def compare_few(queries, block, k):
        assert len(queries) <= 80
        return compare(queries, block, k)

    rows, n = vectors(3)
    df = spark.createDataFrame(rows, SCHEMA)

    def answers():
        return {tuple(r) for r in vector_search.nearest_by_inner_product(df, df, k=5).collect()}

    want = answers()
    monkeypatch.setattr(vector_search, "BLOCK", 40)
    monkeypatch.setattr(vector_search, "SLICE", 7)
    monkeypatch.setattr(vector_search, "_best_of_block", compare_few)
    cloudpickle.register_pickle_by_value(vector_search)  # so that tasks use what is set here
    try:
        assert answers() == want
    finally:
        cloudpickle.unregister_pickle_by_value(vector_search)


def test_preferences_share_the_longest_common_beginning(spark):
    ask, answer, worse, thanks = ("user", "Why?"), ("assistant", "Because."), ("assistant", None), ("user", "Thanks")
    pairs = [(1, [ask, answer, thanks], [ask, worse]), (2, [ask, answer], [ask, answer]), (3, [ask], [ask, answer]),
             (4, None, [answer]), (5, [], []), (6, [(None, None)], [(None, None), thanks])]
    got = {r["conv_id"]: r for r in preferences.format_preferences(spark.createDataFrame(
        pairs, "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")).collect()}
    assert {k: r["shared_turns"] for k, r in got.items()} == {1: 1, 2: 2, 3: 1, 4: 0, 5: 0, 6: 1}
    assert got[1]["prompt"] == "<|user|>\nWhy?<|end|>\n"
    assert [tuple(s) for s in got[1]["chosen"]] == [("<|assistant|>\n", False), ("Because.<|end|>\n", True),
                                                   ("<|user|>\n", False), ("Thanks<|end|>\n", False)]
    assert [tuple(s) for s in got[1]["rejected"]] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert got[2]["chosen"] == got[2]["rejected"] == got[3]["chosen"] == []


def test_turns_are_collected_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, None, None, None)]
    got = preferences.collect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
