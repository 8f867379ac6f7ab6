"""The whole pipeline on the small tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = before = spark.read.parquet(f"{sf001}/documents.parquet")
    left = [before.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == before.columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[2] > 0.75 * left[0] and left[-1] > 0.7 * left[0]
    places = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert places.select("doc_id").distinct().count() == left[-1]


def test_rows_with_repeated_or_no_ids_keep_their_text(spark, sf001):
    rng = random.Random(9)
    one, two, three, four = (" ".join(f"w{rng.randrange(5000)}" for _ in range(150)) for _ in range(4))  # made up
    rows = [(1, one), (1, one), (2, two), (2, three), (None, four), (None, one), (3, four)]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, sf001)
        assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter([(1, one), (2, two), (2, three), (3, four)])


def test_passages_of_fifty_words_are_cut_from_all_documents(spark, sf001):
    rng = random.Random(10)
    passage, *others = (" ".join(f"{rng.randrange(1000, 10000)}" for _ in range(n)) for n in (55, 150, 150, 150))  # made up
    texts = [f"{others[0]}\n{passage}\n{others[1]}", f"{passage}\n{others[2]}"]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf001).collect()}
    assert left == {0: f"{others[0]}\n{others[1]}", 1: others[2]}


def test_extra_columns_keep_their_values(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    names = ["row", "given", "predicted", "lang_pred", "lang_score", "lang_text", "key", "class_id", "cleaned", "removed"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), "doc_id"))
    docs = docs.cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns
        rows = left.select("doc_id", *names).collect()
        assert rows and all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in names)
