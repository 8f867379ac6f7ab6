"""What filters remove in every order, against going through all orders document by document."""

from __future__ import annotations

import random
from itertools import permutations

from tenderlake.llm import filter_audit, queries


def fails(doc, docs):
    """The filters that a document (id, text) fails, by their definitions; texts are made up."""
    text = doc[1] or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": any(n < doc[0] and (t or "") == text for n, t, _ in docs)}.items() if failed}


def by_hand(docs, good, toxic):
    found = {}
    for part in {lang or "" for *_, lang in docs}:
        failed = {doc[0]: fails(doc, docs) for doc in docs if (doc[2] or "") == part}
        rows, shapley = {}, dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(failed)
            for step, name in enumerate(order, 1):
                gone = {n for n in left if name in failed[n]}
                before = {n for n in failed if name in failed[n]} - gone
                left -= gone
                shapley[name] += len(gone)
                rows[part, order, step] = (len(left), len(gone), len(before), sum(f == {name} for f in failed.values()),
                                           len(gone & good), len(gone & toxic))
        found |= {key: (*row, shapley[key[1][key[2] - 1]]) for key, row in rows.items()}
    return found


def test_every_order_equals_going_through_the_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 2)
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(rng.choices(words[:rng.choice((40, 400))], k=rng.choice((3, 199, 200, 260)))) for _ in range(25)]
    texts += [None, "", "é É\x1c#", "AB cd", texts[0].upper(), texts[1] + " 5 %"]
    docs = [(n, rng.choice(texts), rng.choice(("en", "es", "", None))) for n in range(90)]
    good, toxic = {n for n in range(90) if n % 3 == 0}, {n for n in range(90) if n % 7 == 0}
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n in good), int(n in toxic)) for n in range(0, 120)],
                          "doc_id long, quality int, toxic int").filter("quality + toxic > 0").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == by_hand(docs, good, toxic)


def test_no_documents_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en"), (1, "a", "en"), (2, "a", None)],
                                 "doc_id long, text string, lang string")
    found = filter_audit.document_failures(docs)
    assert sorted((r["doc_id"] or 0, r["part"], r["E"]) for r in found.collect()) == [
        (0, "en", False), (0, "en", False), (1, "en", False), (1, "en", False), (2, "", True)]
    assert filter_audit.audit_filters(found.limit(0), list("ABCDE"), []).count() == 0
