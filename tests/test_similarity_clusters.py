"""Near-duplicate pairs and buyer alias clusters against brute-force answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from tenderlake.functions.text import normalize_text
from tenderlake.operators.clusters import organism_alias_clusters
from tenderlake.operators.clusters import buyer_cluster_spend
from tenderlake.operators.similarity import near_duplicate_tenders
from tenderlake.sources.tables import LINES, read_table

STORE_SCHEMA = ("record_id long, ingest_seq long, id string, organism string, "
                "products array<struct<desc:string,qty:double,unit:string>>")


def store_of(spark, tenders):
    rows = [(n, n, i, org, [(d, 1.0, "u") for d in descs]) for n, (i, org, descs) in enumerate(tenders, start=1)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def brute_force_pairs(tenders, threshold):
    sets = {}
    for i, org, descs in tenders:
        if i is None or i in sets:
            continue
        s = {d for d in descs if d}
        if len(s) >= 3:
            sets[i] = (org, s)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        (oa, sa), (ob, sb) = sets[a], sets[b]
        if oa == ob:
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    base = [f"p{k}" for k in range(10)]
    tenders = [
        ("t1", "buyer", base), ("t2", "buyer", base[:9] + ["q"]), ("t3", "buyer", base[:8]),
        ("t4", "buyer", base[:5] + ["x", "y", "z", "w", "v"]), ("t5", "other", base),
        ("t6", "buyer", ["a", "b", "c"]), ("t7", "buyer", ["a", "b", "c", "", "a"]),
        ("t8", "buyer", ["a", "b"]), (None, "buyer", base), ("t1", "buyer", ["later", "copy", "ignored"]),
        ("t9", "buyer", base + ["common"] * 3), ("t10", "buyer", ["common", "p1", "p2", "p3"]),
    ]
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in near_duplicate_tenders(store_of(spark, tenders), 0.8).collect()}
    want = brute_force_pairs(tenders, 0.8)
    assert set(got) == set(want)
    for k, j in want.items():
        assert abs(got[k] - j) < 1e-12


def test_near_duplicates_on_a_popular_product_stay_exact(spark):
    common = ["c1", "c2", "c3"]
    tenders = [(f"t{i:02d}", "buyer", common + [f"u{i}"]) for i in range(12)]
    got = {(r["id_a"], r["id_b"]) for r in near_duplicate_tenders(store_of(spark, tenders), 0.6).collect()}
    assert got == set(brute_force_pairs(tenders, 0.6))


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_form, by_id = {}, {}
    for raw, form, tender in rows:
        parent.setdefault(raw, raw)
        by_form.setdefault(form, []).append(raw)
        if tender is not None:
            by_id.setdefault(tender, []).append(raw)
    for group in list(by_form.values()) + list(by_id.values()):
        for other in group[1:]:
            union(group[0], other)
    form_of = {raw: form for raw, form, _ in rows}
    members = {}
    for raw in parent:
        members.setdefault(find(raw), set()).add(raw)
    out = {}
    for group in members.values():
        label = min(form_of[r] for r in group)
        for r in group:
            out[r] = (label, len(group))
    return out


def test_alias_clusters_match_union_find(spark, sf001):
    lines = read_table(spark, sf001, LINES)
    rows = [tuple(r) for r in lines.filter(F.col("organism").isNotNull())
            .select("organism", normalize_text("organism"), "id").collect()]
    want = brute_force_clusters(rows)
    got = {r["organism_raw"]: (r["cluster"], r["size"]) for r in organism_alias_clusters(lines).collect()}
    assert got == want


def test_alias_clusters_chain_through_ids(spark):
    rows = [("a", "Muni  Norte", "1"), ("a", "Municipalidad Norte", "1"), ("b", "MUNICIPALIDAD NORTE", "2"),
            ("b", "Muni Sur", "2"), ("c", "Otro", None), ("d", None, "3"), ("e", "otro", "4")]
    lines = spark.createDataFrame(rows, "source_file string, organism string, id string")
    got = {r["organism_raw"]: (r["cluster"], r["size"]) for r in organism_alias_clusters(lines).collect()}
    north = ("muni norte", 4)
    assert got == {"Muni  Norte": north, "Municipalidad Norte": north, "MUNICIPALIDAD NORTE": north,
                   "Muni Sur": north, "Otro": ("otro", 2), "otro": ("otro", 2)}


def test_cluster_spend_joins_store_forms_to_clusters(spark):
    lines = spark.createDataFrame([("f", "Muni Norte", "1"), ("f", "Municipalidad Norte", "1"), ("f", "Otro", "2")],
                                  "source_file string, organism string, id string")
    store = spark.createDataFrame(
        [(1, 1, "a", "muni norte", "CLP", 10), (2, 1, "b", "municipalidad norte", "CLP", 5),
         (3, 2, "b", "municipalidad norte", "CLP", 99), (4, 1, "c", "solo", None, 7)],
        "record_id long, ingest_seq long, id string, organism string, currency string, budget long")
    got = {(r["cluster"], r["currency"]): (r["buyer_names"], r["tenders"], int(r["total_budget"]))
           for r in buyer_cluster_spend(lines, store).collect()}
    assert got == {("muni norte", "CLP"): (2, 2, 15), ("solo", None): (1, 1, 7)}
