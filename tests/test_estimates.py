"""Estimates against exact answers computed by brute force on the same tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tenderlake.functions.dates import coerce_timestamp
from tenderlake.functions.ids import report_code
from tenderlake.functions.text import normalize_text
from tenderlake.jobs import store as jobs
from tenderlake.operators.store import current_tenders
from tenderlake.sources.tables import LINES, STORE, read_table


def test_distinct_tenders_by_day_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, LINES)
    exact = dict(lines.select(F.to_date(coerce_timestamp("publishDate")).alias("day"), "id")
                 .filter(F.col("day").isNotNull()).groupBy("day").agg(F.count_distinct("id")).collect())
    est = dict(jobs.approx_distinct_tenders_by_day(spark, sf001).collect())
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_distinct_products_per_buyer_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, LINES).filter(F.col("organism").isNotNull())
    keyed = lines.select(normalize_text("organism").alias("b"), normalize_text("desc").alias("p"))
    exact = dict(keyed.groupBy("b").agg(F.count_distinct(F.when(F.col("p") != "", F.col("p")))).collect())
    est = dict(jobs.approx_distinct_products_per_buyer(spark, sf001).collect())
    assert set(est) == set(exact)
    for buyer, n in exact.items():
        assert abs(est[buyer] - n) <= 0.05 * n


def test_budget_quantiles_have_small_rank_error(spark, sf001):
    t = (current_tenders(read_table(spark, sf001, STORE), ["currency", "budget"])
         .filter((F.col("currency") == "CLP") & (F.col("budget") > 0)))
    groups = collections.defaultdict(list)
    for r in t.select(report_code("id").alias("code"), "budget").collect():
        groups[r["code"]].append(r["budget"])
    got = {r["code"]: r for r in jobs.approx_budget_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        assert got[code]["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[code][col]
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            lower = sum(1 for x in values if x < v) / len(values)
            assert lower - 0.01 <= q <= share + 0.01


def test_heavy_hitters(spark, sf001):
    t = current_tenders(read_table(spark, sf001, STORE), ["products"])
    descs = [d for r in t.select(F.explode("products.desc").alias("d")).collect() if (d := r["d"])]
    counts = collections.Counter(descs)
    total = sum(counts.values())
    got = dict(jobs.approx_top_products(spark, sf001).collect())
    for d, n in counts.items():
        if n / total >= 0.01:
            assert d in got
    for d, est in got.items():
        assert counts[d] / total >= 0.005
        assert abs(est - counts[d]) <= 0.02 * counts[d]
