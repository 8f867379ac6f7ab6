"""Missed, refreshed and ranked tenders, edit replays and spend in pesos, worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tenderlake.jobs import store as jobs
from tenderlake.operators import ranking
from tenderlake.operators.spend import spend_in_pesos
from tenderlake.operators.store import current_tenders
from tenderlake.sources.tables import STORE, read_table

LINE = "source_file string, row_ord long, id string, name string, organism string, region string, publishDate string, " \
       "closeDate string, `desc` string, unit string, qty string"


def export(day: int, kind: str = "zip") -> str:
    return f"landing/feed=a/run_date=2026-03-{day:02d}/x.{kind}"


def line(day, tender, published, close=None, name="Aseo"):
    return export(day), 9, tender, name, "Muni", "Sur", published, close, "Escoba", "u", "2"


def test_spend_uses_the_latest_rate_of_the_day_or_before(spark):
    budgets = spark.createDataFrame([
        (export(7, "csv"), 1, "a", " usd", "10", "b1"), (export(9, "csv"), 1, "a", "CLP", "1", "b1"),
        (export(7, "csv"), 2, "b", "CLP", "500", "b1"), (export(7, "csv"), 3, "c", None, "5", "b1"),
        (export(1, "csv"), 1, "d", "USD", "5", None), (export(7, "csv"), 4, None, "CLP", "5", "b1")],
        "source_file string, row_ord long, id string, currency string, budget string, buyer_code string")
    rates = spark.createDataFrame([
        (1, "USD", "2026-03-06", 800.0, dt.datetime(2026, 3, 6)), (2, "USD", "2026-03-06", 900.0, dt.datetime(2026, 3, 8)),
        (3, "USD", "2026-03-08", 1.0, dt.datetime(2026, 3, 8))],
        "rate_id long, currency string, rate_date string, pesos double, published_at timestamp_ntz")
    got = {r["buyer_code"]: tuple(r)[2:] for r in spend_in_pesos(budgets, rates).collect()}
    assert got == {"b1": (3, 1, 9500.0, 9000.0), None: (1, 1, None, None)}


def test_ranking_learns_the_word_that_reviewers_select(spark, sf001):
    store = read_table(spark, sf001, STORE)
    words = (current_tenders(store, ["name"]).select("id", F.explode(F.array_distinct(F.split("name", " "))).alias("word"))
             .groupBy("word").count().collect())
    total = store.select("id").distinct().count()
    word = min(words, key=lambda r: (abs(r["count"] - total / 3), r["word"]))["word"]
    has = F.array_contains(F.split("name", " "), word)
    seen = F.xxhash64("id") % 2 == 0
    judged = store.withColumn("selected", has & seen)
    edits = store.filter(seen).select("record_id")
    scored = (ranking.rank_tenders_for_review(judged, edits).join(current_tenders(store, ["name"]), "id")
              .select("score", has.alias("has")).toPandas())
    ranks = scored["score"].rank()
    n, rest = scored["has"].sum(), (~scored["has"]).sum()
    assert n and rest and scored["score"].between(0, 1).all()
    assert (ranks[scored["has"]].sum() - n * (n + 1) / 2) / (n * rest) > 0.95


def test_ranking_without_examples_is_even(spark, sf001):
    store = read_table(spark, sf001, STORE).withColumn("selected", F.lit(False))
    scores = ranking.rank_tenders_for_review(store, store.select("record_id").limit(0))
    assert scores.select("score").distinct().count() == 1


def test_jobs_over_the_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        store = read_table(spark, folder, STORE)
        assert jobs.refresh_stored_tenders(spark, folder).count() == store.select("id").distinct().count()
        assert jobs.replay_review_edits(spark, folder).count() == store.count()
        assert jobs.rank_tenders_for_review(spark, folder).filter("score IS NULL").count() == 0
