"""Jobs on clean, empty and awkward input; all rows and pages are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tenderlake.config import BUDGET_HEADERS
from tenderlake.jobs import lines as line_jobs
from tenderlake.jobs import store as store_jobs
from tenderlake.operators.components import connected_components
from tenderlake.operators.similarity import prefix_length
from tenderlake.sources.budget_csv import read_budget_file
from tenderlake.sources.tables import LINES, STORE, read_table


def test_quarantine_of_clean_and_empty_lines(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, LINES)
    clean = lines.limit(1).withColumn("id", F.lit("1-1-LE26")).withColumn("publishDate", F.lit("2026-03-02"))
    for name, rows in (("clean", clean), ("empty", lines.limit(0))):
        rows.write.parquet(str(tmp_path / name / "tender_lines.parquet"))
        assert line_jobs.quarantine_bad_lines(spark, str(tmp_path / name)).count() == 0


def test_written_removal_total_is_the_sum_per_id(spark, sf001, tmp_path):
    store = read_table(spark, sf001, STORE)
    removed = store_jobs._write_repaired(store, str(tmp_path / "repaired"))
    total = spark.read.parquet(str(tmp_path / "repaired" / "removed_total")).first()[0]
    assert total == removed.agg(F.sum("removed")).first()[0] == store.count() - store.select("id").distinct().count() > 0


def test_blank_budget_lines_are_no_rows():
    header = ";".join(BUDGET_HEADERS)
    width = len(BUDGET_HEADERS)
    text = "\n".join([header, ";".join(["a"] * width), "", ";".join(["b"] * width), ""])
    rows = read_budget_file("f.csv", text.encode(), dict(zip(BUDGET_HEADERS, ("id", "currency", "budget"))), frozenset())
    assert [r[1:3] for r in rows] == [(1, "a"), (2, "b")]


def test_long_chain_is_one_component(spark):
    edges = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(2002).select(F.col("id").alias("node"))
    assert {r[0] for r in connected_components(nodes, edges).filter("node <= 2000").select("label").distinct().collect()} == {0}
    assert connected_components(nodes, edges).filter("node = 2001").first()["label"] == 2001


def test_prefix_is_long_enough_where_the_product_is_rounded(spark):
    sizes = spark.createDataFrame([(100,), (180,), (7,)], "n int")
    got = {r["n"]: r["p"] for r in sizes.select("n", prefix_length(F.col("n"), 0.55).alias("p")).collect()}
    assert got == {100: 46, 180: 82, 7: 4}
