"""Reports over the current tenders of the store (oldest record per non-null id).

Every report starts from ``current_tenders`` with only the columns it needs,
so the store scan reads just those columns.  Product-level reports explode
the nested lists; grouping keys always include the product, so a buyer with a
large share of the tenders is spread over many groups, and partial
aggregation combines rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import day_literal
from tenderlake.functions.ids import report_code
from tenderlake.functions.text import fold_text
from tenderlake.operators.store import current_tenders


def tender_products(tenders: DataFrame, *keep: str) -> DataFrame:
    """One row per product element of the given tenders, with ``keep`` columns."""
    return tenders.select(*keep, F.explode("products").alias("p")).select(
        *keep, F.col("p.desc").alias("desc"), F.col("p.qty").alias("qty"), F.col("p.unit").alias("unit"))


def buyer_spend_summary(store: DataFrame) -> DataFrame:
    """Per (organism, currency): tenders, total budget, zero budgets and oversized tenders."""
    t = current_tenders(store, ["organism", "currency", "budget", "filtered_out"])
    return t.groupBy("organism", "currency").agg(
        F.count(F.lit(1)).alias("tenders"),
        F.sum(F.col("budget").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_budget"),
        F.count_if(F.col("budget") == 0).alias("zero_budget"),
        F.count_if(F.col("filtered_out")).alias("oversized"))


def daily_tender_counts(store: DataFrame) -> DataFrame:
    """Per publish day and category code: tenders and tenders with a positive budget."""
    t = current_tenders(store, ["publishDate", "budget"])
    return (t.groupBy(F.to_date("publishDate").alias("day"), report_code("id").alias("code"))
            .agg(F.count(F.lit(1)).alias("tenders"), F.count_if(F.col("budget") > 0).alias("with_budget")))


def region_category_matrix(store: DataFrame) -> DataFrame:
    """Per (region, code): tenders and total product elements."""
    t = current_tenders(store, ["region", "products"])
    return (t.groupBy("region", report_code("id").alias("code"))
            .agg(F.count(F.lit(1)).alias("tenders"),
                 F.sum(F.size("products")).cast("bigint").alias("products")))


def ranked(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so
    only ``k`` rows per partition move; the numbering then runs on at most
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_buyers_by_budget(store: DataFrame, k: int = 20, currency: str = "CLP") -> DataFrame:
    """The ``k`` organisms with the largest total budget in the given currency."""
    t = current_tenders(store, ["organism", "currency", "budget"]).filter(F.col("currency") == currency)
    totals = t.groupBy("organism").agg(
        F.sum(F.col("budget").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(F.lit(1)).alias("tenders"))
    return ranked(totals, k, [F.col("total").desc(), F.col("organism").asc()]).select(
        "rank", "organism", "total", "tenders")


def top_products(store: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` descriptions listed by most tenders, with their element counts."""
    p = tender_products(current_tenders(store, ["products"]), "id").filter(F.col("desc") != "")
    per_tender = p.groupBy("desc", "id").agg(F.count(F.lit(1)).alias("n"))
    per_desc = per_tender.groupBy("desc").agg(F.count(F.lit(1)).alias("tenders"),
                                              F.sum("n").cast("bigint").alias("lines"))
    order = [F.col("tenders").desc(), F.col("lines").desc(), F.col("desc").asc()]
    return ranked(per_desc, k, order).select("rank", "desc", "tenders", "lines")


def product_unit_catalog(store: DataFrame) -> DataFrame:
    """Per (desc, unit) over product elements: lines, known quantities and their sum."""
    p = tender_products(current_tenders(store, ["products"]))
    return p.groupBy("desc", "unit").agg(
        F.count(F.lit(1)).alias("lines"), F.count("qty").alias("qty_known"), F.sum("qty").alias("qty_sum"))


def tender_keyword_search(store: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Tenders whose name or product descriptions contain every keyword, ignoring case and accents.

    ``hits`` counts the product elements whose description alone contains all
    keywords.  Matching runs as native higher-order functions, with no Python.
    """
    t = current_tenders(store, ["name", "products"])
    keys = [fold_text(F.lit(k)) for k in keywords]
    descs = F.transform("products", lambda p: fold_text(p["desc"]))
    text = fold_text(F.concat_ws(" ", F.col("name"), F.array_join(F.col("products.desc"), " ")))

    def all_in(s: Column) -> Column:
        cond = F.lit(True)
        for k in keys:
            cond = cond & s.contains(k)
        return cond

    hits = F.size(F.filter(descs, all_in))
    return t.filter(all_in(text)).select("id", "name", hits.cast("bigint").alias("hits"))


def review_queue(store: DataFrame, day: str | date, horizon_days: int = 7) -> DataFrame:
    """Unreviewed, not oversized tenders closing within ``[day, day + horizon)``."""
    cols = ["organism", "closeDate", "budget", "currency", "link", "selected", "filtered_out"]
    t = current_tenders(store, cols)
    start = day_literal(day).cast("timestamp_ntz")
    end = F.date_add(day_literal(day), horizon_days).cast("timestamp_ntz")
    keep = (~F.col("selected")) & (~F.col("filtered_out")) & (F.col("closeDate") >= start) & (F.col("closeDate") < end)
    return t.filter(keep).select("id", "organism", "closeDate", "budget", "currency", "link")


def repeat_purchases(store: DataFrame, min_tenders: int = 3) -> DataFrame:
    """(organism, desc) pairs requested in at least ``min_tenders`` tenders, with first and last publish."""
    t = current_tenders(store, ["organism", "publishDate", "products"])
    p = tender_products(t, "id", "organism", "publishDate").filter(F.col("desc") != "")
    per_tender = p.groupBy("organism", "desc", "id").agg(F.min("publishDate").alias("publishDate"))
    return (per_tender.groupBy("organism", "desc")
            .agg(F.count(F.lit(1)).alias("tenders"),
                 F.min("publishDate").alias("first_publish"), F.max("publishDate").alias("last_publish"))
            .filter(F.col("tenders") >= min_tenders))


def sample_tenders_for_audit(store: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """``min(k, n)`` tenders per region drawn uniformly without replacement.

    The draw ranks tenders by a seeded hash of their id, so it is uniform,
    reproducible for a seed, and gives the same rows when a task is retried.
    ``row_number() <= k`` is planned with a group limit before the shuffle,
    so each task sends at most ``k`` rows per region.
    """
    t = current_tenders(store, ["region", "organism", "budget", "link"])
    draw = F.xxhash64(F.col("id"), F.lit(seed))
    w = Window.partitionBy("region").orderBy(draw, F.col("id"))
    return (t.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k)
            .select("id", "region", "organism", "budget", "link"))


def store_growth_by_batch(store: DataFrame) -> DataFrame:
    """Per ingest batch: records, null-id records, ids new to the store and ids stored before.

    Works at (id, batch) grain first, so an id stored many times in one batch
    is one row before the join that finds each id's first batch.
    """
    per_batch = store.groupBy("ingest_seq").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    per_id = store.filter(F.col("id").isNotNull()).groupBy("id", "ingest_seq").agg(F.count(F.lit(1)).alias("n"))
    first = per_id.groupBy("id").agg(F.min("ingest_seq").alias("first_seq"))
    flagged = per_id.join(first, "id").groupBy("ingest_seq").agg(
        F.count_if(F.col("ingest_seq") == F.col("first_seq")).alias("new_ids"),
        F.count_if(F.col("ingest_seq") > F.col("first_seq")).alias("repeat_ids"))
    return (per_batch.join(flagged, "ingest_seq", "left")
            .select("ingest_seq", "records", "null_ids",
                    F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
                    F.coalesce("repeat_ids", F.lit(0)).cast("bigint").alias("repeat_ids")))


def reviewer_throughput(edits: DataFrame) -> DataFrame:
    """Per reviewer (null is one group) and day: edits, records touched, records nobody had edited before."""
    order = F.struct("edited_at", "edit_id")
    first = edits.groupBy("record_id").agg(F.min_by("edit_id", order).alias("first_edit_id"))
    marked = edits.join(first, "record_id", "left")
    return marked.groupBy("reviewer", F.to_date("edited_at").alias("day")).agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("record_id").alias("records"),
        F.count_if(F.col("edit_id") == F.col("first_edit_id")).alias("first_reviews"),
        F.min("edited_at").alias("first_edit"), F.max("edited_at").alias("last_edit"))
