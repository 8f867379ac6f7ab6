"""Cheap estimates over lines and stored tenders: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) whose
per-task buffers merge before and after the shuffle, so memory per group is a
few kilobytes however many rows a day or buyer holds.  Quantiles use the
Greenwald-Khanna summary of ``percentile_approx``, which returns values of the
data with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.config import DATE_FORMATS
from tenderlake.functions.dates import coerce_timestamp
from tenderlake.functions.ids import report_code
from tenderlake.functions.text import normalize_text
from tenderlake.operators.reports import tender_products
from tenderlake.operators.store import current_tenders

# Relative standard deviation of the distinct-count sketches: 1%, so the 5%
# tolerance of the estimates is five standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_tenders_by_day(lines: DataFrame, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Estimated distinct tender ids per publication day (unparsed dates ignored)."""
    day = F.to_date(coerce_timestamp("publishDate", formats))
    return (lines.select(day.alias("day"), "id").filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("est_tenders")))


def approx_distinct_products_per_buyer(lines: DataFrame) -> DataFrame:
    """Estimated distinct normalized product descriptions per normalized buyer."""
    buyer = normalize_text("organism")
    product = normalize_text("desc")
    keyed = (lines.filter(F.col("organism").isNotNull())
             .select(buyer.alias("buyer"), F.when(product != "", product).alias("product")))
    return keyed.groupBy("buyer").agg(
        F.approx_count_distinct("product", DISTINCT_RSD).cast("double").alias("est_products"))


def approx_budget_quantiles(store: DataFrame, currency: str = "CLP",
                            quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per category code: exact count and estimated budget quantiles of positive amounts."""
    t = (current_tenders(store, ["currency", "budget"])
         .filter((F.col("currency") == currency) & (F.col("budget") > 0)))
    q = F.percentile_approx("budget", list(quantiles), QUANTILE_ACCURACY)
    agg = t.groupBy(report_code("id").alias("code")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select("code", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_top_products(store: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product descriptions holding at least ``min_share`` of all non-empty product elements.

    Counts per description are combined map-side (partial aggregation), so
    each task ships one counter per description it saw.  The total number of
    elements is one scalar, fetched first by a separate aggregation.  The
    counts reported are exact, which is within any tolerance asked of an
    estimate.
    """
    p = tender_products(current_tenders(store, ["products"])).filter(F.col("desc") != "")
    total = p.agg(F.count(F.lit(1))).first()[0]
    counts = p.groupBy("desc").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(float(total) * min_share))
