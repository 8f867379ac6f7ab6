"""Operators over export lines: projections, filters, per-tender rollups and joins.

Lines carry ``source_file`` (the export) and ``row_ord`` (the sheet row), so
every "first" and every list follows sheet order explicitly; nothing relies
on the order in which Spark happens to see rows.  Exact repeats of a sheet
row share ``(source_file, row_ord)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.config import CATEGORY_CODES, DATE_FORMATS, OVERSIZE_THRESHOLD, UNUSED_LINE_COLUMNS
from tenderlake.functions.dates import coerce_timestamp
from tenderlake.functions.ids import budget_file_of, has_category_code
from tenderlake.functions.numbers import parse_quantity
from tenderlake.functions.text import normalize_text

FILE_KEY = ("source_file", "id")

PRODUCT_TYPE = "array<struct<desc:string,qty:double,unit:string>>"


def drop_unused_columns(lines: DataFrame, names: Iterable[str] = UNUSED_LINE_COLUMNS) -> DataFrame:
    """Drop columns the tender record never uses; absent names are ignored."""
    return lines.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename headers to field names; names absent from the frame are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def with_parsed_dates(lines: DataFrame, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Add ``pub_ts`` and ``close_ts`` parsed from ``publishDate`` and ``closeDate``."""
    return lines.withColumns({
        "pub_ts": coerce_timestamp("publishDate", formats),
        "close_ts": coerce_timestamp("closeDate", formats),
    })


def filter_publish_window(lines: DataFrame, start: Column, end: Column, col: str = "pub_ts") -> DataFrame:
    """Keep lines with ``start <= col <= end`` on full timestamps; nulls drop out."""
    return lines.filter(F.col(col).between(start, end))


def filter_categories(lines: DataFrame, codes: tuple[str, ...] = CATEGORY_CODES, col: str = "id") -> DataFrame:
    """Keep lines whose id contains an accepted code, case-sensitively; null ids drop out."""
    return lines.filter(has_category_code(col, codes))


def count_distinct_products(lines: DataFrame, keys: tuple[str, ...] = FILE_KEY, col: str = "desc",
                            name: str = "n_products") -> DataFrame:
    """Distinct non-null raw descriptions per tender and export (exact text)."""
    return (lines.filter(F.col("id").isNotNull())
            .groupBy(*keys).agg(F.count_distinct(col).alias(name)))


def flag_oversized(df: DataFrame, threshold: int = OVERSIZE_THRESHOLD, col: str = "prod_count") -> DataFrame:
    """Set ``filtered_out`` when the product count exceeds the threshold; rows are kept."""
    return df.withColumn("filtered_out", F.col(col) > F.lit(threshold))


def attach_product_count(lines: DataFrame, keys: tuple[str, ...] = FILE_KEY) -> DataFrame:
    """Inner-join each tender's distinct product count back onto its lines (no row lost or added)."""
    counts = count_distinct_products(lines, keys, name="prod_count")
    return lines.filter(F.col("id").isNotNull()).join(counts, list(keys), "inner")


def enrich_budget(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Left-join budget rows of the paired budget file by id.

    A line matches the budget rows whose file is its export path with ``.csv``
    instead of ``.zip`` and whose id equals its id.  Repeated budget ids
    multiply the line; null ids never match.  The budget side is not
    broadcast by hand: it grows with the exports, so AQE chooses.
    """
    b = budgets.select(
        F.col("source_file").alias("budget_file"), F.col("id").alias("budget_id"),
        F.col("row_ord").alias("budget_row_ord"), "currency", "budget")
    left = lines.withColumn("budget_file", budget_file_of("source_file"))
    cond = (left["budget_file"] == b["budget_file"]) & (left["id"] == b["budget_id"])
    return left.join(b, cond, "left").drop("budget_file", "budget_id")


def products_in_order(entries: Column) -> Column:
    """Turn a set of ``struct(row_ord, desc, qty, unit)`` into the list in sheet order.

    The set removes exact repeats of a sheet row (equal ``row_ord`` means an
    equal row); sorting on ``row_ord`` restores sheet order.
    """
    ordered = F.sort_array(entries)
    return F.transform(ordered, lambda p: F.struct(
        p["desc"].alias("desc"), p["qty"].alias("qty"), p["unit"].alias("unit")))


def nest_products(lines: DataFrame, keys: tuple[str, ...] = FILE_KEY) -> DataFrame:
    """Per tender and export: ordered list of (desc, qty, unit), raw text, repeats of a sheet row once."""
    entry = F.struct(F.col("row_ord"), F.col("desc"), parse_quantity("qty").alias("qty"), F.col("unit"))
    return (lines.filter(F.col("id").isNotNull())
            .groupBy(*keys)
            .agg(products_in_order(F.collect_set(entry)).alias("products")))


def first_non_null(col: str, order: str = "row_ord") -> Column:
    """Value of ``col`` on the line with the smallest order among lines where it is non-null."""
    c = F.col(col)
    return F.min_by(c, F.when(c.isNotNull(), F.col(order)))


def first_non_null_rollup(lines: DataFrame, cols: Iterable[str], keys: tuple[str, ...] = FILE_KEY) -> DataFrame:
    """One row per tender and export with the first non-null value of each column, chosen per column."""
    return (lines.filter(F.col("id").isNotNull())
            .groupBy(*keys).agg(*[first_non_null(c).alias(c) for c in cols]))


NORMALIZED_FIELDS = ("name", "organism", "region", "desc", "unit")
LOWERED_TWICE = ("name", "desc")


def normalize_text_columns(df: DataFrame, cols: Iterable[str] = NORMALIZED_FIELDS,
                           twice: Iterable[str] = LOWERED_TWICE) -> DataFrame:
    """Normalize text columns; those in ``twice`` are lower-cased again after transliteration."""
    twice = set(twice)
    out = {}
    for c in cols:
        n = normalize_text(c)
        out[c] = F.lower(n) if c in twice else n
    return df.withColumns(out)


def add_review_defaults(df: DataFrame) -> DataFrame:
    """Reviewer fields at ingest: no observation and not selected."""
    return df.withColumns({"control_lic_obs": F.lit(""), "selected": F.lit(False)})


def attach_products(headers: DataFrame, products: DataFrame, key: str | list[str]) -> DataFrame:
    """One-to-one left join of nested product lists onto tender headers."""
    return headers.join(products, key, "left")


def order_by_id(tenders: DataFrame, *then: str) -> DataFrame:
    """Sort tender records by id (binary string order), then by the given columns."""
    return tenders.orderBy(F.col("id").asc(), *[F.col(c).asc() for c in then])
