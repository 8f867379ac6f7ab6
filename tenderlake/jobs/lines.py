"""Jobs over the export lines and budget rows of a tables folder.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected to the driver.  The default
publication window of the line jobs is March 2026, ``[03-01 00:00, 03-31 00:00]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.config import TenderConfig
from tenderlake.functions.dates import coerce_timestamp, ts_literal
from tenderlake.functions.ids import has_category_code
from tenderlake.functions import numbers, text
from tenderlake.operators import lines as ops
from tenderlake.operators import profiles
from tenderlake.plans.build import build_tenders as build_plan
from tenderlake.session import WorkTables, new_work_dir, shared_dir
from tenderlake.sources.tables import BUDGETS, LINES, read_table

WINDOW_START = "2026-03-01 00:00"
WINDOW_END = "2026-03-31 00:00"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def _budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BUDGETS)


def build_tenders(spark: SparkSession, tables_dir: str, start: str = WINDOW_START, end: str = WINDOW_END,
                  config: TenderConfig = TenderConfig()) -> DataFrame:
    """Nested tender records per export and id for a publication window (default March 2026)."""
    return build_plan(_lines(spark, tables_dir), _budgets(spark, tables_dir),
                      ts_literal(start), ts_literal(end), config)


def order_by_id(spark: SparkSession, tables_dir: str, start: str = WINDOW_START,
                end: str = WINDOW_END) -> DataFrame:
    """The March 2026 tender records sorted by id, then export.

    The records are checkpointed first: a global sort samples its input to
    choose range boundaries, and the sample then reads the materialized
    tenders instead of running the build a second time.
    """
    shared_dir(spark)
    return ops.order_by_id(build_tenders(spark, tables_dir, start, end).checkpoint(), "export")


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines without the columns the tender record never uses."""
    return ops.drop_unused_columns(_lines(spark, tables_dir))


def filter_publish_window(spark: SparkSession, tables_dir: str, start: str = WINDOW_START,
                          end: str = WINDOW_END) -> DataFrame:
    """Lines published inside a window (default March 2026), with their parsed publication time."""
    lines = _lines(spark, tables_dir).select(
        "source_file", "row_ord", "id", coerce_timestamp("publishDate").alias("pub_ts"))
    return ops.filter_publish_window(lines, ts_literal(start), ts_literal(end))


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose tender id carries an accepted category code."""
    return ops.filter_categories(_lines(spark, tables_dir).select("source_file", "row_ord", "id"))


def count_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw product descriptions per tender and export."""
    return ops.count_distinct_products(_lines(spark, tables_dir))


def flag_oversized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product count per tender and export, flagged above the threshold."""
    counts = ops.count_distinct_products(_lines(spark, tables_dir), name="prod_count")
    return ops.flag_oversized(counts).select("source_file", "id", "prod_count", "filtered_out")


def attach_product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with an id, carrying its tender's distinct product count."""
    lines = _lines(spark, tables_dir).select("source_file", "row_ord", "id", "desc")
    return ops.attach_product_count(lines).select("source_file", "row_ord", "id", "prod_count")


def enrich_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left-joined to the rows of their paired budget file."""
    lines = _lines(spark, tables_dir).select("source_file", "row_ord", "id")
    return ops.enrich_budget(lines, _budgets(spark, tables_dir)).select(
        "source_file", "row_ord", "id", "budget_row_ord", "currency", "budget")


def nest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered product lists per tender and export, raw text."""
    return ops.nest_products(_lines(spark, tables_dir))


def first_non_null_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-null value per column, tender and export."""
    cols = ["name", "organism", "region", "publishDate", "closeDate", "desc", "unit", "qty"]
    return ops.first_non_null_rollup(_lines(spark, tables_dir), cols)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized product description of every line."""
    return _lines(spark, tables_dir).select("source_file", "row_ord", text.normalize_text("desc").alias("norm_desc"))


def normalize_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text fields of every line, normalized."""
    cols = ["source_file", "row_ord", "name", "organism", "region", "desc", "unit"]
    return ops.normalize_text_columns(_lines(spark, tables_dir).select(*cols))


def parse_line_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication and closing times of every line; unparsed values are null."""
    return _lines(spark, tables_dir).select(
        "source_file", "row_ord", coerce_timestamp("publishDate").alias("pub_ts"),
        coerce_timestamp("closeDate").alias("close_ts"))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric quantity of every line; unreadable values are null."""
    return _lines(spark, tables_dir).select("source_file", "row_ord", numbers.parse_quantity("qty").alias("qty_num"))


def parse_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole amount of every budget row; unreadable values are 0."""
    return _budgets(spark, tables_dir).select("source_file", "row_ord", numbers.parse_budget("budget").alias("amount"))


def empty_batch_guard(spark: SparkSession, tables_dir: str, start: str = WINDOW_START,
                      end: str = WINDOW_END) -> DataFrame:
    """Per export: whether any line survives the category and window filters (default March 2026)."""
    cfg = TenderConfig()
    pub = coerce_timestamp("publishDate", cfg.date_formats)
    inside = pub.between(ts_literal(start), ts_literal(end))
    passes = F.coalesce(has_category_code("id", cfg.codes) & inside, F.lit(False))
    return _lines(spark, tables_dir).groupBy("source_file").agg(F.bool_or(passes).alias("nonempty"))


def export_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: rows, repeats, tenders, publication range and unparsed dates."""
    return profiles.export_profile(_lines(spark, tables_dir))


def screen_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of exports to hold back, and return how readable each export's columns are."""
    work = WorkTables(spark, "screened-exports")
    screened = work.save(profiles.screen_exports(_lines(spark, tables_dir)), "columns")
    work.save(screened.filter("broken").select("source_file").distinct(), "held_back")
    return screened


def repeated_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows that occur more than once."""
    return profiles.repeated_line_rows(_lines(spark, tables_dir))


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real nulls and null-like tokens per line column."""
    return profiles.null_token_profile(_lines(spark, tables_dir))


def category_code_of_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category code, year and acceptance of every tender id."""
    return profiles.category_code_of_id(_lines(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str, lag_days: int = 1) -> DataFrame:
    """Tenders first exported more than ``lag_days`` (default one day) after their publication day."""
    return profiles.late_lines(_lines(spark, tables_dir), lag_days=lag_days)


def tender_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header changes of tenders listed in several exports."""
    return profiles.tender_versions(_lines(spark, tables_dir))


def amendment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until an export changed a tender's closing date, per buyer."""
    return profiles.amendment_lag(_lines(spark, tables_dir))


def orphan_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget rows for tenders that no export lists."""
    return profiles.orphan_budgets(_budgets(spark, tables_dir), _lines(spark, tables_dir))


def budget_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders with several rows in one budget file."""
    return profiles.budget_conflicts(_budgets(spark, tables_dir))


def export_run_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export archive and budget file of every run folder."""
    return profiles.export_run_pairing(_lines(spark, tables_dir), _budgets(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted and quarantined lines as two tables in one pass; return the quarantine.

    The distinct lines are tagged once and written partitioned by status, so
    ``status=accepted`` and ``status=quarantine`` are the two tables.
    """
    tagged = (profiles.distinct_lines(_lines(spark, tables_dir))
              .withColumn("reason", profiles.quarantine_reason())
              .withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted"))
                          .otherwise(F.lit("quarantine"))))
    out = new_work_dir(spark, "quarantine")
    tagged.write.partitionBy("status").parquet(out)
    # The declared schema also reads a folder without any such row.
    return (spark.read.schema(tagged.schema).parquet(out).filter(F.col("status") == "quarantine")
            .select("source_file", "row_ord", "reason"))
