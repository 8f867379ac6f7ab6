"""Reading the ingestion tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the ingestion workload, as stored in a tables folder.
LINES = "tender_lines"
BUDGETS = "tender_budgets"
STORE = "tender_store"
FETCH_RUNS = "fetch_runs"
EXPORT_FILES = "export_files"
RUN_STATE = "run_state"
PORTAL_PAGES = "portal_pages"
REVIEW_EDITS = "review_edits"
EXCHANGE_RATES = "exchange_rates"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
