"""DuckDB views of the tables, to run SQL versions of jobs on."""

from __future__ import annotations

import duckdb

TABLES = ("tender_lines", "tender_budgets", "tender_store", "fetch_runs", "export_files",
          "run_state", "portal_pages", "exchange_rates", "review_edits")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
