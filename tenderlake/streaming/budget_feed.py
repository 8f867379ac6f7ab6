"""The first budget announced for each tender, from a stream of budget files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.numbers import parse_budget
from tenderlake.operators.lines import first_non_null
from tenderlake.session import shared_dir
from tenderlake.sources.append_table import AppendTable
from tenderlake.streaming.exports import BUDGET_SCHEMA, in_export_order, landed_files, not_yet_seen, run_until_drained

FIRST_BUDGET_SCHEMA = "id string, first_file string, row_ord bigint, amount bigint, currency string"


def first_budgets(budgets: DataFrame) -> DataFrame:
    """Per id in these budget rows: earliest file and row, its amount, and that file's first currency."""
    rows = in_export_order(budgets.filter(F.col("id").isNotNull()))
    per_file = rows.groupBy("id", "source_file", "run_day").agg(
        F.min_by(F.struct("row_ord", "budget"), "row_ord").alias("first"),
        first_non_null("currency").alias("currency"))
    first = per_file.groupBy("id").agg(
        F.min_by(F.struct("source_file", "first", "currency"), F.struct("run_day", "source_file")).alias("f"))
    return first.select("id", F.col("f.source_file").alias("first_file"), F.col("f.first.row_ord").alias("row_ord"),
                        parse_budget("f.first.budget").alias("amount"), F.col("f.currency").alias("currency"))


def budget_handler(table: AppendTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = not_yet_seen(first_budgets(batch), table.read(batch.sparkSession, before=batch_id))
        table.append(new.checkpoint(), part=batch_id)
    return handle


def stream_budget_feed(spark: SparkSession, landing: str, table: AppendTable, checkpoint: str,
                       files_per_batch: int = 64) -> DataFrame:
    """Drain the landed budget files into the first-budget table and return it."""
    shared_dir(spark)
    run_until_drained(landed_files(spark, landing, BUDGET_SCHEMA, files_per_batch), budget_handler(table), checkpoint)
    return table.read(spark)
