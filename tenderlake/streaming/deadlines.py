"""Alerts for selected tenders whose closing date moves, from the export stream.

The alert table is the state: a tender's known closing date is that of its
latest alert, or the stored one before any.  A replayed batch sees only the
alerts of earlier batches and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.config import DATE_FORMATS
from tenderlake.functions.dates import coerce_timestamp
from tenderlake.operators.store import current_tenders
from tenderlake.session import shared_dir
from tenderlake.sources.append_table import AppendTable
from tenderlake.streaming.exports import LINE_SCHEMA, in_export_order, landed_files, run_until_drained

DEADLINE_SCHEMA = "id string, source_file string, old_close timestamp_ntz, new_close timestamp_ntz"


def moved_deadlines(lines: DataFrame, watched: DataFrame, alerts: DataFrame,
                    formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Each change of a watched tender's closing date in these exports, by run day, then path.

    ``watched`` has ``id`` and the stored ``closeDate``; ``alerts`` are the
    earlier ones.  An export's date is the first that parses; exports without
    one change nothing.
    """
    latest = in_export_order(alerts).groupBy("id").agg(
        F.max_by("new_close", F.struct("run_day", "source_file")).alias("alerted"))
    # Both sides grow with the store and the alerts, so neither is broadcast.
    known = watched.join(latest.hint("merge"), "id", "left").select("id", F.coalesce("alerted", "closeDate").alias("known"))
    closes = (lines.select("id", "source_file", "row_ord", coerce_timestamp("closeDate", formats).alias("new_close"))
              .filter(F.col("new_close").isNotNull()).join(known.hint("merge"), "id")
              .groupBy("id", "source_file").agg(F.min_by("new_close", "row_ord").alias("new_close"), F.first("known").alias("known")))
    before = F.lag("new_close").over(Window.partitionBy("id").orderBy("run_day", "source_file"))
    return (in_export_order(closes).withColumn("old_close", F.coalesce(before, "known"))
            .filter(~F.col("old_close").eqNullSafe(F.col("new_close"))).select("id", "source_file", "old_close", "new_close"))


def stream_deadline_alerts(spark: SparkSession, landing: str, store: DataFrame, alerts: AppendTable, checkpoint: str,
                           files_per_batch: int = 64) -> DataFrame:
    """Drain the landed exports into the alert table and return the whole alert table."""
    shared_dir(spark)
    watched = current_tenders(store, ["closeDate", "selected"]).filter("selected").select("id", "closeDate")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = alerts.read(batch.sparkSession, before=batch_id)
        alerts.append(moved_deadlines(batch, watched, earlier).checkpoint(), part=batch_id)

    run_until_drained(landed_files(spark, landing, LINE_SCHEMA, files_per_batch), handle, checkpoint)
    return alerts.read(spark)
