"""First-sighting alerts for tenders of accepted categories in the export stream.

State is the alert table itself: a batch's candidates are anti-joined with
the alerts already written by earlier batches, so an id alerts once over all
time, however many later exports list it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.config import CATEGORY_CODES
from tenderlake.functions.ids import has_category_code
from tenderlake.functions.text import normalize_text
from tenderlake.session import shared_dir
from tenderlake.sources.append_table import AppendTable
from tenderlake.streaming.exports import LINE_SCHEMA, in_export_order, landed_files, not_yet_seen, run_until_drained

ALERT_SCHEMA = "id string, first_file string, organism string"


def first_sightings(lines: DataFrame, codes: tuple[str, ...] = CATEGORY_CODES) -> DataFrame:
    """Per accepted id in these lines: its earliest file (run day, path) and that file's first organism."""
    accepted = in_export_order(lines.filter(F.col("id").isNotNull() & has_category_code("id", codes)))
    per_file = (accepted.groupBy("id", "source_file", "run_day")
                .agg(F.min_by("organism", "row_ord").alias("organism")))
    first = per_file.groupBy("id").agg(
        F.min_by(F.struct("source_file", "organism"), F.struct("run_day", "source_file")).alias("f"))
    return first.select("id", F.col("f.source_file").alias("first_file"),
                        normalize_text("f.organism").alias("organism"))


def alert_handler(alerts: AppendTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = not_yet_seen(first_sightings(batch), alerts.read(spark, before=batch_id))
        alerts.append(new.checkpoint(), part=batch_id)
    return handle


def stream_new_tender_alerts(spark: SparkSession, landing: str, alerts: AppendTable, checkpoint: str,
                             files_per_batch: int = 64) -> DataFrame:
    """Drain the landed exports into the alert table and return the whole alert table."""
    shared_dir(spark)
    run_until_drained(landed_files(spark, landing, LINE_SCHEMA, files_per_batch), alert_handler(alerts), checkpoint)
    return alerts.read(spark)
