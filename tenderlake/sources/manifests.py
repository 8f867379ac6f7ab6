"""Choosing the finished export among the files of a download folder.

A run's download folder may hold leftovers of earlier runs, several complete
files and partial downloads.  Only files modified at or after the run started
count; while any of them is still a partial download the run yields nothing,
otherwise its newest file with the wanted suffix wins (ties: largest path).
One aggregation per run, no sort of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.config import PARTIAL_SUFFIXES


def latest_complete_file(files: DataFrame, runs: DataFrame, suffix: str = ".zip",
                         partial: tuple[str, ...] = PARTIAL_SUFFIXES) -> DataFrame:
    """Per run: ``run_id, feed, path, mtime`` of its newest complete file, if any and none is pending."""
    counted = (files.join(runs.select("run_id", "started_at"), "run_id")
               .filter(F.col("mtime") >= F.col("started_at")))
    is_partial = None
    for p in partial:
        term = F.col("path").endswith(p)
        is_partial = term if is_partial is None else (is_partial | term)
    wanted = F.col("path").endswith(suffix)
    best = F.max_by(F.when(wanted, F.struct("path", "mtime")), F.when(wanted, F.struct("mtime", "path")))
    per_run = counted.groupBy("run_id", "feed").agg(F.bool_or(is_partial).alias("pending"), best.alias("best"))
    return (per_run.filter(~F.col("pending") & F.col("best").isNotNull())
            .select("run_id", "feed", F.col("best.path").alias("path"), F.col("best.mtime").alias("mtime")))


def download_status(files: DataFrame, runs: DataFrame, suffix: str = ".zip",
                    partial: tuple[str, ...] = PARTIAL_SUFFIXES) -> DataFrame:
    """Per run: ``pending`` (a counted partial download exists) and ``finished`` (a counted file has the suffix)."""
    counted = (files.join(runs.select("run_id", "started_at"), "run_id")
               .filter(F.col("mtime") >= F.col("started_at")))
    is_partial = None
    for p in partial:
        term = F.col("path").endswith(p)
        is_partial = term if is_partial is None else (is_partial | term)
    per_run = counted.groupBy("run_id").agg(F.bool_or(is_partial).alias("pending"),
                                            F.bool_or(F.col("path").endswith(suffix)).alias("finished"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("pending", F.lit(False)).alias("pending"),
                    F.coalesce("finished", F.lit(False)).alias("finished")))
