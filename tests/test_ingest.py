"""Windows, watermarks, download selection and the incremental store load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from tenderlake.sources.manifests import latest_complete_file
from tenderlake.sources.tables import BUDGETS, FETCH_RUNS, LINES, RUN_STATE, STORE, read_table

RUNS = "run_id long, feed string, run_date string, started_at timestamp_ntz"
STATE = "feed string, last_run_date string, ingest_seq long, written_at timestamp_ntz"


def at(day, h=8):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=h)


def test_latest_complete_file(spark):
    runs = spark.createDataFrame([(1, "f", "2026-01-10", dt.datetime(2026, 1, 10, 0, 0, 10)),
                                  (2, "f", "2026-01-11", dt.datetime(2026, 1, 11, 0, 0, 10))], RUNS)

    def t(day, s):
        return dt.datetime(2026, 1, day, 0, 0, s)
    files = spark.createDataFrame([
        (1, "f", "a.zip", t(10, 5)), (1, "f", "b.zip", t(10, 11)), (1, "f", "c.zip", t(10, 12)),
        (1, "f", "c2.zip", t(10, 12)), (1, "f", "old.part", t(10, 3)), (1, "f", "x.ZIP", t(10, 20)),
        (2, "f", "c.zip", t(11, 12)), (2, "f", "d.crdownload", t(11, 13))],
        "run_id long, feed string, path string, mtime timestamp_ntz")
    got = [(r["run_id"], r["path"]) for r in latest_complete_file(files, runs, ".zip").collect()]
    assert got == [(1, "c2.zip")]


def daily_tables(spark, sf001, folder, export="landing/feed=a/run_date=2026-03-03/x.zip"):
    """Small made-up tables: run 1 has a finished export, run 2 (later) one that is still downloading."""
    def write(name, rows):
        like = read_table(spark, sf001, name)
        blank = dict.fromkeys(like.columns)
        spark.createDataFrame([tuple((blank | r).values()) for r in rows], like.schema).write.parquet(f"{folder}/{name}.parquet")

    write(LINES, [{"source_file": export, "row_ord": n, "id": f"1-{n}-LE26", "publishDate": "2026-03-02 10:00:00"} for n in (9, 10, 11)])
    write(BUDGETS, [])
    write(STORE, [{"record_id": 1, "ingest_seq": 1, "id": "1-9-LE26"}])
    write(RUN_STATE, [{"feed": "a", "last_run_date": "2026-03-09", "ingest_seq": 1, "written_at": at("2026-03-09")}])
    write(FETCH_RUNS, [{"run_id": 1, "feed": "a", "run_date": "2026-03-03", "started_at": at("2026-03-03")},
                       {"run_id": 2, "feed": "a", "run_date": "2026-03-04", "started_at": at("2026-03-04")}])
    write("export_files", [{"run_id": 1, "feed": "a", "path": "x.zip", "mtime": at("2026-03-03", 9), "size_bytes": 5},
                           {"run_id": 2, "feed": "a", "path": "y.zip.crdownload", "mtime": at("2026-03-04", 9), "size_bytes": 5}])
    return str(folder)
