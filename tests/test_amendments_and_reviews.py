"""Closing-date amendments and reviewer output, worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from tenderlake.jobs import lines as line_jobs
from tenderlake.jobs import store as store_jobs
from tenderlake.operators.reports import reviewer_throughput
from tenderlake.sources.tables import LINES, REVIEW_EDITS, read_table


def test_reviewer_throughput(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)

    rows = [(1, 7, "ana", at(1, 9)), (2, 7, "ana", at(1, 9)), (3, 8, "ana", at(1, 12)), (4, 8, None, at(1, 10)), (5, 7, "ana", at(2, 9))]
    edits = spark.createDataFrame(rows, "edit_id long, record_id long, reviewer string, edited_at timestamp_ntz")
    got = {(r["reviewer"], r["day"].day): tuple(r)[2:] for r in reviewer_throughput(edits).collect()}
    assert got == {("ana", 1): (3, 2, 1, at(1, 9), at(1, 12)), (None, 1): (1, 1, 1, at(1, 10), at(1, 10)),
                   ("ana", 2): (1, 1, 0, at(2, 9), at(2, 9))}


def test_totals_over_the_tables(spark, sf001):
    edits, output = read_table(spark, sf001, REVIEW_EDITS), store_jobs.reviewer_throughput(spark, sf001)
    total = output.groupBy().sum("edits", "first_reviews").first()
    assert tuple(total) == (edits.count(), edits.select("record_id").distinct().count())
    tenders = line_jobs.amendment_lag(spark, sf001).groupBy().sum("tenders").first()[0]
    assert tenders == read_table(spark, sf001, LINES).filter("id is not null").select("id").distinct().count()
