"""Spark jobs that ingest and curate public procurement tenders.

Daily exports list one spreadsheet row per product line of a tender, plus a
semicolon-separated budget file.  The jobs here filter those lines by
publication window and procurement category, normalize text and amounts,
join the budgets, roll the lines up into one nested record per tender, and
keep an append-only store in which the first record seen for a tender wins.

Every step is a plain function over DataFrames or Columns so that it can be
composed with ``DataFrame.transform`` and planned by Catalyst as one query.
"""

from tenderlake.config import TenderConfig

__all__ = ["TenderConfig"]
