"""Randomized checks of the parsers against plain-Python versions, and store identities."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers
from tenderlake.jobs import store as store_jobs
from tenderlake.operators import store as ops
from tenderlake.sources.tables import STORE, read_table

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
LAYOUTS = ((re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"), "%Y-%m-%d %H:%M:%S"),
           (re.compile(r"\d{4}-\d{2}-\d{2}"), "%Y-%m-%d"),
           (re.compile(r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}"), "%d-%m-%Y %H:%M"),
           (re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}"), "%d/%m/%Y %H:%M:%S"))


def budget_by_hand(text):
    if text is None:
        return 0
    s = text.replace(".", "").strip(" ")
    if not NUMBER.fullmatch(s):
        return 0
    try:
        value = int(Decimal(s))
    except (InvalidOperation, OverflowError):
        return 0
    return value if -2**63 <= value < 2**63 else 0


def quantity_by_hand(text):
    if text is None:
        return None
    s = text.strip(" ")
    return float(s) if NUMBER.fullmatch(s) else None


def timestamp_by_hand(text):
    if text is None:
        return None
    s = text.strip(" ")
    for rx, layout in LAYOUTS:
        if rx.fullmatch(s):
            try:
                return dt.datetime.strptime(s, layout)
            except ValueError:
                return None
    return None


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,5}(,[0-9]{2})?", fullmatch=True),
    st.from_regex(r" ?[+-]?[0-9]{0,6}\.?[0-9]{0,4}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True),
    st.text(alphabet="0123456789.,eE+- xNa", max_size=12))
date_text = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 1, 1)).map(lambda d: d.strftime("%d/%m/%Y 10:00:00")),
    st.from_regex(r" ?[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2} ?", fullmatch=True),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(alphabet="0123456789-/: ", max_size=20))

CHECKS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@CHECKS
@given(st.lists(amount_text, min_size=1, max_size=30))
def test_budget_parser_matches_hand_version(spark, values):
    assert evaluate(spark, values, numbers.parse_budget) == [budget_by_hand(v) for v in values]


@CHECKS
@given(st.lists(amount_text, min_size=1, max_size=30))
def test_quantity_parser_matches_hand_version(spark, values):
    assert evaluate(spark, values, numbers.parse_quantity) == [quantity_by_hand(v) for v in values]


@CHECKS
@given(st.lists(date_text, min_size=1, max_size=30))
def test_timestamp_parser_matches_hand_version(spark, values):
    assert evaluate(spark, values, dates.coerce_timestamp) == [timestamp_by_hand(v) for v in values]


def test_dedup_equals_store_minus_removed_records(spark, sf001):
    store = read_table(spark, sf001, STORE)
    kept = store_jobs.dedup_keep_oldest(spark, sf001)
    removed = ops.removed_per_id(store).agg(F.sum("removed")).first()[0]
    assert kept.count() == store.count() - removed
    groups = ops.duplicate_groups(store).select(F.col("record_ids")[0].alias("record_id"))
    assert groups.join(kept, "record_id", "left_anti").count() == 0
    assert store.exceptAll(kept).join(groups, "record_id", "left_semi").count() == 0
