"""Scalar column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenderlake.functions import dates, ids, numbers, text
from tenderlake.operators.lines import normalize_text_columns


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text_examples(spark):
    values = ["  ÑANDÚ  Straße ", " \t\n ", None, "5 €", "Ärger im\x1cBüro", "Nº 3  ÆON", ""]
    got = one_column(spark, values, text.normalize_text)
    assert got == ["nandu strasse", "", "", "5 EUR", "arger im buro", "no 3 aeon", ""]


def test_normalize_text_laws(spark):
    values = ["  Señal  de  TRÁNSITO ", "Œuvre ½ €", "x y", "naïve café"]
    once = one_column(spark, values, text.normalize_text)
    twice = one_column(spark, once, text.normalize_text)
    assert [t.lower() for t in twice] == [t.lower() for t in once]
    for t in once:
        assert t.isascii() and t == t.strip() and "  " not in t


def test_other_scripts_become_readable(spark):
    values = ["Борис Щукин", "Ελλάδα – Αθήνα", "თბილისი", "Հայաստան", "カタカナ ひらがな", "שלום", "Łódź 🙂 ½ ﬁ", "объём"]
    got = one_column(spark, values, text.normalize_text)
    assert got == ["boris shchukin", "ellada - athena", "tbilisi", "hayastan", "katakana hiragana", "shlvm", "lodz", "obiom"]


def test_second_lowering_only_where_asked(spark):
    df = spark.createDataFrame([("5 €", "5 €", "5 €", "5 €", "5 €")], "name string, organism string, region string, desc string, unit string")
    row = normalize_text_columns(df).first()
    assert (row["name"], row["desc"], row["unit"], row["organism"]) == ("5 eur", "5 eur", "5 EUR", "5 EUR")


@pytest.mark.parametrize("raw,amount", [
    ("1.500.000", 1500000), ("1.500", 1500), ("12.5", 125), ("-5.000", -5000), ("1e3", 1000),
    ("0.5e6", 5000000), (" 42 ", 42), ("1.234,56", 0), ("No publicado", 0), ("", 0), (None, 0),
    ("inf", 0), ("NaN", 0), ("99999999999999999999", 0), ("9223372036854775807", 9223372036854775807),
    ("125e-1", 12), ("-7.9e0", -79), ("0x10", 0), ("1_000", 0),
])
def test_parse_budget(spark, raw, amount):
    assert one_column(spark, [raw], numbers.parse_budget) == [amount]


@pytest.mark.parametrize("raw,qty", [
    ("1.000", 1.0), ("2,5", None), ("nan", None), (" 3 ", 3.0), ("-", None), ("1e2", 100.0),
    ("N/A", None), ("", None), (None, None), ("-0.25", -0.25), ("Infinity", None), ("1.5d", None),
])
def test_parse_quantity(spark, raw, qty):
    assert one_column(spark, [raw], numbers.parse_quantity) == [qty]


@pytest.mark.parametrize("raw,ts", [
    ("2026-03-01 10:20:30", dt.datetime(2026, 3, 1, 10, 20, 30)),
    ("2026-03-01", dt.datetime(2026, 3, 1)),
    ("05-03-2026 18:26", dt.datetime(2026, 3, 5, 18, 26)),
    ("05/03/2026 18:26:07", dt.datetime(2026, 3, 5, 18, 26, 7)),
    ("  2026-03-01 ", dt.datetime(2026, 3, 1)),
    ("31/02/2026 10:00:00", None), ("2026-02-30", None), ("2026-03-01 24:00:00", None),
    ("2026-03-01 10:00:60", None), ("sin fecha", None), ("", None), (None, None), ("2026-3-1", None),
    ("2026-03-01T10:00:00", None),
])
def test_coerce_timestamp(spark, raw, ts):
    assert one_column(spark, [raw], dates.coerce_timestamp) == [ts]


def test_default_window_start_mondays_reach_back_four_days(spark):
    days = [dt.date(2026, 6, 29), dt.date(2026, 6, 30), dt.date(2026, 3, 2)]
    got = one_column(spark, days, dates.default_window_start, "date")
    assert got == [dt.datetime(2026, 6, 25), dt.datetime(2026, 6, 29), dt.datetime(2026, 2, 26)]


def test_saved_day_and_run_day(spark):
    got = one_column(spark, ["2026-06-20 17:00:00", "2026-06-20", "basura", None, " 2026-07-04 "], dates.saved_day)
    assert got == [dt.date(2026, 6, 20), dt.date(2026, 6, 20), None, None, dt.date(2026, 7, 4)]
    paths = ["landing/feed=a/run_date=2026-01-05/x.zip", "landing/x.zip", "run_date=2026-02-31/x"]
    assert one_column(spark, paths, dates.run_day_of_path) == [dt.date(2026, 1, 5), None, None]


def test_category_codes(spark):
    rows = spark.createDataFrame([(i,) for i in ["1234-15-L126", "CO77-6-LS26", "7000-7-le26", "abc", "x-26", None]],
                                 "id string")
    got = rows.select(ids.category_code_raw("id"), ids.category_code("id"), ids.id_year("id"),
                      ids.has_category_code("id")).collect()
    assert [tuple(r) for r in got] == [
        ("L1", "L1", 2026, True), ("LS", "LS", 2026, True), ("le", "LE", 2026, False),
        (None, None, None, False), (None, None, None, False), (None, None, None, None)]


def test_links_and_pairing(spark):
    df = spark.createDataFrame([("a-1-LE26", "https://p/x?idlicitacion=a-1-LE26"), ("b", "https://p/x?id=c")],
                               "id string, link string")
    assert [r[0] for r in df.select(ids.link_matches_id("link", "id")).collect()] == [True, False]
    assert one_column(spark, ["d/f.zip"], ids.budget_file_of) == ["d/f.csv"]
    assert one_column(spark, ["d/f.csv", "d/f.txt"], ids.export_of_budget_file) == ["d/f.zip", None]


def test_report_code_strips_two_final_characters(spark):
    got = one_column(spark, ["1234-15-L126", "CO77-6-LS26", "x-le26", "abc", "a-b", "a-"], ids.report_code)
    assert got == ["L1", "LS", "LE", "A", "", ""]


def test_year_zero_is_not_a_date(spark):
    assert one_column(spark, ["0000-01-01", "0001-01-01"], dates.coerce_timestamp) == [None, dt.datetime(1, 1, 1)]


def test_transliteration_table_maps_into_ascii(spark):
    src, dst, multi = text.transliteration()
    assert dst.isascii() and all(t.isascii() for _, t in multi)
    assert len(src) >= len(dst) and len(set(src)) == len(src)
    chars = "".join(chr(cp) for cp in range(0x00A0, 0x0180))
    got = one_column(spark, [chars, chars.upper()], text.normalize_text)
    assert all(g.isascii() for g in got)
    assert one_column(spark, ["Ñandú ÇÃO ø ł İ"], text.normalize_text) == ["nandu cao o l i"]
