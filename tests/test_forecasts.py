"""Estimated budgets and forecast demand, on tenders made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tenderlake.jobs import store as jobs
from tenderlake.operators.forecast import estimate_missing_budgets, forecast_product_demand

TENDER = ("record_id long, ingest_seq long, id string, organism string, region string, publishDate timestamp_ntz, budget long, "
          "currency string, products array<struct<desc:string,qty:double,unit:string>>")
RATES = "rate_id long, currency string, rate_date string, pesos double, published_at timestamp_ntz"
START = dt.datetime(2026, 1, 5, 9)


def tender(n, organism="o", region="r", day=0, budget=0, currency="CLP", descs=(), code="LE"):
    return (n, 1, f"1-{n}-{code}26", organism, region, START + dt.timedelta(days=day), budget, currency, [(d, 1.0, "un") for d in descs])


@pytest.mark.parametrize("trait", ["organism", "region", "code", "product"])
def test_estimates_follow_the_one_trait_that_sets_the_budget(spark, trait):
    rng, rows, want = np.random.default_rng(7), [], {}
    for n in range(900):
        pick = {"organism": int(rng.integers(4)), "region": int(rng.integers(3)), "code": int(rng.integers(2)), "product": int(rng.integers(2))}
        amount = 100_000 * 7 ** pick[trait]
        code = ("LE", "LP")[pick["code"]]
        descs = ["escoba", f"raro {n}"] if pick["product"] else [f"raro {n}", None]
        dollars = n % 5 == 0
        announced = n % 3 > 0
        rows.append(tender(n, f"o{pick['organism']}", f"r{pick['region']}", 0, (amount // 1000 if dollars else amount) * announced,
                           " usd" if dollars else "CLP", descs, code))
        if not announced:
            want[f"1-{n}-{code}26"] = amount
    rates = spark.createDataFrame([(1, "USD", "2026-01-01", 1000.0, START)], RATES)
    got = {r["id"]: r["pesos"] for r in estimate_missing_budgets(spark.createDataFrame(rows, TENDER), rates).collect()}
    assert set(got) == set(want)
    assert all(got[i] == pytest.approx(want[i], rel=1e-6) for i in want)


def test_unpriced_tenders_are_estimated_and_null_without_any_example(spark):
    rates = spark.createDataFrame([], RATES)
    unpriced = [tender(1, budget=5, currency="USD"), tender(2, budget=None, currency=None), tender(3, organism=None, budget=-4)]
    assert {r["pesos"] for r in estimate_missing_budgets(spark.createDataFrame(unpriced, TENDER), rates).collect()} == {None}
    one = spark.createDataFrame([*unpriced, tender(4, budget=700)], TENDER)
    got = {r["id"]: round(r["pesos"]) for r in estimate_missing_budgets(one, rates).collect()}
    assert got == {f"1-{n}-LE26": 700 for n in (1, 2, 3)}
    assert estimate_missing_budgets(spark.createDataFrame([], TENDER), rates).count() == 0


def forecast(spark, counts):
    """Forecasts by product for daily ``counts`` of each; one tender asks for one product."""
    rows = [(d, product) for product, days in counts.items() for d, n in enumerate(days) for _ in range(n)]
    store = spark.createDataFrame([tender(n, day=d, descs=[p, p, "", None]) for n, (d, p) in enumerate(rows)], TENDER)
    found = {}
    for r in forecast_product_demand(store).orderBy("desc", "day").collect():
        found.setdefault(r["desc"], []).append((r["day"], r["expected"]))
    return found


def test_forecasts_continue_weekly_growth_and_steady_levels(spark):
    days, rng = 87, np.random.default_rng(3)
    base = [3, 0, 5, 1, 0, 2, 4]
    growing = {f"crece {c}": [base[d % 7] + c * (d // 7) for d in range(days + 28)] for c in (0, 1, 2)}
    steady = {f"estable {i}": rng.poisson(20, days).tolist() for i in range(5)}
    found = forecast(spark, {p: n[:days] for p, n in growing.items()} | steady)
    assert set(found) == set(growing) | set(steady)
    last = START.date() + dt.timedelta(days=days - 1)
    for product, ahead in found.items():
        assert [d for d, _ in ahead] == [last + dt.timedelta(days=i) for i in range(1, 29)]
        values = [v for _, v in ahead]
        if product in growing:
            assert values == pytest.approx(growing[product][days:], abs=1e-6)
        else:
            assert np.mean(values) == pytest.approx(20, rel=0.25)


def test_forecasts_equal_a_least_squares_fit(spark):
    days = 24
    counts = np.random.default_rng(5).integers(0, 4, days)
    counts[[0, -1]] = 1
    got = [v for _, v in forecast(spark, {"papel": counts.tolist()})["papel"]]

    def design(back):
        return np.array([[float(b % 7 == s) for s in range(7)] + [b // 7] for b in back])
    fit = np.linalg.lstsq(design(range(days - 1, -1, -1)), counts, rcond=None)[0]
    assert got == pytest.approx(np.maximum(design(range(-1, -29, -1)) @ fit, 0), abs=1e-9)


def test_short_and_empty_histories(spark):
    assert [v for _, v in forecast(spark, {"papel": [2, 4]})["papel"]][:7] == [3, 3, 3, 3, 3, 2, 4]
    assert forecast_product_demand(spark.createDataFrame([], TENDER)).count() == 0


def test_jobs_over_the_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert jobs.estimate_missing_budgets(spark, folder).filter("pesos IS NULL OR pesos <= 0").count() == 0
        wrong = jobs.forecast_product_demand(spark, folder).groupBy("desc").count().filter("count <> 28")
        assert wrong.count() == 0
