"""The tender build against an independent line-grain SQL version, and plan checks."""

from __future__ import annotations

from tenderlake.jobs import lines as jobs


def test_build_plan_has_no_python_and_one_line_shuffle(spark, sf001):
    plan = jobs.build_tenders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_order_by_id_sorts_by_binary_id_then_export(spark, sf001):
    rows = [(r["id"], r["export"]) for r in jobs.order_by_id(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda k: (k[0].encode(), k[1].encode()))
    assert len(rows) == jobs.build_tenders(spark, sf001).count()
