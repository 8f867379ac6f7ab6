"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tenderlake.jobs import lines as line_jobs
from tenderlake.jobs import store as store_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_shuffles_lines_and_budgets_once_each(spark, sf001):
    plan = plan_of(line_jobs.build_tenders(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2, exchanges
    assert all("export" in e and "id" in e for e in exchanges)
    assert "StringContains(id,L1)" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_store_reports_read_only_needed_columns(spark, sf001):
    plan = plan_of(store_jobs.top_products(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "products#" in scan and "ingest_seq#" in scan
    for unused in ("name", "organism", "budget", "link", "control_lic_obs"):
        assert f"{unused}#" not in scan


def test_oldest_record_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(store_jobs.dedup_keep_oldest(spark, sf001))
    assert "partial_min_by" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_audit_sample_limits_each_region_before_the_shuffle(spark, sf001):
    plan = plan_of(store_jobs.sample_tenders_for_audit(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_line_profiles_stay_native(spark, sf001):
    for job in (line_jobs.export_profile, line_jobs.normalize_text_columns, line_jobs.nest_products,
                line_jobs.empty_batch_guard, line_jobs.late_lines):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "SinglePartition" not in plan
