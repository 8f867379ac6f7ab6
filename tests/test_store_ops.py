"""Store repairs and checks on a small store with duplicate and null ids."""

from __future__ import annotations
from tenderlake.operators import store as ops
from tenderlake.sources.tables import STORE, read_table


def test_audit_sample_draws_min_k_n_current_tenders_per_region(spark, sf001):
    from tenderlake.jobs import store as store_jobs
    current = {r["id"]: r for r in ops.current_tenders(read_table(spark, sf001, STORE),
                                                       ["region", "organism", "budget", "link"]).collect()}
    per_region = {}
    for r in current.values():
        per_region[r["region"]] = per_region.get(r["region"], 0) + 1
    for seed in (17, 18):
        rows = store_jobs.sample_tenders_for_audit(spark, sf001, k=5, seed=seed).collect()
        got = {}
        for r in rows:
            got[r["region"]] = got.get(r["region"], 0) + 1
            assert tuple(r) == (r["id"], current[r["id"]]["region"], current[r["id"]]["organism"],
                                current[r["id"]]["budget"], current[r["id"]]["link"])
        assert got == {region: min(5, n) for region, n in per_region.items()}
        assert len({r["id"] for r in rows}) == len(rows)
    again = store_jobs.sample_tenders_for_audit(spark, sf001, k=5, seed=17).collect()
    first = store_jobs.sample_tenders_for_audit(spark, sf001, k=5, seed=17).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
