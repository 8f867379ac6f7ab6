"""Jobs over the tender store of a tables folder: repairs, checks and reports.

Reports read the current tenders (oldest record per non-null id); repairs
and checks read every stored record.  Jobs that repair write their result as a
new table under the session's shared checkpoint folder and return it read
back, so the returned frame does not recompute the repair.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.config import LINK_PREFIX
from tenderlake.functions.dates import coerce_timestamp, run_day_of_path
from tenderlake.functions.ids import build_link as link_of
from tenderlake.operators import approx, clusters, forecast, ranking, reconcile, reports, similarity, spend
from tenderlake.operators import store as ops
from tenderlake.operators.lines import add_review_defaults as defaults
from tenderlake.operators.lines import first_non_null
from tenderlake.session import WorkTables, new_work_dir
from tenderlake.sources.tables import BUDGETS, EXCHANGE_RATES, LINES, REVIEW_EDITS, STORE, read_table

log = logging.getLogger(__name__)

STORE_COLUMNS = ("record_id", "ingest_seq", "id", "name", "organism", "region", "publishDate", "closeDate",
                 "prod_count", "filtered_out", "budget", "currency", "products", "control_lic_obs",
                 "selected", "link")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE)


def dedup_keep_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with only the oldest whole record per tender id."""
    return ops.oldest_per_id(_store(spark, tables_dir), STORE_COLUMNS)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once with their record ids, oldest first."""
    return ops.duplicate_groups(_store(spark, tables_dir))


def _write_repaired(store: DataFrame, out: str) -> DataFrame:
    """Write ``store``, ``removed`` (per id) and ``removed_total`` under ``out``; return ``removed``."""
    ops.oldest_per_id(store, STORE_COLUMNS).write.parquet(f"{out}/store")
    ops.removed_per_id(store).write.parquet(f"{out}/removed")
    removed = store.sparkSession.read.parquet(f"{out}/removed")
    total = removed.agg(F.coalesce(F.sum("removed"), F.lit(0)).alias("removed_total"))
    total.write.parquet(f"{out}/removed_total")
    log.info("removed %d duplicate records; tables under %s", total.first()[0], out)
    return removed


def remove_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the surviving store, the removals per id and their total as new tables; return the removals per id."""
    return _write_repaired(_store(spark, tables_dir), new_work_dir(spark, "store-deduplicated"))


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a compacted store (oldest record per id) to a new path and return it."""
    store = _store(spark, tables_dir)
    out = new_work_dir(spark, "store-compacted")
    _write_repaired(store, out)
    return spark.read.parquet(f"{out}/store")


def explode_store_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored product element with its position."""
    return ops.explode_products(_store(spark, tables_dir))


def link_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links that do not end with their record's id."""
    return ops.link_integrity_check(_store(spark, tables_dir))


def store_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the stored record rules, one row per record and rule."""
    return ops.store_integrity_check(_store(spark, tables_dir))


def add_review_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewer fields of every stored record reset to their ingest defaults."""
    return defaults(_store(spark, tables_dir).select("record_id")).select("record_id", "control_lic_obs", "selected")


def build_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-page link of every stored record, from the fixed prefix and its id."""
    return _store(spark, tables_dir).select("record_id", link_of("id", LINK_PREFIX).alias("link"))


def buyer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders and budgets per buyer and currency."""
    return reports.buyer_spend_summary(_store(spark, tables_dir))


def daily_tender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders per publish day and category code."""
    return reports.daily_tender_counts(_store(spark, tables_dir))


def region_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders and product elements per region and category code."""
    return reports.region_category_matrix(_store(spark, tables_dir))


def top_buyers_by_budget(spark: SparkSession, tables_dir: str, k: int = 20, currency: str = "CLP") -> DataFrame:
    """The ``k`` (default 20) buyers with the largest total budget in a currency (default pesos)."""
    return reports.top_buyers_by_budget(_store(spark, tables_dir), k=k, currency=currency)


def top_products(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` (default 50) product descriptions listed by most tenders."""
    return reports.top_products(_store(spark, tables_dir), k=k)


def product_unit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-unit pairs with quantity totals."""
    return reports.product_unit_catalog(_store(spark, tables_dir))


def tender_keyword_search(spark: SparkSession, tables_dir: str,
                          keywords: tuple[str, ...] = ("servicio", "aseo")) -> DataFrame:
    """Tenders mentioning every keyword (default 'servicio' and 'aseo'), ignoring case and accents."""
    return reports.tender_keyword_search(_store(spark, tables_dir), list(keywords))


def review_queue(spark: SparkSession, tables_dir: str, day: str = "2026-03-01", horizon_days: int = 7) -> DataFrame:
    """Tenders awaiting review that close within ``horizon_days`` of ``day`` (default the week from 2026-03-01)."""
    return reports.review_queue(_store(spark, tables_dir), day, horizon_days)


def repeat_purchases(spark: SparkSession, tables_dir: str, min_tenders: int = 3) -> DataFrame:
    """Buyers requesting the same product in ``min_tenders`` (default three) or more tenders."""
    return reports.repeat_purchases(_store(spark, tables_dir), min_tenders)


def sample_tenders_for_audit(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """``k`` (default five) random tenders per region for audit, drawn with ``seed``."""
    return reports.sample_tenders_for_audit(_store(spark, tables_dir), k=k, seed=seed)


def approx_budget_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated peso budget quantiles per category code."""
    return approx.approx_budget_quantiles(_store(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product descriptions with at least 1% of all product elements."""
    return approx.approx_top_products(_store(spark, tables_dir), 0.01)


def approx_distinct_tenders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tenders per publication day."""
    return approx.approx_distinct_tenders_by_day(read_table(spark, tables_dir, LINES))


def approx_distinct_products_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per normalized buyer."""
    return approx.approx_distinct_products_per_buyer(read_table(spark, tables_dir, LINES))


def near_duplicate_tenders(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Same-buyer tender pairs whose product sets have Jaccard similarity of ``threshold`` (default 0.8) or more."""
    return similarity.near_duplicate_tenders(_store(spark, tables_dir), threshold=threshold)


def organism_alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of raw buyer spellings that name the same buyer."""
    return clusters.organism_alias_clusters(read_table(spark, tables_dir, LINES))


def lost_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tenders whose closing date in the latest export differs from the stored one."""
    stored = (ops.current_tenders(_store(spark, tables_dir), ["closeDate"])
              .withColumnRenamed("closeDate", "stored_close"))
    lines = read_table(spark, tables_dir, LINES).filter(F.col("id").isNotNull())
    per_file = (lines.groupBy("id", "source_file")
                .agg(first_non_null("closeDate").alias("close_text"))
                .withColumn("run_day", run_day_of_path("source_file")))
    latest = (per_file.groupBy("id")
              .agg(F.max_by(F.struct("close_text", "source_file"), F.struct("run_day", "source_file")).alias("l"))
              .select("id", coerce_timestamp("l.close_text", ("yyyy-MM-dd HH:mm:ss",)).alias("latest_close"),
                      F.col("l.source_file").alias("latest_file")))
    both = stored.join(latest, "id")
    return (both.filter(~F.col("stored_close").eqNullSafe(F.col("latest_close")))
            .select("id", "stored_close", "latest_close", "latest_file"))


def store_growth_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ingest batch grew the store: records, new ids, ids stored before, null ids."""
    return reports.store_growth_by_batch(_store(spark, tables_dir))


def buyer_cluster_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders and budgets per buyer alias cluster and currency."""
    return clusters.buyer_cluster_spend(read_table(spark, tables_dir, LINES), _store(spark, tables_dir))


def reviewer_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, records and first reviews per reviewer and day."""
    return reports.reviewer_throughput(read_table(spark, tables_dir, REVIEW_EDITS))


def missed_tenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders that exports listed but the store never received, and why."""
    return reconcile.missed_tenders(read_table(spark, tables_dir, LINES), _store(spark, tables_dir))


def replay_review_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer fields of every stored record rebuilt from the edit log, compared with the stored ones."""
    return reconcile.replay_review_edits(_store(spark, tables_dir), read_table(spark, tables_dir, REVIEW_EDITS))


def refresh_stored_tenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a store whose tenders show what their newest export says, reviewer fields kept, and return it."""
    store, lines = _store(spark, tables_dir).select(*STORE_COLUMNS), read_table(spark, tables_dir, LINES)
    work = WorkTables(spark, "store-refreshed")
    exports = work.save(reconcile.exports_of_stored(lines, store), "exports")
    return work.save(reconcile.refresh_stored_tenders(store, lines, read_table(spark, tables_dir, BUDGETS), exports), "store")


def spend_in_pesos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced budgets per buyer and month in pesos, at the rate of the day they were announced."""
    return spend.spend_in_pesos(read_table(spark, tables_dir, BUDGETS), read_table(spark, tables_dir, EXCHANGE_RATES))


def estimate_missing_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely budgets in pesos of the tenders that announced none."""
    return forecast.estimate_missing_budgets(_store(spark, tables_dir), read_table(spark, tables_dir, EXCHANGE_RATES))


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected tenders per product on each day of the next four weeks."""
    return forecast.forecast_product_demand(_store(spark, tables_dir))


def rank_tenders_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenders awaiting review, scored by how likely reviewers are to select them."""
    return ranking.rank_tenders_for_review(_store(spark, tables_dir), read_table(spark, tables_dir, REVIEW_EDITS))
