"""Operators over the append-only tender store.

The store keeps every record ever appended; the record that counts for a
tender id is its oldest, by ``(ingest_seq, record_id)``.  Picking it is a
``min_by`` aggregation rather than a window: partial aggregation combines
rows map-side, so an id stored many times never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.config import OVERSIZE_THRESHOLD
from tenderlake.functions.ids import link_matches_id

AGE = ("ingest_seq", "record_id")


def age_key():
    """Ordering key of store records: older batch first, then earlier insertion."""
    return F.struct(*[F.col(c) for c in AGE])


def oldest_per_id(store: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The oldest whole record per id; all null ids form one group.

    ``columns`` limits the carried columns (and so the scan) to what the
    caller needs; by default every column is kept unchanged.
    """
    cols = list(columns) if columns is not None else store.columns
    carried = [c for c in cols if c != "id"]
    if not carried:
        return store.select("id").distinct()
    oldest = F.min_by(F.struct(*carried), age_key()).alias("rec")
    return store.groupBy("id").agg(oldest).select(
        *[F.col("id") if c == "id" else F.col(f"rec.{c}").alias(c) for c in cols])


def current_tenders(store: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The oldest record of every non-null tender id, with the given columns (``id`` included)."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return oldest_per_id(store.filter(F.col("id").isNotNull()), cols)


def duplicate_groups(store: DataFrame) -> DataFrame:
    """Ids stored more than once, with their record ids oldest first (null ids as one group).

    Records are counted first; only those of repeated ids are then listed.
    """
    repeated = store.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(F.col("id").alias("repeated_id"), "n")
    return (store.select("id", *AGE).join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")))
            .groupBy("id").agg(F.sort_array(F.collect_list(age_key())).alias("ages"), F.first("n").alias("n"))
            .select("id", F.transform("ages", lambda a: a["record_id"]).alias("record_ids"), "n"))


def remove_duplicates(store: DataFrame, groups: DataFrame) -> DataFrame:
    """The store without the records that ``duplicate_groups`` lists after each group's first.

    The removable record ids are exploded from the groups and anti-joined by
    ``record_id``; every kept record is unchanged.  Equals ``oldest_per_id``.
    """
    extra = groups.select(F.explode(F.slice("record_ids", 2, F.col("n") - 1)).alias("record_id"))
    return store.join(extra, "record_id", "left_anti")


def removed_per_id(store: DataFrame) -> DataFrame:
    """Per id group, how many records are not its oldest (groups with at least one)."""
    return (store.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("removed"))
            .filter(F.col("removed") > 0))


def explode_products(store: DataFrame) -> DataFrame:
    """One row per product element with its 1-based position; empty lists give no row."""
    return store.select("record_id", "id", F.posexplode("products").alias("pos0", "p")).select(
        "record_id", "id", (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("p.desc").alias("desc"), F.col("p.qty").alias("qty"), F.col("p.unit").alias("unit"))


def link_integrity_check(store: DataFrame) -> DataFrame:
    """Records whose link does not end with '=' and their exact id, or whose id is null."""
    ok = F.coalesce(link_matches_id("link", "id"), F.lit(False))
    return store.filter(~ok).select("record_id", "id", "link")


INTEGRITY_RULES = ("null_id", "empty_products", "flag_mismatch", "negative_budget",
                   "close_before_publish", "bad_link", "duplicate_id")


def store_integrity_check(store: DataFrame, threshold: int = OVERSIZE_THRESHOLD) -> DataFrame:
    """One row per (record, violated rule) of the stored record rules.

    Row-level rules are one projection; ``duplicate_id`` needs the oldest
    record per id, found by aggregation and joined back by id (null-safe).
    """
    oldest = (store.groupBy("id").agg(F.min_by("record_id", age_key()).alias("keep_id")))
    flagged = store.join(oldest, store["id"].eqNullSafe(oldest["id"]), "left").drop(oldest["id"])
    checks = {
        "null_id": F.col("id").isNull(),
        "empty_products": F.size("products") == 0,
        "flag_mismatch": F.col("filtered_out") != (F.col("prod_count") > F.lit(threshold)),
        "negative_budget": F.col("budget") < 0,
        "close_before_publish": F.col("closeDate") < F.col("publishDate"),
        "bad_link": ~F.coalesce(link_matches_id("link", "id"), F.lit(False)),
        "duplicate_id": F.col("record_id") != F.col("keep_id"),
    }
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (flagged.select("record_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))
