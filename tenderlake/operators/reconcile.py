"""What the store lacks or shows differently, compared with the exports and the reviewers' edit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.config import TenderConfig
from tenderlake.functions.dates import coerce_timestamp, default_window_start, midnight, run_day_of_path
from tenderlake.functions.ids import has_category_code
from tenderlake.functions.numbers import parse_budget
from tenderlake.operators.store import oldest_per_id
from tenderlake.plans.build import accepted_lines, budget_summary, build_tenders_windowed


def missed_tenders(lines: DataFrame, store: DataFrame, config: TenderConfig = TenderConfig()) -> DataFrame:
    """Tenders of the exports that were never stored, with the first reason that applies.

    ``bad_code``: no accepted category code; ``bad_date``: no publication date
    that parses; ``outside_window``: never published within the window of an
    export that lists it; ``lost``: a rebuild from the exports would store it.
    """
    stored = store.select("id").filter(F.col("id").isNotNull()).distinct()
    published, day = F.col("published"), F.col("run_day")
    in_window = published.between(default_window_start(day), midnight(day))
    per_export = (lines.filter(F.col("id").isNotNull()).join(stored, "id", "left_anti")
                  .select("id", "source_file", run_day_of_path("source_file").alias("run_day"),
                          coerce_timestamp("publishDate", config.date_formats).alias("published"))
                  .groupBy("id", "source_file")
                  .agg(F.min("run_day").alias("run_day"), F.count("published").alias("dated"),
                       F.count_if(in_window).alias("timely")))
    reason = (F.when(~has_category_code("id", config.codes), "bad_code").when(F.sum("dated") == 0, "bad_date")
              .when(F.sum("timely") == 0, "outside_window").otherwise("lost"))
    return per_export.groupBy("id").agg(
        reason.alias("reason"), F.count(F.lit(1)).alias("exports"),
        F.min("run_day").alias("first_day"), F.max("run_day").alias("last_day"))


def replay_review_edits(store: DataFrame, edits: DataFrame) -> DataFrame:
    """The reviewer fields of every stored record after all its edits, and how they differ from the store.

    An edit is stale if the value its reviewer saw was no longer the current
    one.  An edit of ``selected`` to anything but true or false changes nothing.
    """
    def of(field: str, value: Column) -> Column:
        return F.when(F.col("field") == field, value)

    flag = F.lower("new_value")
    before = (Window.partitionBy("record_id").orderBy("edited_at", "edit_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = (edits.filter(F.col("field").isin("selected", "control_lic_obs"))
              .withColumns({"flag": of("selected", F.when(flag.isin("true", "false"), flag)),
                            "note": of("control_lic_obs", F.col("new_value"))})
              .withColumns({"flag_before": F.coalesce(F.last("flag", True).over(before), F.lit("false")),
                            "note_before": F.coalesce(F.last("note", True).over(before), F.lit(""))}))
    stale = F.coalesce(of("selected", F.lower("old_value") != F.col("flag_before")),
                       of("control_lic_obs", F.col("old_value") != F.col("note_before")))

    def latest(value: str) -> Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct("edited_at", "edit_id")))

    replayed = marked.groupBy("record_id").agg(
        latest("flag").alias("flag"), latest("note").alias("note"),
        F.count(F.lit(1)).alias("edits"), F.count_if(stale).alias("stale_edits"))
    selected, note = F.coalesce(F.col("flag") == "true", F.lit(False)), F.coalesce("note", F.lit(""))
    return store.select("record_id", "selected", "control_lic_obs").join(replayed, "record_id", "left").select(
        "record_id", selected.alias("selected"), note.alias("control_lic_obs"),
        F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"),
        F.coalesce("stale_edits", F.lit(0)).cast("bigint").alias("stale_edits"),
        (selected.eqNullSafe(store["selected"]) & note.eqNullSafe(store["control_lic_obs"])).alias("in_sync"))


REFRESHED = ("name", "organism", "region", "publishDate", "prod_count", "filtered_out", "products")


def exports_of_stored(lines: DataFrame, store: DataFrame, config: TenderConfig = TenderConfig()) -> DataFrame:
    """(id, export, run_day) of every export that yields a record of a stored tender."""
    stored = store.select("id").filter(F.col("id").isNotNull()).distinct()
    return (accepted_lines(lines.select("id", "source_file", "publishDate"), config).filter(F.col("pub_ts").isNotNull())
            .join(stored, "id", "left_semi").select("id", F.col("source_file").alias("export")).distinct()
            .withColumn("run_day", run_day_of_path("export")))


def refresh_stored_tenders(store: DataFrame, lines: DataFrame, budgets: DataFrame, exports: DataFrame,
                           config: TenderConfig = TenderConfig()) -> DataFrame:
    """The oldest record of every tender, showing what the newest export says.

    ``exports`` comes from ``exports_of_stored``.  Identity, link and reviewer
    fields stay as stored; so do a closing date that the newest export lacks,
    and the budget if no export has one.  Only the newest export's lines of a
    tender are built.
    """
    age = F.struct("run_day", "export")
    newest = exports.groupBy("id").agg(F.max_by("export", age).alias("source_file"))
    always = {"window_start": F.lit("0001-01-01").cast("timestamp_ntz"),
              "window_end": F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")}
    built = build_tenders_windowed(lines.join(newest, ["id", "source_file"], "left_semi").withColumns(always), budgets, config)
    priced = (budget_summary(budgets).join(exports, ["export", "id"]).groupBy("id")
              .agg(F.max_by(F.struct(parse_budget("budget_text").alias("budget"), "currency"), age).alias("priced")))
    fresh = built.select("id", F.struct(*REFRESHED, "closeDate").alias("fresh"))
    kept = oldest_per_id(store).join(fresh, "id", "left").join(priced, "id", "left")

    def column(name: str) -> Column:
        if name in REFRESHED:
            return F.when(F.col("fresh").isNotNull(), F.col(f"fresh.{name}")).otherwise(F.col(name)).alias(name)
        if name == "closeDate":
            return F.coalesce("fresh.closeDate", "closeDate").alias(name)
        if name in ("budget", "currency"):
            return F.when(F.col("priced").isNotNull(), F.col(f"priced.{name}")).otherwise(F.col(name)).alias(name)
        return F.col(name)

    return kept.select(*[column(name) for name in store.columns])
