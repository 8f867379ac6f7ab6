"""Announced budgets in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import run_day_of_path, saved_day
from tenderlake.functions.numbers import parse_budget

PESOS = "CLP"


def rates_on(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``days`` (unit, day) with ``rate``: pesos for one unit by the latest rate of that day or before.

    A day's rate is the one published last.  Both inputs have a row per
    currency and day here, so a currency's rows fit one task.
    """
    daily = rates.groupBy(F.upper(F.trim("currency")).alias("unit"), saved_day("rate_date").alias("day")).agg(
        F.max_by("pesos", F.struct("published_at", "rate_id")).alias("pesos")).filter(F.col("day").isNotNull())
    so_far = Window.partitionBy("unit").orderBy("day")
    return (days.distinct().join(daily, ["unit", "day"], "full")
            .select("unit", "day", F.last("pesos", True).over(so_far).alias("rate")))


def with_pesos(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """``amounts`` (unit, day, amount, ...) with ``pesos``: null without a currency or a known rate."""
    foreign = amounts.filter(F.col("unit") != PESOS).select("unit", "day")
    rate = F.when(F.col("unit") == PESOS, F.lit(1.0)).otherwise(F.col("rate"))
    return (amounts.join(rates_on(foreign, rates), ["unit", "day"], "left")
            .withColumn("pesos", F.col("amount") * rate).drop("rate"))


def spend_in_pesos(budgets: DataFrame, rates: DataFrame) -> DataFrame:
    """Per buyer and month: tenders announced, those without a known rate, and the others' budgets in pesos.

    A tender counts once, with the first budget row of its earliest file.
    """
    row = F.struct("buyer_code", F.upper(F.trim("currency")).alias("unit"), "budget", F.col("run_day").alias("day"))
    first = (budgets.filter(F.col("id").isNotNull()).withColumn("run_day", run_day_of_path("source_file"))
             .groupBy("id").agg(F.min_by(row, F.struct("run_day", "source_file", "row_ord")).alias("first"))
             .select("first.*").withColumn("amount", parse_budget("budget").cast("double")))
    return with_pesos(first, rates).groupBy("buyer_code", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tenders"), F.count_if(F.col("pesos").isNull()).alias("unpriced"),
        F.sum("pesos").alias("total_pesos"), F.max("pesos").alias("largest_pesos"))
