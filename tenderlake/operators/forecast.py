"""Estimates that reviewers and bidders plan with: unannounced budgets and coming demand.

Both learn from sums per value or product, so the work is one partially
aggregated pass over the tenders, and only single rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.ids import category_code
from tenderlake.operators.spend import with_pesos
from tenderlake.operators.store import current_tenders
from tenderlake.session import WorkTables

TRAITS = ("organism", "region", "code")
WEEK = 7


def _left_out_error(n: Column, total: Column, squares: Column) -> Column:
    """Squared error of predicting each of a group's ``n`` values from the mean of its others.

    The values are differences from the mean of all, which stands in where a group has no others.
    """
    spread = F.greatest(squares - total * total / F.greatest(n, F.lit(1)), F.lit(0.0))
    return F.when(n > 1, spread * F.pow(n / F.greatest(n - 1, F.lit(1)), F.lit(2))).otherwise(F.greatest(squares, F.lit(0.0)))


def estimate_missing_budgets(store: DataFrame, rates: DataFrame) -> DataFrame:
    """Likely budget in pesos of every current tender that announced none.

    Announced budgets are grouped by buyer, by region, by category code, and by
    whether a certain product is asked for.  The grouping that best predicts
    tenders left out of it is chosen, and of equally good ones that with the
    fewest groups.  An estimate is the geometric mean of the tender's group, or
    of all announced budgets where its group has none.  It is null only if no
    tender announced a budget.
    """
    work = WorkTables(store.sparkSession, "budget-estimates")
    amounts = current_tenders(store, ["organism", "region", "publishDate", "budget", "currency", "products"]).select(
        "id", "organism", "region", category_code("id").alias("code"), F.array_distinct(F.array_compact("products.desc")).alias("descs"),
        F.upper(F.trim("currency")).alias("unit"), F.to_date("publishDate").alias("day"),
        F.when(F.col("budget") > 0, F.col("budget").cast("double")).alias("amount"))
    tenders = work.save(with_pesos(amounts, rates).withColumn("size", F.when(F.col("pesos") > 0, F.ln("pesos")))
                        .drop("unit", "day", "amount", "pesos"), "tenders")
    mean = tenders.agg(F.avg("size")).first()[0]
    waiting = tenders.filter(F.col("size").isNull())
    if mean is None:
        return waiting.select("id", F.lit(None).cast("double").alias("pesos"))

    announced = tenders.filter(F.col("size").isNotNull()).withColumn("diff", F.col("size") - mean)
    traits = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS])
    asked = F.transform("descs", lambda d: F.struct(F.lit("product").alias("trait"), d.alias("value")))
    groups = work.save(announced.select("diff", F.explode(F.concat(traits, asked)).alias("g")).groupBy("g.trait", "g.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("diff").alias("total"), F.sum(F.col("diff") * F.col("diff")).alias("squares")), "groups")
    n, total, squares = announced.agg(F.count(F.lit(1)), F.sum("diff"), F.sum(F.col("diff") * F.col("diff"))).first()

    error = _left_out_error(F.col("n"), F.col("total"), F.col("squares"))
    without = _left_out_error(F.lit(n) - F.col("n"), F.lit(total) - F.col("total"), F.lit(squares) - F.col("squares"))
    by_trait = groups.filter(F.col("trait") != "product").groupBy("trait").agg(
        F.lit(None).cast("string").alias("value"), F.sum(error).alias("error"), F.count(F.lit(1)).alias("groups"))
    by_product = groups.filter(F.col("trait") == "product").select(
        "trait", "value", (error + without).alias("error"), F.lit(2).cast("bigint").alias("groups"))
    share = F.round(F.coalesce(F.try_divide("error", F.lit(squares)), F.lit(0.0)), 6)
    best = by_trait.unionByName(by_product).orderBy(share, "groups", "trait", "value").first()

    if best["trait"] == "product":
        asks = F.array_contains("descs", best["value"])
        sums = announced.groupBy(asks.alias("value")).agg(F.avg("diff").alias("shift"))
        keyed = waiting.select("id", asks.alias("wanted"))
    else:
        sums = groups.filter(F.col("trait") == best["trait"]).select("value", (F.col("total") / F.col("n")).alias("shift"))
        keyed = waiting.select("id", F.col(best["trait"]).alias("wanted"))
    return keyed.join(sums, F.col("wanted").eqNullSafe(F.col("value")), "left").select(
        "id", F.exp(F.lit(mean) + F.coalesce("shift", F.lit(0.0))).alias("pesos"))


def forecast_product_demand(store: DataFrame, days: int = 28) -> DataFrame:
    """Expected number of tenders per product on each of the ``days`` after the last publication day.

    Each product has a level for every day of the week and one weekly trend
    common to them, fitted by least squares to its daily counts since the
    first publication day.  Days on which nobody asks for it count as 0; they
    add nothing to the sums, so they are never written out.
    """
    work = WorkTables(store.sparkSession, "product-demand")
    tenders = work.save(current_tenders(store, ["publishDate", "products"]).select(
        F.to_date("publishDate").alias("day"), F.array_distinct("products.desc").alias("descs")).filter("day IS NOT NULL"), "tenders")
    first, last = tenders.agg(F.min("day"), F.max("day")).first()
    history = (last - first).days + 1 if last else 0
    # Days are counted back from the last: ``slot`` is the day within the week, ``week`` the weeks before it.
    weeks = [max(0, (history - 1 - slot) // WEEK + 1) for slot in range(WEEK)]
    middle = [(n - 1) / 2 if n else 0.0 for n in weeks]
    spread = sum(n * (n * n - 1) / 12 for n in weeks)

    back = F.datediff(F.lit(last), "day")
    slot, week = F.pmod(back, F.lit(WEEK)), F.floor(back / WEEK)
    asked = tenders.select(F.explode("descs").alias("desc"), slot.alias("slot"), week.alias("week")).filter("desc != ''")
    offset = F.col("week") - F.get(F.array(*[F.lit(m) for m in middle]), F.col("slot"))
    sums = asked.groupBy("desc").agg(F.array(*[F.count_if(F.col("slot") == i) for i in range(WEEK)]).alias("counts"),
                                     F.count(F.lit(1)).alias("all"), F.sum(offset).alias("tilt"))
    trend = F.col("tilt") / spread if spread else F.lit(0.0)
    levels = F.array(*[F.get("counts", F.lit(i)) / n - trend * m if n else F.col("all") / max(history, 1)
                       for i, (n, m) in enumerate(zip(weeks, middle))])
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    value = F.get("levels", F.pmod(-F.col("ahead"), F.lit(WEEK))) - F.col("trend") * F.ceil(F.col("ahead") / WEEK)
    return sums.select("desc", levels.alias("levels"), trend.alias("trend"), ahead).select(
        "desc", F.date_add(F.lit(last), F.col("ahead")).alias("day"), F.greatest(value, F.lit(0.0)).alias("expected"))
