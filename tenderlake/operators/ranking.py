"""Which tenders reviewers would most likely select, learned from those they have seen."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.store import current_tenders
from tenderlake.session import WorkTables

EVIDENCE = ("name", "organism", "region", "publishDate", "closeDate", "budget", "currency", "products")


def _words(text: Column, kind: str) -> Column:
    """The distinct words of a text, marked with where they stand."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.array_remove(words, ""), lambda w: F.concat(F.lit(f"{kind}:"), w))


def evidence_terms() -> Column:
    """What the ingest knew of a tender, as a list of terms."""
    facts = {"organism": F.col("organism"), "region": F.col("region"), "currency": F.col("currency"),
             "budget digits": F.length(F.col("budget").cast("string")),
             "days open": F.least(F.datediff("closeDate", "publishDate"), F.lit(60)),
             "weekday": F.weekday("publishDate")}
    known = F.array_compact(F.array(*[F.concat(F.lit(f"{kind}:"), value.cast("string")) for kind, value in facts.items()]))
    return F.concat(_words(F.col("name"), "name"), _words(F.array_join("products.desc", " "), "product"), known)


def rank_tenders_for_review(store: DataFrame, edits: DataFrame, penalty: float = 0.002, most_terms: int = 1 << 18) -> DataFrame:
    """(id, score) of every tender that nobody has reviewed and that is not oversized.

    A logistic regression on the reviewed tenders' ``most_terms`` most frequent
    terms gives the chance of selection; its L1 ``penalty`` leaves only the
    few that matter, whose weights are joined to the waiting tenders' terms.
    Without both selected and passed-over tenders, all scores are equal.  The
    terms are written once, since learning reads them many times.
    """
    touched = edits.select("record_id").distinct().withColumn("edited", F.lit(True))
    tenders = (current_tenders(store, [*EVIDENCE, "record_id", "selected", "filtered_out"]).join(touched, "record_id", "left")
               .select("id", "selected", "filtered_out", (F.col("selected") | F.col("edited").isNotNull()).alias("reviewed"),
                       evidence_terms().alias("terms")))
    tenders = WorkTables(store.sparkSession, "review-ranking").save(tenders, "terms")
    reviewed = tenders.filter("reviewed").select(F.col("selected").cast("double").alias("label"), "terms")
    waiting = tenders.filter("NOT reviewed AND NOT filtered_out").select("id", "terms")
    counts = {row["label"]: row["count"] for row in reviewed.groupBy("label").count().collect()}
    if len(counts) < 2:
        return waiting.select("id", F.lit(0.5).alias("score"))
    counting = CountVectorizer(vocabSize=most_terms, binary=True, inputCol="terms", outputCol="features").fit(reviewed)
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(counting.transform(reviewed))
    weights = [(counting.vocabulary[n], float(model.coefficients[n])) for n in model.coefficients.toArray().nonzero()[0].tolist()]
    weighted = store.sparkSession.createDataFrame(weights, "term string, weight double")
    total = F.lit(float(model.intercept)) + F.sum(F.coalesce("weight", F.lit(0.0)))
    return (waiting.select("id", F.explode_outer("terms").alias("term")).join(weighted, "term", "left")
            .groupBy("id").agg((1 / (1 + F.exp(-total))).alias("score")))
