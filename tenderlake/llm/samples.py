"""Deterministic bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about_per_class(rows: DataFrame, label: str, key: str, n: int) -> DataFrame:
    """About ``n`` rows of every value of ``label``, all of a rarer one; drawn by a hash of ``key``.

    The number of labels must be small: their counts come to the driver.
    Rows without a label are left out.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[label]), F.lit(n / row["count"])).otherwise(share)
    return labelled.filter(F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(float(1 << 40)) < share)
