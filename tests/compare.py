"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import Row


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return float(f"{value:.9g}") if value == value else "NaN"
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(norm(tuple(r)) for r in con.sql(sql).fetchall())


def assert_same_rows(spark_rows: Counter, duck_rows: Counter, show: int = 5) -> None:
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    assert not only_spark and not only_duck, (
        f"{sum(spark_rows.values())} spark rows vs {sum(duck_rows.values())} duckdb rows; "
        f"only in spark: {list(only_spark)[:show]}; only in duckdb: {list(only_duck)[:show]}")
