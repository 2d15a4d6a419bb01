"""Keyed aggregation.

All of these compile to a partial ``HashAggregate`` before the shuffle and a final one
after it, so a key holding a large share of the rows is combined on the map side and
sends one row per task, not its rows, through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Frequency of each distinct value; NULL is a value of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def count_by_key(df: DataFrame, keys: str | Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key, whatever the payload."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def count_distinct_keys(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL keys, as one row."""
    return df.agg(F.count_distinct(key).alias(out))


def sum_by_key(df: DataFrame, keys: str | Sequence[str], col: str, out: str = "total") -> DataFrame:
    return df.groupBy(*_keys(keys)).agg(F.sum(col).alias(out))


def min_by_key(df: DataFrame, keys: str | Sequence[str], col: str, out: str = "minimum") -> DataFrame:
    return df.groupBy(*_keys(keys)).agg(F.min(col).alias(out))


def max_by_key(df: DataFrame, keys: str | Sequence[str], col: str, out: str = "maximum") -> DataFrame:
    return df.groupBy(*_keys(keys)).agg(F.max(col).alias(out))


def sum_count_by_key(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """Mergeable ``(total, n)`` state per key in one pass; ``total`` of integers is a bigint."""
    return df.groupBy(*_keys(keys)).agg(F.sum(col).alias("total"), F.count(col).alias("n"))


def mean_by_key(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """``(total, n, mean)`` per key; ``mean = total / n`` by true division, unrounded."""
    return sum_count_by_key(df, keys, col).withColumn(
        "mean", F.col("total").cast("double") / F.col("n")
    )


def interaction_summary(df: DataFrame, user: str, item: str) -> DataFrame:
    """One row: distinct users, distinct items and total rows."""
    return df.agg(
        F.count_distinct(user).alias("users"),
        F.count_distinct(item).alias("items"),
        F.count(F.lit(1)).alias("rows"),
    )


def value_distribution(
    df: DataFrame, keys: str | Sequence[str], col: str, values: Sequence, prefix: str
) -> DataFrame:
    """Per key, one count column per listed value (``<prefix><value>``), zero when absent.

    A fixed list of values lets this stay one aggregate with no pivot discovery job.
    """
    return df.groupBy(*_keys(keys)).agg(
        *[F.count(F.when(F.col(col) == F.lit(v), 1)).alias(f"{prefix}{v}") for v in values]
    )
