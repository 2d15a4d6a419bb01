"""Latest-wins lookups, first occurrences and merges keyed by a log order.

All of these are single hash aggregates over a struct that starts with the order
columns: ``max``/``min`` of such a struct picks the whole winning row, is computed
partially before the shuffle, and is associative and commutative, so merging the
same rows twice or in another batch order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: ``values`` and ``order_cols`` of the row with the greatest
    ``order_cols`` (compared left to right)."""
    win = F.max(F.struct(*order_cols, *values)).alias("_w")
    return df.groupBy(*keys).agg(win).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in (*values, *order_cols)]
    )


def first_and_last_by_key(
    df: DataFrame, key: str, order_col: str, value: str, first: str, last: str, count: str
) -> DataFrame:
    """Per key: its row count and the ``value`` of its first and last row in ``order_col``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count),
        F.min(F.struct(order_col, value))[value].alias(first),
        F.max(F.struct(order_col, value))[value].alias(last),
    )


def first_occurrences(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Drop repeated rows, keeping for each group of rows equal on ``cols`` (NULL equal to
    NULL) the one with the smallest ``order_col``.  Columns keep their order."""
    kept = df.groupBy(*cols).agg(F.min(order_col).alias(order_col))
    return kept.select(*df.columns)


def repeated_rows(df: DataFrame, cols: Sequence[str], out: str = "repeats") -> DataFrame:
    """One row: how many rows equal an earlier row on ``cols`` (rows minus distinct groups)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias(out))


def merge_latest(
    target: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``target``: per key the newer row by ``order_cols`` wins.
    Idempotent and order-independent, so a replayed batch changes nothing."""
    cols = [*keys, *values, *order_cols]
    both = updates.select(*cols) if target is None else target.select(*cols).unionByName(updates.select(*cols))
    return latest_by_key(both, keys, order_cols, values).select(*cols)
