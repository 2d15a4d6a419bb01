"""Approximate aggregates with stated error bounds.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``); per key they use
  HLL sketches, which stay as small as the key's values while these are few.
* Medians use Spark's Greenwald-Khanna percentile summary (``percentile_approx``),
  whose rank error is ``1 / accuracy`` of the group size.
* Frequent items use Spark's mergeable frequent-items summary (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct non-NULL values."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_distinct_by_key(df: DataFrame, key: str, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per key, the estimated number of distinct non-NULL ``col`` values."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, registers)).alias(out))


def approx_median_by_key(
    df: DataFrame, key: str, col: str, out: str, accuracy: int = 10_000, count_out: str | None = None
) -> DataFrame:
    """Per key, a value of ``col`` whose rank is within ``n / accuracy`` of the median."""
    aggs = [F.percentile_approx(col, 0.5, accuracy).alias(out)]
    if count_out:
        aggs.append(F.count(F.lit(1)).alias(count_out))
    return df.groupBy(key).agg(*aggs)


def heavy_hitters(
    df: DataFrame, col: str, report_share: float = 0.001, floor_share: float = 0.0005
) -> DataFrame:
    """``(item, n, total)``: items whose estimated count reaches the midpoint between
    ``floor_share`` and ``report_share`` of all items, with estimated counts.

    The summary tracks so many items that an estimate is off by less than half the distance
    between the two shares: every item with at least ``report_share`` of the total is
    reported and none below ``floor_share`` is.  NULL items are not counted as items.
    """
    slack = (report_share - floor_share) / 2
    # an estimate is off by at most 3.5 / (size of the summary's table) of the total
    tracked = min(1_000_000, math.ceil(3.5 / slack))
    most = min(tracked, math.ceil(1 / floor_share))
    summary = df.select(F.col(col).alias("_item")).agg(
        F.expr(f"approx_top_k(_item, {most}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    return (
        summary.select(F.explode("top").alias("t"), "total").select("t.item", F.col("t.count").alias("n"), "total")
        .where(F.col("item").isNotNull() & (F.col("n") >= F.lit(report_share - slack) * F.col("total")))
    )
