"""Gapless numbering of rows inside groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.workspace import materialize

ROWS_PER_BUCKET = 5_000


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A reproducible number strictly between 0 and 1 for each combination of values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def bucket_count(rows: int) -> int:
    """Buckets that hold about ``ROWS_PER_BUCKET`` rows each."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def number_rows(
    df: DataFrame, groups: Sequence[str], key: str, buckets: int, name: str, first: str | None = None
) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps inside each combination of ``groups``.

    Rows are dealt to ``buckets`` hash buckets of ``key`` (a unique column), numbered inside
    their bucket and shifted by the sizes of the buckets before it, so a group that holds
    most of the table is still numbered by many tasks.  Rows with a smaller value of the
    small-range column ``first`` come before the others of their group.
    """
    order = [first] if first else []
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    keys = [*groups, *order, "_bucket"]
    before = Window.partitionBy(*groups).orderBy(*order, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(key))
    return (
        dealt.withColumn("_within", within)
        .join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_offset")
    )


def number_in_order(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... over all rows in ascending ``order``, nulls first.

    Rows are dealt to ranges and sorted in their own tasks; the sizes of the ranges, one small
    row for each task, shift the numbers.  The result is a written table.
    """
    ranges = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered-rows"
    )
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # at most one row for each shuffle partition
    return ranges.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + within).drop("_at", "_part", "_offset")
