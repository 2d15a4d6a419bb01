"""What was known of a key before each of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.joins import CROWD, crowded_keys

#: Seconds of a crowded key's rows that are put in order by one task.
STRETCH = 30 * 86_400


def running_means(df: DataFrame, key: str, time: str, value: str, prefix: str, stretch: int = STRETCH, crowd: int = CROWD) -> DataFrame:
    """``df`` with ``<prefix>_n`` and ``<prefix>_mean``: rows of the same key with a smaller ``time``, and their mean ``value``.

    Rows of the same time are not earlier than each other; rows without a key or time are left
    out.  ``value`` is a whole number.  A key's rows are put in order by one task, but those of
    a key with more than ``crowd`` rows in stretches of time, so that they are spread over many
    tasks; one small row for each stretch carries the sums of those before it.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    crowded = crowded_keys(rows, key, crowd)
    pieces = [key]
    if crowded is not None:
        pieces = [key, "_stretch"]
        marked = rows.join(crowded.withColumn("_crowded", F.lit(True)), key, "left")
        rows = marked.withColumn("_stretch", F.when(F.col("_crowded"), F.floor(F.col(time) / stretch))).drop("_crowded")
    inside = Window.partitionBy(*pieces).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    n, total = F.count(F.lit(1)).over(inside), F.coalesce(F.sum(value).over(inside), F.lit(0))
    counted = rows.withColumns({"_n": n, "_sum": total})
    if crowded is not None:
        earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
        sums = rows.where(F.col("_stretch").isNotNull()).groupBy(*pieces).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
        before = sums.select(*pieces, F.sum("_n").over(earlier).alias("_n_before"), F.sum("_sum").over(earlier).alias("_sum_before"))
        more = {c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("_n", "_sum")}
        counted = counted.join(before, pieces, "left").withColumns(more)
    mean = F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
    return counted.withColumns({f"{prefix}_n": F.col("_n"), f"{prefix}_mean": mean}).select(*df.columns, f"{prefix}_n", f"{prefix}_mean")
