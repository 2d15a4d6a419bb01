"""Joins with broadcast sides of checked size.

A side is broadcast only after a count proves it has at most ``max_rows`` rows;
otherwise the join is left to the optimizer, which shuffles both sides and can still
switch to a broadcast at run time (adaptive execution) once it has measured them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.workspace import materialize

# Default bound for a broadcast side: a few million narrow rows fit in executor memory.
BROADCAST_MAX_ROWS = 2_000_000
#: Rows of one key that are few beside all those of a task, so that they need not be spread over several.
CROWD = 10_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count: each task counts its own rows and only the per-task counts meet, and
    on a Parquet table the count comes from the file footers, so probing a raw
    dimension table reads no column data.  (A ``limit`` would instead send up to
    ``max_rows`` rows from every task into a single one.)
    """
    return df.count() <= max_rows


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """``df`` with a broadcast hint if it (or ``bound_by``, a frame known to be at least as
    large, such as the raw table a lookup is derived from) has at most ``max_rows`` rows."""
    probe = bound_by if bound_by is not None else df
    return F.broadcast(df) if has_at_most(probe, max_rows) else df


def crowded_keys(df: DataFrame, key: str, crowd: int = CROWD) -> DataFrame | None:
    """The keys that have more than ``crowd`` rows, ready to join with; None if there are none.

    They are found by one count and written once: at most one for every ``crowd`` rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    found = materialize(counts.where(F.col("_n") > crowd).select(key), "crowded-keys")
    return None if found.isEmpty() else broadcast_if_bounded(found)


def broadcast_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Equi-join with the right side broadcast when its size is proven small."""
    return left.join(broadcast_if_bounded(right, max_rows, bound_by), on=on, how=how)


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    values: Sequence[str],
    on_missing: str = "error",
    max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Attach the ``values`` columns of a lookup keyed by ``key`` to every row of ``df``.

    The lookup must hold one row per key, so the row count never changes.  With
    ``on_missing="error"`` a row whose key has no lookup row fails the job; with
    ``"null"`` it gets NULL values.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    hit = "_lookup_hit"
    side = dim.select(key, *values).withColumn(hit, F.lit(True))
    joined = df.join(broadcast_if_bounded(side, max_rows, bound_by), on=key, how="left")
    if on_missing == "error":
        message = F.concat(F.lit(f"no lookup row for {key} = "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))
        # a filter, because the optimizer drops a check in a column that nobody reads
        joined = joined.where(F.when(F.col(hit).isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return joined.drop(hit)
