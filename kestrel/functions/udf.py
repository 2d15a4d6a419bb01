"""Python functions applied per row with read-only shared state.

This is the slow path: rows leave the JVM for a Python worker.  Arrow batches the
transfer; the state is shipped to each executor once as a broadcast variable rather
than with every task.  Prefer a join with a lookup frame where the logic allows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def broadcast_udf(
    spark: SparkSession, state: object, fn: Callable[[object, object], object], return_type: DataType | str = "string"
) -> Callable[[Column], Column]:
    """A column function applying ``fn(state, value)`` to each value, with ``state``
    broadcast once to every executor."""
    shared = spark.sparkContext.broadcast(state)

    def apply(value):
        return fn(shared.value, value)

    return F.udf(apply, return_type, useArrow=True)
