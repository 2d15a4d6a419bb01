"""Restartable streaming plumbing: sources, per-batch writes and reading results back.

Every streaming job keeps its source progress in a checkpoint folder, so a restarted
query resumes after the last committed micro-batch.  Sinks write each micro-batch to its
own folder ``<root>/batch=<id>`` in overwrite mode: if a batch is replayed after a
failure its folder is replaced, never appended to twice.  Results are read back by
merging the batch folders with an associative merge (latest value, sum or minimum).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.sources.tables import read_if_exists


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` with a ``batch`` column; empty when none yet."""
    found = read_if_exists(spark, root)
    return found if found is not None else spark.createDataFrame([], f"{schema}, batch long")


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values from the latest batch that updated it."""
    win = F.max(F.struct("batch", *values)).alias("_w")
    return updates.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def merged_result(
    spark: SparkSession,
    root: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    compact_every: int = 8,
) -> DataFrame:
    """The current result from the batch folders under ``<root>/updates``, merged with
    ``merge`` (a function of rows with a ``batch`` column, such as latest value per key,
    sum or minimum).

    Once ``compact_every`` batches have arrived since the last snapshot, the merged
    result is written as ``<root>/snapshot/upto=<batch>`` and noted in ``<root>/snapshots``;
    later reads open that snapshot and the batches after it only, so reading stays
    proportional to the state rather than to the stream's whole history.
    """
    noted = read_if_exists(spark, f"{root}/snapshots")
    last = noted.agg(F.max("upto")).first()[0] if noted is not None else None
    parts = [] if last is None else [spark.read.parquet(f"{root}/snapshot/upto={last}").withColumn("batch", F.lit(last).cast("long"))]
    # micro-batches are numbered without gaps
    newest = -1 if last is None else last
    while (batch := read_if_exists(spark, f"{root}/updates/batch={newest + 1}")) is not None:
        newest += 1
        parts.append(batch.withColumn("batch", F.lit(newest).cast("long")))
    if not parts:
        return merge(spark.createDataFrame([], f"{schema}, batch long"))
    result = merge(reduce(DataFrame.unionByName, parts))
    if newest - (-1 if last is None else last) >= compact_every:
        path = f"{root}/snapshot/upto={newest}"
        result.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(newest,)], "upto long").coalesce(1).write.mode("append").parquet(f"{root}/snapshots")
        return spark.read.parquet(path)
    return result


def run_until_caught_up(
    df: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` on every micro-batch of what is available now,
    then stop; a later call with the same checkpoint resumes where this one ended."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
