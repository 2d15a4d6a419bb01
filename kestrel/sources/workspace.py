"""Work folders for jobs that write output, quarantines, models or checkpoints.

Everything a job writes goes under the shared folder that the cluster names in
``spark.checkpoint.dir``; on a cluster that folder is visible to every executor, so
written tables and reliable checkpoints survive the loss of an executor.  Only a
local-mode session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured on first use in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/kestrel/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back.

    Later steps then read the written rows instead of recomputing them, and the plan
    (lineage) behind them is cut: if an executor is lost, only work after this point is
    recomputed.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
