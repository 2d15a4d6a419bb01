"""Writers for split outputs and typed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Outputs that one task writes at the same time; rows of further ones would lose their order.
MAX_OUTPUTS = 10_000


def write_splits(
    df: DataFrame,
    path: str,
    split_cols: Sequence[str],
    sort_by: Sequence[str],
    columns: Sequence[str] | None = None,
    mode: str = "overwrite",
    label: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write one tab-separated output per value of ``split_cols`` (``<path>/<col>=<value>/``),
    each sorted by ``sort_by``.

    Rows are range-partitioned on ``sort_by`` and sorted within each task, which keeps a file
    per output open, so every file is sorted and the part files of an output, in name order,
    hold consecutive key ranges.  A key holding many
    rows is spread over several ranges by the later sort columns.  ``mode="overwrite"``
    replaces output that an earlier run left in ``path``.

    ``label`` adds the split columns, or copies of rows for several splits, after the rows
    have been sorted, so that the copies are neither shuffled nor sorted.
    """
    cols = list(columns or [c for c in df.columns if c not in split_cols])
    placed = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    # without this, Spark sorts all copies by the split columns before it writes them
    conf.set(OPEN_FILES, str(max(int(before), MAX_OUTPUTS)))
    try:
        (
            (label(placed) if label else placed).select(*cols, *split_cols)
            .write.mode(mode)
            .partitionBy(*split_cols)
            .option("sep", "\t")
            .csv(path)
        )
    finally:
        conf.set(OPEN_FILES, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed Parquet table."""
    df.write.mode(mode).parquet(path)
