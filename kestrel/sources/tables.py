"""Parquet table access: one file or folder per table under a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.sources import schemas

DECLARED = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "users": schemas.USERS,
    "people": schemas.PEOPLE,
    "weather_lines": schemas.LINES,
    "order_lines": schemas.LINES,
    "book_lines": schemas.LINES,
    "hero_name_lines": schemas.LINES,
    "hero_graph_lines": schemas.LINES,
    "rating_lines": schemas.LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema.

    Selecting ``columns`` here lets the Parquet scan read only those columns, and any
    later filter on them is pushed into the scan by the optimizer.
    """
    schema = schema or DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when there is no such path.

    Any other failure, such as a damaged or unreadable folder, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
