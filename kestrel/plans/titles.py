"""The movie title lookup read from the title file: Latin-1, pipe-separated lines of
``movie_id|title|...``, where a later line for a movie overrides an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.latest import latest_by_key
from kestrel.sources.sinks import write_table
from kestrel.sources.text import read_lookup
from kestrel.sources.workspace import new_work_dir


def movie_titles_from_file(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", out_dir: str | None = None
) -> DataFrame:
    """Read the title file, keep each movie's last line, write the lookup as a table and
    return it.  Titles are kept byte for byte; an empty title stays an empty string."""
    lines = read_lookup(spark, path, key="movie_id", value="title", sep="|", encoding=encoding)
    lookup = latest_by_key(lines, ["movie_id"], ["line_no"], ["title"]).select("movie_id", "title")
    out_dir = out_dir or new_work_dir(spark, "movie-titles")
    write_table(lookup, out_dir)
    return spark.read.parquet(out_dir)
