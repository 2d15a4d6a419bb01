"""Loading the rating log into a clean typed table, and keeping a latest-rating table.

* ``ingest_ratings`` validates every row, writes the valid rows unchanged and sets the
  others aside in a quarantine with their ``seq`` and the reason.
* ``upsert_latest_ratings`` merges the log into a table keyed by (user, movie) batch by
  batch; a newer rating (by time, then ``seq``) replaces the stored one, in whatever order
  the batches come, and the table records which batches it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.fields import split_on
from kestrel.operators.latest import first_occurrences, merge_latest
from kestrel.operators.ratings import rating_problem, valid_rating
from kestrel.sources.schemas import RATINGS
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_if_exists, read_table, table_path
from kestrel.sources.workspace import new_work_dir

RATING_COLUMNS = [f.name for f in RATINGS.fields]


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantine rows (seq, reason))``."""
    checked = ratings.withColumn("_reason", rating_problem())
    valid = checked.where(F.col("_reason").isNull()).select(*RATING_COLUMNS)
    bad = checked.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return valid, bad


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the log under its declared schema, write ``clean`` and ``quarantine`` tables
    under ``out_dir`` and return the clean table."""
    ratings = spark.read.schema(RATINGS).parquet(table_path(data_dir, "ratings"))
    out_dir = out_dir or new_work_dir(spark, "ingest-ratings")
    valid, bad = split_valid(ratings)
    write_table(bad, f"{out_dir}/quarantine")
    write_table(valid, f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


INGEST_RATINGS_SQL = """
SELECT * FROM ratings
WHERE seq IS NOT NULL AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
  AND rating BETWEEN 1 AND 5
"""

KEYS = ["user_id", "movie_id"]
ORDER = ["rated_at", "seq"]
VALUES = ["rating"]


def _current(spark: SparkSession, target_dir: str) -> tuple[int, str | None, set[str]]:
    """Number and folder of the table's last complete version, and the batches that it holds."""
    held = read_if_exists(spark, f"{target_dir}/batches")
    if held is None:
        return 0, None, set()
    last = held.agg(F.max("version")).first()[0]
    # one row for each batch
    rows = held.where(F.col("version") == last).collect()
    return last, rows[0].path, {r.batch for r in rows}


def _complete(spark: SparkSession, target_dir: str, version: int, path: str, batches: set[str]) -> None:
    """Make a written version the current one, by listing its batches in a single file."""
    rows = [(version, path, name) for name in sorted(batches)]
    spark.createDataFrame(rows, "version long, path string, batch string").coalesce(1).write.mode("append").parquet(f"{target_dir}/batches")


def merge_batch(spark: SparkSession, target_dir: str, name: str, rows: DataFrame) -> None:
    """Merge one batch of ratings into the latest-rating table in ``target_dir``.

    One job takes the newest row of each user and movie from the stored table and the batch,
    and writes the next version of the table beside the current one.  The batch is then listed
    as merged, by name, so merging it again changes nothing.  Batches can come in any order.
    A run that stops leaves the current version as it was.
    """
    version, path, merged = _current(spark, target_dir)
    if name in merged:
        return
    stored = spark.read.parquet(path) if path else None
    timed = rows.where(valid_rating() & F.col("rated_at").isNotNull())
    path = f"{target_dir}/tables/{version + 1}-{uuid.uuid4().hex[:12]}"
    merge_latest(stored, timed, KEYS, ORDER, VALUES).write.parquet(path)
    _complete(spark, target_dir, version + 1, path, merged | {name})


def latest_ratings(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current version of the latest-rating table: one row for each user and movie."""
    _, path, _ = _current(spark, target_dir)
    if path is None:
        return spark.createDataFrame([], "user_id long, movie_id long, rating int, rated_at long, seq long")
    return spark.read.parquet(path)


def upsert_latest_ratings(spark: SparkSession, data_dir: str, target_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Merge the rating log into the latest-rating table in ``batches`` parts and return the table.

    A part is known by its range of ``seq``, its size and a checksum of its rows.  A run that
    was stopped goes on with the parts that are missing, and a log that has changed anywhere
    since the last run is merged where it has.
    """
    ratings = spark.read.schema(RATINGS).parquet(table_path(data_dir, "ratings"))
    target_dir = target_dir or new_work_dir(spark, "latest-ratings")
    low, high = ratings.agg(F.min("seq"), F.max("seq")).first()
    if low is not None:
        part = F.floor((F.col("seq") - low) / ((high - low) // batches + 1))
        found = ratings.groupBy(part.alias("part")).agg(
            F.min("seq").alias("first"), F.max("seq").alias("last"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*RATING_COLUMNS)).alias("sum")
        )
        for r in found.orderBy("part").collect():
            merge_batch(spark, target_dir, f"{r.first}-{r.last} {r.n} {r.sum}", ratings.where(F.col("seq").between(r.first, r.last)))
    return latest_ratings(spark, target_dir)


UPSERT_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, seq)) AS rating, max(rated_at) AS rated_at,
       arg_max(seq, (rated_at, seq)) AS seq
FROM ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY user_id, movie_id
"""


LINE_FIELDS = {"user_id": "bigint", "movie_id": "bigint", "rating": "bigint", "rated_at": "bigint"}


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``line_no, value, reason`` and the typed fields of tab-separated rating lines;
    ``reason`` is NULL for good lines."""
    parts = F.col("_parts")
    number = lambda i: F.when(F.get(parts, i).rlike(r"\A-?[0-9]+\z"), F.get(parts, i).try_cast("bigint"))
    # a generator ends the projection, so the optimizer cannot repeat the split for each field
    parted = lines.withColumn("_parts", F.explode(F.array(split_on(F.regexp_replace("value", r"\r\z", ""), "\t"))))
    typed = parted.withColumns(
        {name: number(i) for i, name in enumerate(LINE_FIELDS)}
    )
    missing = F.lit(False)
    for name in LINE_FIELDS:
        missing = missing | F.col(name).isNull()
    reason = (
        F.when(F.size(parts) != len(LINE_FIELDS), "not four fields")
        .when(missing, "a field is not an integer")
        .when(~F.col("rating").between(1, 5), "rating is not from 1 to 5")
    )
    return typed.withColumn("reason", reason).drop("_parts")


def load_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a raw tab-separated rating log: good lines without repeats become the typed
    table ``clean``, all others go to ``quarantine`` with their text and the reason."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    out_dir = out_dir or new_work_dir(spark, "rating-lines")
    write_table(parsed.where("reason IS NOT NULL").select("line_no", "value", "reason"), f"{out_dir}/quarantine")
    good = parsed.where("reason IS NULL").select("line_no", *LINE_FIELDS)
    first = first_occurrences(good, list(LINE_FIELDS), "line_no").withColumn("rating", F.col("rating").cast("int"))
    write_table(first, f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


LOAD_RATING_LINES_SQL = r"""
WITH p AS (SELECT line_no, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM rating_lines),
n AS (SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
             TRY_CAST(f[3] AS BIGINT) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_at
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
        AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+'))
SELECT min(line_no) AS line_no, user_id, movie_id, CAST(rating AS INTEGER) AS rating, rated_at FROM n
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY user_id, movie_id, rating, rated_at
"""
