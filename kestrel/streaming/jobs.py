"""Structured Streaming jobs over a growing rating log, order file, weather file or book.

Each job reads the files that have arrived in ``input_dir`` (Parquet with the table's
declared schema), processes what is available in micro-batches and stops; calling it
again with the same ``work_dir`` resumes from the checkpoint.  Each returns its current
result as a DataFrame read from what it has written.

* Running counts, sums and per-key values live in Spark's state store (update mode) and
  every micro-batch writes the keys it changed; the result is each key's latest value,
  read from a periodic snapshot plus the batches after it.
* ``files_per_batch`` bounds how many arriving files one micro-batch takes (all that
  have arrived when unset).
* The late-row rule of the daily counts depends on the exact order of the log, so that
  job computes it per micro-batch from the greatest time seen in earlier batches (kept
  per batch in the work folder) and the rows before it in the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.exact import GROUPS, exact_sums, rounded_total
from kestrel.functions.text import tokenize_words
from kestrel.operators.joins import lookup_join
from kestrel.operators.positions import near_running_max
from kestrel.operators.ratings import SECONDS_PER_DAY, current_titles, utc_day
from kestrel.operators.sessions import sessions
from kestrel.plans.behaviour import PAUSE
from kestrel.plans.ingest import split_valid
from kestrel.plans.orders import order_fields_of
from kestrel.plans.weather import parse_weather, skip_reason
from kestrel.sources.schemas import LINES, RATINGS
from kestrel.sources.tables import read_if_exists
from kestrel.streaming.state import (
    file_stream, latest_per_key, merged_result, read_batches, run_until_caught_up, write_batch,
)

RATING_COLUMNS = [f.name for f in RATINGS.fields]
LATE_ALLOWANCE_SECONDS = 2 * SECONDS_PER_DAY


def _updates_job(spark, stream: DataFrame, work_dir: str, keys, values, schema: str) -> DataFrame:
    """Run a stateful aggregate in update mode and return each key's latest value."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/updates", batch_id)

    run_until_caught_up(stream, f"{work_dir}/checkpoint", handle, output_mode="update")
    return merged_result(spark, work_dir, schema, lambda rows: latest_per_key(rows, keys, values))


def ingest_rating_stream(spark: SparkSession, input_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate arriving rating rows; append valid rows to ``clean`` and invalid rows'
    ``(seq, reason)`` to ``quarantine``; return the clean table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, bad = split_valid(batch)
        write_batch(bad, f"{work_dir}/quarantine", batch_id)
        write_batch(valid, f"{work_dir}/clean", batch_id)
        batch.unpersist()

    run_until_caught_up(file_stream(spark, input_dir, RATINGS, files_per_batch), f"{work_dir}/checkpoint", handle)
    clean = read_batches(spark, f"{work_dir}/clean", "seq long, user_id long, movie_id long, rating int, rated_at long")
    return clean.select(*RATING_COLUMNS)


def rating_histogram_stream(spark: SparkSession, input_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running rows per rating value (NULL one value of its own)."""
    counts = file_stream(spark, input_dir, RATINGS, files_per_batch).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return _updates_job(spark, counts, work_dir, ["rating"], ["n"], "rating int, n long")


def movie_popularity_stream(
    spark: SparkSession, input_dir: str, work_dir: str, movies: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Running rows per movie, with the title from the static ``movies`` lookup."""
    counts = file_stream(spark, input_dir, RATINGS, files_per_batch).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    latest = _updates_job(spark, counts, work_dir, ["movie_id"], ["n"], "movie_id long, n long")
    titles = current_titles(movies.select("movie_id", "title", "line_no"))
    return lookup_join(latest, titles, "movie_id", ["title"], on_missing="null", bound_by=movies).select("movie_id", "n", "title")


def daily_rating_stream(
    spark: SparkSession, input_dir: str, work_dir: str, files_per_batch: int | None = None,
    allowance_seconds: int = LATE_ALLOWANCE_SECONDS,
) -> DataFrame:
    """Rows per UTC day of rating time, dropping rows more than the allowance older than
    the greatest time among all earlier rows of the log."""
    frontier_root = f"{work_dir}/frontier"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # each batch stores the greatest time up to its end, so the last one tells all
        before_this = read_if_exists(spark, f"{frontier_root}/batch={batch_id - 1}")
        carried = before_this.first()["seen"] if before_this is not None else None
        timed = batch.select("seq", "rated_at").where(F.col("rated_at").isNotNull()).persist()
        kept, newest = near_running_max(timed, "seq", "rated_at", allowance_seconds, carried)
        write_batch(kept.groupBy(utc_day("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("n")),
                    f"{work_dir}/updates", batch_id)
        spark.createDataFrame([(newest,)], "seen long").write.mode("overwrite").parquet(f"{frontier_root}/batch={batch_id}")
        timed.unpersist()

    run_until_caught_up(file_stream(spark, input_dir, RATINGS, files_per_batch), f"{work_dir}/checkpoint", handle)
    return merged_result(
        spark, work_dir, "day date, n long",
        lambda rows: rows.groupBy("day").agg(F.sum("n").cast("long").alias("n")),
    )


def customer_spend_stream(spark: SparkSession, input_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running exact spend per customer, rounded half to even to cents when read."""
    fields = order_fields_of(file_stream(spark, input_dir, LINES, files_per_batch)).where("parsed")
    sums = fields.groupBy("customer").agg(*exact_sums("amount_text"))
    kinds = ", ".join(f"{name} decimal(38,0)" for name in GROUPS)
    latest = _updates_job(spark, sums, work_dir, ["customer"], GROUPS, f"customer string, {kinds}")
    return latest.select("customer", rounded_total().alias("total"))


def station_minimum_stream(
    spark: SparkSession, input_dir: str, work_dir: str, kind: str = "TMIN", files_per_batch: int | None = None
) -> DataFrame:
    """Running lowest ``kind`` reading per station; lines that do not parse are written
    to the quarantine with their ``line_no``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_weather(batch).persist()
        write_batch(parsed.where(~F.col("parsed")).select("line_no", "value", skip_reason().alias("reason")),
                    f"{work_dir}/quarantine", batch_id)
        low = parsed.where(F.col("parsed") & (F.col("kind") == F.lit(kind))).groupBy("station").agg(
            F.min("reading").alias("min_reading"))
        write_batch(low, f"{work_dir}/updates", batch_id)
        parsed.unpersist()

    run_until_caught_up(file_stream(spark, input_dir, LINES, files_per_batch), f"{work_dir}/checkpoint", handle)
    return merged_result(
        spark, work_dir, "station string, min_reading double",
        lambda rows: rows.groupBy("station").agg(F.min("min_reading").alias("min_reading")),
    )


def word_count_stream(spark: SparkSession, input_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of lower-cased word pieces, empty pieces included."""
    words = tokenize_words(file_stream(spark, input_dir, LINES, files_per_batch), "value")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _updates_job(spark, counts, work_dir, ["word"], ["n"], "word string, n long")


def rating_session_stream(spark: SparkSession, input_dir: str, work_dir: str, pause: int = PAUSE, files_per_batch: int | None = None) -> DataFrame:
    """Each user's rating sessions so far, however late a rating arrives.

    A late rating can lengthen, start or join sessions, so what is kept is how often each
    user rated each movie at each time.  These counts add up over batches in any order.
    """
    keys = ["user_id", "rated_at", "movie_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("rated_at IS NOT NULL").groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), f"{work_dir}/updates", batch_id)

    run_until_caught_up(file_stream(spark, input_dir, RATINGS, files_per_batch), f"{work_dir}/checkpoint", handle)
    add = lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))
    known = merged_result(spark, work_dir, "user_id long, rated_at long, movie_id long, n long", add)
    return sessions(known, "user_id", "rated_at", "movie_id", pause, "movies", times="n")
