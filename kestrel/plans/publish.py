"""The cleaned rating dataset for release, with its companion files.

Only people with enough ratings and a complete profile are released.  People and movies get
new numbers without gaps, so that the files do not show the ids of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_bounded
from kestrel.operators.positions import global_position
from kestrel.operators.ratings import current_movies, valid_rating
from kestrel.plans.ratings import ACTIVE_RATERS_SQL, active_raters
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize, new_work_dir

PROFILE = ["age", "gender", "occupation", "zip"]
TITLE_LINE = ["title", "release_date", "video_release_date", "imdb_url"]


def _write_lines(df: DataFrame, path: str, sep: str) -> None:
    """Text lines without quoting; nulls are empty fields."""
    df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")).write.text(path)


def publish_rating_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """``seq, user_no, movie_no, rating, rated_at`` of every released rating.

    Writes under ``out_dir``:

    * ``ratings``: user, movie, rating and time, tab-separated, in an order that is random but
      the same for the same ``seed``;
    * ``users``: the released profiles, and ``movies``: each released movie's current title
      line with its genre flags, both separated by ``|`` under the new numbers;
    * ``info``: the numbers of users, movies and ratings.
    """
    ratings = read_table(spark, data_dir, "ratings", columns=["seq", "user_id", "movie_id", "rating", "rated_at"]).where(valid_rating())
    users = materialize(global_position(active_raters(spark, data_dir).select("user_id", *PROFILE), "user_id", "user_no"), "released-users")
    kept = materialize(ratings.join(broadcast_if_bounded(users.select("user_id", "user_no")), "user_id"), "released-ratings")
    movies = materialize(global_position(kept.select("movie_id").distinct(), "movie_id", "movie_no"), "released-movies")
    out_dir = out_dir or new_work_dir(spark, "released-dataset")
    kept.join(broadcast_if_bounded(movies), "movie_id").select("seq", "user_no", "movie_no", "rating", "rated_at").write.parquet(f"{out_dir}/numbered")
    released = spark.read.parquet(f"{out_dir}/numbered")

    place = F.xxhash64(F.lit(seed), "seq")
    mixed = released.withColumn("place", place).repartitionByRange("place", "seq").sortWithinPartitions("place", "seq")
    _write_lines(mixed.select("user_no", "movie_no", "rating", "rated_at"), f"{out_dir}/ratings", "\t")
    _write_lines(users.orderBy("user_no").select("user_no", *PROFILE), f"{out_dir}/users", "|")
    titles = current_movies(read_table(spark, data_dir, "movies"), [*TITLE_LINE, "genre_flags"])
    flags = F.array_join(F.col("genre_flags").cast("array<string>"), "|").alias("genre_flags")
    _write_lines(movies.join(titles, "movie_id", "left").orderBy("movie_no").select("movie_no", *TITLE_LINE, flags), f"{out_dir}/movies", "|")
    info = [(f"{table.count()} {name}",) for table, name in ((users, "users"), (movies, "items"), (released, "ratings"))]
    spark.createDataFrame(info, "value string").coalesce(1).write.text(f"{out_dir}/info")
    return released


PUBLISH_RATING_DATASET_SQL = f"""
WITH k AS (SELECT r.* FROM ratings r JOIN ({ACTIVE_RATERS_SQL}) a ON a.user_id = r.user_id WHERE r.rating BETWEEN 1 AND 5)
SELECT seq, dense_rank() OVER (ORDER BY user_id) AS user_no, dense_rank() OVER (ORDER BY movie_id) AS movie_no, rating, rated_at FROM k
"""
