"""Reports over the rating log (``ratings``), the title file (``movies``) and profiles (``users``).

Each job reads the Parquet tables under ``data_dir`` and returns a lazy DataFrame; the
caller chooses the action.  The ``*_SQL`` constants state the same results in plain
SQL over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import aggregate, analyses, ranking, sketches
from kestrel.operators.joins import broadcast_if_bounded, lookup_join
from kestrel.operators.latest import first_and_last_by_key, first_occurrences, repeated_rows
from kestrel.operators.positions import ordinal_by_key, running_max_before
from kestrel.operators.ratings import current_movies, current_titles, utc_day, utc_month, valid_rating
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_tsv_typed

RATING_COLUMNS = ["seq", "user_id", "movie_id", "rating", "rated_at"]
LINE_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", columns=list(cols) or RATING_COLUMNS)


def _titles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    movies = read_table(spark, data_dir, "movies", columns=["movie_id", "title", "line_no"])
    return current_titles(movies), movies


# --- popularity -------------------------------------------------------------------------

def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movie_id, n, title)``: rating rows per rated movie with its current title,
    least rated first; a rated movie without a title fails the job."""
    titles, _ = _titles(spark, data_dir)
    return analyses.item_popularity(_ratings(spark, data_dir, "movie_id"), titles, "movie_id", "title")


def movie_popularity_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity report the other way round: most rated first, ties by movie id."""
    titles, _ = _titles(spark, data_dir)
    return analyses.item_popularity(
        _ratings(spark, data_dir, "movie_id"), titles, "movie_id", "title", ascending=False
    )


MOVIE_POPULARITY_DESCENDING_SQL = """
WITH titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY movie_id)
SELECT r.movie_id, count(*) AS n, t.title
FROM ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id
GROUP BY r.movie_id, t.title
ORDER BY n DESC, r.movie_id
"""


MOVIE_POPULARITY_SQL = """
WITH titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY movie_id)
SELECT r.movie_id, count(*) AS n, t.title
FROM ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id
GROUP BY r.movie_id, t.title
ORDER BY n, r.movie_id
"""


def movie_popularity_from_file(spark: SparkSession, path: str) -> DataFrame:
    """``(movie_id, n)``: rating lines per movie of a tab-separated log file, least rated first.

    The file has user, movie, rating and time without a header; only the movie counts here.
    """
    log = read_tsv_typed(spark, path, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    counts = aggregate.count_by_key(log.where("movie_id IS NOT NULL"), "movie_id")
    return ranking.sort_by_measure(counts, "n", True, ["movie_id"])


MOVIE_POPULARITY_FROM_FILE_SQL = """
SELECT movie_id, count(*) AS n FROM (SELECT TRY_CAST(string_split(value, chr(9))[2] AS BIGINT) AS movie_id FROM rating_lines)
WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY n, movie_id
"""


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with the most rating rows, ties by movie id, ranked 1..k, with titles."""
    counts = aggregate.count_by_key(_ratings(spark, data_dir, "movie_id"), "movie_id")
    top = ranking.top_k(counts, "n", ["movie_id"], k)
    # only the k winners need titles: cut the title file down to them (k rows, broadcast)
    movies = read_table(spark, data_dir, "movies", columns=["movie_id", "title", "line_no"])
    wanted = movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi")
    named = top.join(current_titles(wanted), "movie_id", "left")
    ranked = ranking.with_rank(named, [F.col("n").desc(), F.col("movie_id").asc()])
    return ranked.select("rank", "movie_id", "n", "title").orderBy("rank")


MOST_RATED_MOVIES_SQL = """
WITH titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY movie_id),
counts AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
top AS (SELECT movie_id, n, CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank FROM counts)
SELECT rank, top.movie_id, n, title FROM top LEFT JOIN titles USING (movie_id)
WHERE rank <= 10 ORDER BY rank
"""


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie with valid ratings: count, sum, unrounded mean and title (NULL if none)."""
    ratings = _ratings(spark, data_dir, "movie_id", "rating").where(valid_rating())
    stats = aggregate.mean_by_key(ratings, "movie_id", "rating")
    titles, movies = _titles(spark, data_dir)
    named = lookup_join(stats, titles, "movie_id", ["title"], on_missing="null", bound_by=movies)
    return named.select("movie_id", "n", F.col("total").cast("long").alias("total"), "mean", "title")


MOVIE_MEAN_RATING_SQL = """
WITH titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY movie_id)
SELECT r.movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS total,
       sum(rating) / count(*) AS mean, t.title
FROM ratings r LEFT JOIN titles t ON r.movie_id = t.movie_id
WHERE rating BETWEEN 1 AND 5
GROUP BY r.movie_id, t.title
"""


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie with valid ratings: how many of them are 1, 2, 3, 4 and 5 stars."""
    ratings = _ratings(spark, data_dir, "movie_id", "rating").where(valid_rating())
    return aggregate.value_distribution(ratings, "movie_id", "rating", [1, 2, 3, 4, 5], "r")


MOVIE_RATING_DISTRIBUTION_SQL = """
SELECT movie_id,
  count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
  count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
  count(*) FILTER (WHERE rating = 5) AS r5
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value (NULL a value of its own), rarest first, ties by value."""
    return analyses.rating_histogram(_ratings(spark, data_dir, "rating"), "rating")


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY n, rating NULLS FIRST
"""


def rating_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct users, distinct movies and rating rows."""
    s = aggregate.interaction_summary(_ratings(spark, data_dir, "user_id", "movie_id"), "user_id", "movie_id")
    return s.select("users", F.col("items").alias("movies"), F.col("rows").alias("ratings"))


RATING_DATA_SUMMARY_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS ratings FROM ratings
"""


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: all rows, valid rows and distinct movies."""
    ratings = _ratings(spark, data_dir, "user_id", "movie_id", "rating")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(valid_rating(), 1)).alias("valid"),
        F.count_distinct("movie_id").alias("movies"),
    )


USER_RATING_COUNTS_SQL = """
SELECT user_id, count(*) AS n, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid,
       count(DISTINCT movie_id) AS movies
FROM ratings GROUP BY user_id
"""


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n lines of the log in file (``seq``) order."""
    return ranking.preview(_ratings(spark, data_dir), n, ["seq"])


RATINGS_PREVIEW_SQL = "SELECT * FROM ratings ORDER BY seq LIMIT 5"


# --- log hygiene -------------------------------------------------------------------------

def deduplicate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without repeated lines, each group's first line in file order kept."""
    return first_occurrences(_ratings(spark, data_dir), LINE_COLUMNS, "seq")


DEDUPLICATE_RATING_LINES_SQL = """
SELECT min(seq) AS seq, user_id, movie_id, rating, rated_at
FROM ratings GROUP BY user_id, movie_id, rating, rated_at
"""


def user_rating_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's 1-based position among its user's rows in file order."""
    ratings = _ratings(spark, data_dir, "seq", "user_id")
    return ordinal_by_key(ratings, "user_id", "seq").select("seq", "user_id", "ordinal")


USER_RATING_ORDINALS_SQL = """
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS ordinal FROM ratings
"""


def quality_report(ratings: DataFrame) -> DataFrame:
    """One row of log health counts: invalid, repeated and late rows.

    The three parts are separate aggregates whose one-row results are added up, so no
    part ever needs the rows of another.
    """
    zero = F.lit(0).cast("long")
    basic = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), 1)).alias("bad_rating"),
        F.count(F.when(F.col("rated_at").isNull(), 1)).alias("null_time"),
    ).select("*", zero.alias("repeats"), zero.alias("late"))
    repeats = repeated_rows(ratings, LINE_COLUMNS).select(
        *[zero.alias(c) for c in ("rows", "null_rating", "bad_rating", "null_time")], "repeats", zero.alias("late")
    )
    timed = running_max_before(ratings.select("seq", "rated_at"), "seq", "rated_at", "_before")
    late = timed.agg(F.count(F.when(F.col("rated_at") < F.col("_before"), 1)).alias("late")).select(
        *[zero.alias(c) for c in ("rows", "null_rating", "bad_rating", "null_time", "repeats")], "late"
    )
    parts = basic.unionByName(repeats).unionByName(late)
    return parts.agg(*[F.sum(c).cast("long").alias(c) for c in basic.columns])


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(_ratings(spark, data_dir))


RATING_QUALITY_REPORT_SQL = """
WITH prior AS (
  SELECT rated_at, max(rated_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ratings),
grp AS (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id, rating, rated_at)
SELECT (SELECT count(*) FROM ratings) AS rows,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_rating,
       (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) AS bad_rating,
       (SELECT count(*) FROM ratings WHERE rated_at IS NULL) AS null_time,
       (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM grp) AS repeats,
       (SELECT count(*) FROM prior WHERE rated_at < before) AS late
"""


# --- time --------------------------------------------------------------------------------

def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with timed rows: first and last time, distinct UTC days and rows."""
    timed = _ratings(spark, data_dir, "user_id", "rated_at").where(F.col("rated_at").isNotNull())
    return timed.groupBy("user_id").agg(
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.count_distinct(utc_day("rated_at")).alias("days"),
        F.count(F.lit(1)).alias("n"),
    )


USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at,
       count(DISTINCT CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE)) AS days, count(*) AS n
FROM ratings WHERE rated_at IS NOT NULL GROUP BY user_id
"""


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct raters per UTC day of the rating time."""
    timed = _ratings(spark, data_dir, "user_id", "rated_at").where(F.col("rated_at").isNotNull())
    return timed.groupBy(utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")
    )


DAILY_RATING_COUNTS_SQL = """
SELECT CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(DISTINCT user_id) AS users
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def monthly_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters and rows per UTC calendar month."""
    timed = _ratings(spark, data_dir, "user_id", "rated_at").where(F.col("rated_at").isNotNull())
    return timed.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("n")
    )


MONTHLY_ACTIVE_RATERS_SQL = """
SELECT CAST(date_trunc('month', CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(DISTINCT user_id) AS users, count(*) AS n
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


# --- titles ------------------------------------------------------------------------------

def movie_title_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies listed more than once in the title file, with the first and winning titles."""
    movies = read_table(spark, data_dir, "movies", columns=["movie_id", "title", "line_no"])
    both = first_and_last_by_key(movies, "movie_id", "line_no", "title", "first_title", "current_title", "lines")
    return both.where(F.col("lines") >= 2).select("movie_id", "lines", "first_title", "current_title")


MOVIE_TITLE_OVERRIDES_SQL = """
SELECT movie_id, count(*) AS lines, arg_min(title, line_no) AS first_title, arg_max(title, line_no) AS current_title
FROM movies GROUP BY movie_id HAVING count(*) >= 2
"""


def movie_titles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title lookup built straight from the ``movies`` table."""
    titles, _ = _titles(spark, data_dir)
    return titles


MOVIE_TITLES_SQL = "SELECT movie_id, arg_max(title, line_no) AS title FROM movies GROUP BY movie_id"


# --- genres and profiles -----------------------------------------------------------------

def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings and their mean per genre flag position of each movie's current flags.

    Ratings are first reduced to one ``(count, sum)`` row per movie, so only that small
    table meets the genre flags and is multiplied by them.
    """
    ratings = _ratings(spark, data_dir, "movie_id", "rating").where(valid_rating())
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    movies = read_table(spark, data_dir, "movies", columns=["movie_id", "genre_flags", "line_no"])
    flags = current_movies(movies, ["genre_flags"])
    flags = broadcast_if_bounded(flags, bound_by=movies)
    genres = per_movie.join(flags, "movie_id").select(
        "c", "s", F.posexplode("genre_flags").alias("pos", "flag")
    ).where(F.col("flag") == 1)
    return genres.groupBy((F.col("pos") + 1).cast("int").alias("genre")).agg(
        F.sum("c").cast("long").alias("n"), (F.sum("s") / F.sum("c")).alias("mean")
    )


GENRE_POPULARITY_SQL = """
WITH cur AS (SELECT movie_id, arg_max(genre_flags, line_no) AS flags FROM movies GROUP BY movie_id),
g AS (SELECT r.rating, CAST(i AS INTEGER) AS genre
      FROM ratings r JOIN cur c ON r.movie_id = c.movie_id, range(1, 20) t(i)
      WHERE r.rating BETWEEN 1 AND 5 AND c.flags[i] = 1)
SELECT genre, count(*) AS n, avg(rating) AS mean FROM g GROUP BY genre
"""


def _trimmed_lower(col: str):
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def occupation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters, valid ratings and mean rating per trimmed, lower-cased occupation.

    Ratings are reduced per user before the join, so a bulk account is one row there.
    """
    ratings = _ratings(spark, data_dir, "user_id", "rating").where(valid_rating())
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    users = read_table(spark, data_dir, "users", columns=["user_id", "occupation"])
    joined = per_user.join(broadcast_if_bounded(users), "user_id")
    return joined.groupBy(_trimmed_lower("occupation").alias("occupation")).agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("c").cast("long").alias("n"),
        (F.sum("s") / F.sum("c")).alias("mean"),
    )


OCCUPATION_ACTIVITY_SQL = r"""
SELECT lower(regexp_replace(u.occupation, '^\s+|\s+$', '', 'g')) AS occupation,
       count(DISTINCT r.user_id) AS users, count(*) AS n, avg(r.rating) AS mean
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1
"""


def users_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per occupation exactly as stored, most common first, ties by occupation."""
    users = read_table(spark, data_dir, "users", columns=["occupation"])
    counts = aggregate.count_by_value(users, "occupation")
    return ranking.sort_by_measure(counts, "n", False, ["occupation"])


USERS_BY_OCCUPATION_SQL = """
SELECT occupation, count(*) AS n FROM users GROUP BY occupation ORDER BY n DESC, occupation NULLS FIRST
"""


def active_raters(spark: SparkSession, data_dir: str, min_valid: int = 20) -> DataFrame:
    """Users with at least ``min_valid`` valid ratings and exactly one complete profile row."""
    ratings = _ratings(spark, data_dir, "user_id", "rating").where(valid_rating())
    users = read_table(spark, data_dir, "users")
    return analyses.filter_active_entities(ratings, users, "user_id", min_valid, count_out="valid")


ACTIVE_RATERS_SQL = """
WITH v AS (SELECT user_id, count(*) AS valid FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id HAVING count(*) >= 20),
one AS (SELECT user_id FROM users GROUP BY user_id HAVING count(*) = 1)
SELECT u.user_id, u.age, u.gender, u.occupation, u.zip, v.valid
FROM v JOIN users u ON u.user_id = v.user_id JOIN one o ON o.user_id = u.user_id
WHERE u.age IS NOT NULL AND u.gender IS NOT NULL AND u.occupation IS NOT NULL AND u.zip IS NOT NULL
"""


# --- sketches ----------------------------------------------------------------------------

def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, 1% relative standard error)."""
    ratings = _ratings(spark, data_dir, "movie_id", "user_id")
    return sketches.approx_distinct_by_key(ratings, "movie_id", "user_id", "raters", rsd=0.01)


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-rating count and median rating per movie.

    Valid ratings take only the values 1 to 5, so five counters per movie (one hash
    aggregate, combined before the shuffle) give the exact lower median: the smallest
    value whose running count reaches half the ratings.  That is within any rank error
    and needs no quantile summary per movie; ``sketches.approx_median_by_key`` covers
    measures with many values.
    """
    ratings = _ratings(spark, data_dir, "movie_id", "rating").where(valid_rating())
    dist = aggregate.value_distribution(ratings, "movie_id", "rating", [1, 2, 3, 4, 5], "r")
    n = sum(F.col(f"r{v}") for v in range(1, 6))
    running = [sum(F.col(f"r{v}") for v in range(1, top + 1)) for top in range(1, 6)]
    median = F.when(running[0] * 2 >= n, 1)
    for v in range(2, 6):
        median = median.when(running[v - 1] * 2 >= n, v)
    return dist.select("movie_id", n.alias("n"), median.cast("int").alias("median"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre flag position (of each movie's current flags): valid ratings
    and their mean.  Ratings meet the genre flags in the tasks that read them, which keep
    one sum per user and genre and not one per user and movie."""
    ratings = _ratings(spark, data_dir, "user_id", "movie_id", "rating").where(valid_rating())
    movies = read_table(spark, data_dir, "movies", columns=["movie_id", "genre_flags", "line_no"])
    flags = broadcast_if_bounded(current_movies(movies, ["genre_flags"]), bound_by=movies)
    genres = ratings.join(flags, "movie_id").select(
        "user_id", "rating", F.posexplode("genre_flags").alias("pos", "flag")
    ).where(F.col("flag") == 1)
    return genres.groupBy("user_id", (F.col("pos") + 1).cast("int").alias("genre")).agg(
        F.count(F.lit(1)).alias("n"), (F.sum("rating") / F.count(F.lit(1))).alias("mean")
    )


USER_GENRE_PROFILE_SQL = """
WITH cur AS (SELECT movie_id, arg_max(genre_flags, line_no) AS flags FROM movies GROUP BY movie_id)
SELECT r.user_id, CAST(i AS INTEGER) AS genre, count(*) AS n, avg(r.rating) AS mean
FROM ratings r JOIN cur c ON r.movie_id = c.movie_id, range(1, 20) t(i)
WHERE r.rating BETWEEN 1 AND 5 AND c.flags[i] = 1
GROUP BY r.user_id, i
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month in which users first rated (cohort) and months since then: how many of
    those users rated, of how many."""
    timed = _ratings(spark, data_dir, "user_id", "rated_at").where(F.col("rated_at").isNotNull())
    # one row per user and active month; a bulk account shrinks to its months before the shuffle
    months = timed.select("user_id", utc_month("rated_at").alias("month")).distinct()
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    after = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = cohorts.groupBy("cohort", after.cast("int").alias("months_after")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("users") / F.col("cohort_size"))


RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month
           FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_after, count(*) AS users, cohort_size,
       count(*) / cohort_size AS share
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, months_after, cohort_size
"""
