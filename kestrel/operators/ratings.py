"""Rating-log building blocks shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.latest import latest_by_key

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(col: str | Column = "rating") -> Column:
    """True for a star rating from 1 to 5; NULL and out-of-range values are False."""
    c = _col(col)
    return c.isNotNull() & c.between(1, 5)


def utc_day(seconds: str | Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: str | Column) -> Column:
    """First day of the UTC calendar month of Unix seconds."""
    return F.trunc(utc_day(seconds), "month")


def rating_problem() -> Column:
    """Why a ratings row is invalid, or NULL when it is valid: every field present and
    the rating an integer from 1 to 5."""
    return (
        F.when(F.col("seq").isNull(), F.lit("missing seq"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("movie_id").isNull(), F.lit("missing movie_id"))
        .when(F.col("rating").isNull(), F.lit("missing rating"))
        .when(~F.col("rating").between(1, 5), F.lit("rating out of range"))
        .when(F.col("rated_at").isNull(), F.lit("missing rated_at"))
    )


def current_titles(movies: DataFrame) -> DataFrame:
    """``(movie_id, title)``: the title of each movie's row with the greatest ``line_no``."""
    return latest_by_key(movies, ["movie_id"], ["line_no"], ["title"]).select("movie_id", "title")


def current_movies(movies: DataFrame, values: list[str]) -> DataFrame:
    """Each movie's latest row (greatest ``line_no``), with the chosen columns."""
    return latest_by_key(movies, ["movie_id"], ["line_no"], values).select("movie_id", *values)
