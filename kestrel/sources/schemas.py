"""Declared schemas of the raw tables.  Ids are 64-bit; text tables hold one line per row."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RATINGS = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("rated_at", LongType()),
    ]
)

MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("release_date", StringType()),
        StructField("video_release_date", StringType()),
        StructField("imdb_url", StringType()),
        StructField("genre_flags", ArrayType(IntegerType())),
        StructField("line_no", LongType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("occupation", StringType()),
        StructField("zip", StringType()),
    ]
)

PEOPLE = StructType(
    [
        StructField("person_id", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("friends", IntegerType()),
    ]
)

LINES = StructType([StructField("line_no", LongType()), StructField("value", StringType())])
