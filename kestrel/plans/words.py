"""Word frequencies over the book text (``book_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokenize_words
from kestrel.operators import aggregate, analyses, ranking, sketches
from kestrel.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines", columns=["value"])


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, n)`` most frequent first, ties by word."""
    return ranking.sort_by_measure(aggregate.count_by_value(words, "word"), "n", False, ["word"])


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces between single spaces exactly as written, empty pieces included."""
    return analyses.word_count_raw(_lines(spark, data_dir), "value")


WORD_COUNT_RAW_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines)
GROUP BY word ORDER BY n DESC, word
"""


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased pieces between runs of non-word characters, empty pieces included."""
    return analyses.word_count_normalized(_lines(spark, data_dir), "value")


WORD_COUNT_NORMALIZED_SQL = r"""
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[^\p{L}\p{N}_]+')) AS word FROM book_lines)
GROUP BY 1 ORDER BY n DESC, word
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated distinct normalised words and the exact number of word pieces."""
    words = tokenize_words(_lines(spark, data_dir), "value")
    return words.agg(
        F.approx_count_distinct("word", 0.01).alias("words"), F.count(F.lit(1)).alias("tokens")
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with at least about 0.1% of all word pieces, with estimated counts, from
    bounded per-task frequency summaries."""
    words = tokenize_words(_lines(spark, data_dir), "value")
    hitters = sketches.heavy_hitters(words, "word", report_share=0.001, floor_share=0.0005)
    return hitters.select(F.col("item").alias("word"), "n")
