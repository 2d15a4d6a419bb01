"""A search index over the book text (``book_lines``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import lowercase, word_pieces
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import new_work_dir


def index_words(lines: DataFrame) -> DataFrame:
    """``word, line_no, n, line_count, weight`` of every word in every line (``line_no``, ``value``).

    ``weight`` is ``n`` times the logarithm of how many lines there are for each line that
    holds the word: a word in every line tells nothing, a rare one much.
    """
    pieces = lines.select("line_no", F.explode(F.transform(word_pieces("value"), lowercase)).alias("word")).where("word <> ''")
    held = pieces.groupBy("word", "line_no").agg(F.count(F.lit(1)).alias("n"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("line_count"))
    weight = F.col("n") * F.ln(F.lit(float(lines.count())) / F.col("line_count"))
    # common words hold most rows: their counts go to the rows while all words are known to be few
    return held.join(broadcast_if_bounded(counts), "word").select("word", "line_no", "n", "line_count", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Write an index in ranges of words, so that a search reads only the files that may hold its words.

    A common word continues over several ranges by its line numbers.
    """
    index.repartitionByRange("word", "line_no").sortWithinPartitions("word", "line_no").write.parquet(path)


def book_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the index of the book, write it under ``out_dir`` and return it as written."""
    path = f"{out_dir or new_work_dir(spark, 'book-index')}/words"
    write_index(index_words(read_table(spark, data_dir, "book_lines")), path)
    return spark.read.parquet(path)


BOOK_SEARCH_INDEX_SQL = r"""
WITH p AS (SELECT line_no, lower(unnest(regexp_split_to_array(value, '[^\p{L}\p{N}_]+'))) AS word FROM book_lines),
n AS (SELECT word, line_no, count(*) AS n FROM p WHERE word <> '' GROUP BY ALL)
SELECT word, line_no, n, count(*) OVER (PARTITION BY word) AS line_count,
       n * ln((SELECT count(*) FROM book_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM n
"""


def search(index: DataFrame, words: Sequence[str], k: int = 10) -> DataFrame:
    """``line_no, matched, score``: the k lines that hold most of the words, then those with the greatest weights."""
    found = index.where(F.col("word").isin([w.lower() for w in words])).groupBy("line_no").agg(F.count(F.lit(1)).alias("matched"), F.sum("weight").alias("score"))
    return found.orderBy(F.desc("matched"), F.desc("score"), "line_no").limit(k)
