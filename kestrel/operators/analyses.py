"""The classic questions, as functions of DataFrames and column names.

Each composes the building blocks in this package, so it works on any table of the
right shape; the jobs in ``kestrel.plans`` bind them to the project's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import tokenize_literal, tokenize_words
from kestrel.operators import aggregate, graph, ranking
from kestrel.operators.joins import broadcast_if_bounded, lookup_join


def rating_histogram(df: DataFrame, rating: str) -> DataFrame:
    """``(rating, n)``: rows per value, rarest first, ties by value (NULL first)."""
    counts = aggregate.count_by_value(df, rating)
    return ranking.sort_by_measure(counts, "n", True, [rating])


def cohort_mean(df: DataFrame, cohort: str, measure: str) -> DataFrame:
    """``(cohort, total, n, mean)`` over rows where both columns are present."""
    present = df.where(F.col(cohort).isNotNull() & F.col(measure).isNotNull())
    return aggregate.mean_by_key(present, cohort, measure).select(
        cohort, F.col("total").cast("long").alias("total"), "n", "mean"
    )


def station_minimum(df: DataFrame, station: str, kind: str, value: str, wanted: str = "TMIN") -> DataFrame:
    """``(station, min_value)`` over readings of exactly the ``wanted`` kind; stations
    without such a reading are absent."""
    picked = df.where(F.col(kind) == F.lit(wanted))
    return aggregate.min_by_key(picked, station, value, "min_value")


def customer_spend(df: DataFrame, customer: str, amount: str) -> DataFrame:
    """``(customer, total)``: exact totals, largest first, rounded half to even to cents
    only after summing and sorting.  ``amount`` should be an exact decimal column."""
    sums = aggregate.sum_by_key(df, customer, amount, "_sum")
    ordered = sums.orderBy(F.col("_sum").desc(), F.col(customer).asc())
    return ordered.select(customer, F.bround("_sum", 2).alias("total"))


def word_count_raw(lines: DataFrame, col: str) -> DataFrame:
    """``(word, n)`` over pieces between single spaces, most frequent first."""
    counts = aggregate.count_by_value(tokenize_literal(lines, col, " "), "word")
    return ranking.sort_by_measure(counts, "n", False, ["word"])


def word_count_normalized(lines: DataFrame, col: str) -> DataFrame:
    """``(word, n)`` over lower-cased word pieces, most frequent first."""
    counts = aggregate.count_by_value(tokenize_words(lines, col), "word")
    return ranking.sort_by_measure(counts, "n", False, ["word"])


def range_segment(df: DataFrame, col: str, low: int = 13, high: int = 19) -> DataFrame:
    """Every column of the rows with ``low <= col <= high``."""
    return df.where(F.col(col).between(low, high))


def item_popularity(
    facts: DataFrame, items: DataFrame, key: str, title: str, ascending: bool = True
) -> DataFrame:
    """``(key, n, title)``: fact rows per item with its title, least popular first by
    default, ties by key; an item without a title row fails the job."""
    counts = aggregate.count_by_key(facts, key)
    named = lookup_join(counts, items.select(key, title), key, [title], on_missing="error", bound_by=items)
    return ranking.sort_by_measure(named.select(key, "n", title), "n", ascending, [key])


def _connected(lines: DataFrame, names: DataFrame) -> DataFrame:
    degrees = graph.adjacency_degree(lines)
    return degrees.join(names.where(F.col("id").isNotNull()), "id")


def _ties(names: DataFrame) -> list[str]:
    return ["id", "line_no"] if "line_no" in names.columns else ["id"]


def most_connected(lines: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, id, name, connections)`` for the k named vertices with the most listed
    connections; unnamed vertices drop before the cut; ties by id (then name line)."""
    ties = _ties(names)
    top = ranking.top_k(_connected(lines, names), "connections", ties, k)
    order = [F.col("connections").desc(), *[F.col(t).asc() for t in ties]]
    return ranking.with_rank(top, order).orderBy("rank")


def least_connected(lines: DataFrame, names: DataFrame, k: int = 25) -> DataFrame:
    """The same for the fewest connections, zero included; exactly k rows."""
    ties = _ties(names)
    low = ranking.bottom_k(_connected(lines, names), "connections", ties, k)
    order = [F.col("connections").asc(), *[F.col(t).asc() for t in ties]]
    return ranking.with_rank(low, order).orderBy("rank")


def filter_active_entities(
    facts: DataFrame, profiles: DataFrame, key: str, min_rows: int = 20, count_out: str = "rows"
) -> DataFrame:
    """Profiles of entities with at least ``min_rows`` fact rows and exactly one profile
    row with no NULL field, with their fact count."""
    active = facts.groupBy(key).agg(F.count(F.lit(1)).alias(count_out)).where(F.col(count_out) >= min_rows)
    fields = [c for c in profiles.columns if c != key]
    single = profiles.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in fields]
    ).where(F.col("_rows") == 1)
    complete = single
    for c in fields:
        complete = complete.where(F.col(c).isNotNull())
    return active.join(broadcast_if_bounded(complete.drop("_rows"), bound_by=profiles), key).select(key, *fields, count_out)
