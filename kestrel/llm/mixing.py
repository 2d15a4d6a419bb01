"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected number of copies is its
source's target divided by its source's size, scaled by the document's preference.  The
whole part of that number is allocated for certain; the fraction is an inclusion
probability.  Documents are ranked by random odds divided by inclusion odds and taken in
that order until the source's words are reached: a sample of fixed size with unequal
probabilities.  The random numbers are hashes of the document id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.numbering import bucket_count, uniform
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
CLOSING_ROUNDS = 3


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times the total size by weight.  No target exceeds ``most`` times its source's size;
    what is cut is divided among the others by weight until none is above.  That limit is
    ``min(most * size, level * weight)`` for one common level, found from running sums over
    the sources in the order in which they reach their cap.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.lit(float(most)) * F.col("source_size")
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = capped_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    levels = (
        sizes.withColumn("weight", weight).withColumn("cap", cap)
        .withColumn("_capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(capped_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_total") - F.col("_capped")) / F.col("_weights"))
        # the first source whose cap lies above the level that the sources from it on would share
        .withColumn("_fits", F.col("_level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.min(F.when(F.col("_fits"), F.struct("_capped", "_level"))).over(everything)["_level"])
    )
    return levels.select(
        "source", "source_size",
        F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most_copies: int = 2,
    preference: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored, except the
    optional positive number column ``preference``, which raises or lowers a document's
    chance against others of its source.  Returns ``doc_id, size, source, source_size,
    target, copies, taken``, sizes in words and ``taken = copies * size``.

    Rows that repeat a ``doc_id`` within a source are one document whose size is their sum.
    A null text has no words; documents without words are taken as their source's rank
    order decides and change no sum.  An empty table gives an empty result.
    """
    liking = F.coalesce(F.greatest(F.col(preference).cast("double"), F.lit(0.0)), F.lit(1.0)) if preference else F.lit(1.0)
    units = materialize(
        docs.select("doc_id", "source", word_count("text").alias("_words"), liking.alias("_liking"))
        .groupBy("doc_id", "source").agg(F.sum("_words").alias("size"), F.max("_liking").alias("liking")),
        "mix-sizes",
    )
    by_source = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked"),
    )
    targets = source_targets(by_source.select("source", "source_size"), weights, share, most_copies)
    plan = materialize(
        targets.alias("t").join(by_source.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.*", F.when(F.col("liked") > 0, F.col("target") / F.col("liked")).otherwise(F.lit(0.0)).alias("rate"))
        .withColumnRenamed("source", "_source"),
        "mix-targets",
    )
    expected = F.least(F.lit(float(most_copies)), F.col("rate") * F.col("liking"))
    odds = lambda p: p / (F.lit(1.0) - p)
    chance = F.col("expected") - F.col("certain")
    typical = F.greatest(F.col("rate") - F.floor("rate"), F.lit(1e-9))
    ranked = materialize(
        units.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("expected", expected).withColumn("certain", F.floor("expected"))
        # Pareto's ranking variable; multiplying by the source's typical odds and mapping to
        # (0, 1) keeps the order and spreads the ranks evenly over the buckets
        .withColumn("rank", F.when(chance > 0, odds(uniform("doc_id", seed=seed)) / odds(chance) * odds(typical)))
        .withColumn("rank", F.col("rank") / (F.lit(1.0) + F.col("rank"))),
        "mix-ranks",
    )
    taken = _take_in_order(ranked, bucket_count(ranked.count()))
    copies = (F.col("certain") + F.col("extra")).cast("int")
    return taken.select(
        "doc_id", "size", "source", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"),
    )


def _take_in_order(ranked: DataFrame, buckets: int) -> DataFrame:
    """Add ``extra`` (0 or 1): the documents taken in rank order up to each source's words.

    Bucket sums show in which bucket of ranks a source reaches its words; only that bucket
    is summed row by row.  Documents larger than what their source lacks are passed over, so
    that one huge text does not end the draw.  Then single further documents whose sizes come closest to what
    is still missing close the gap.
    """
    lacking = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("_wanted"))
    fitting = F.when(F.col("size") <= F.col("_wanted"), F.col("rank"))
    dealt = (
        ranked.join(lacking.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("rank", fitting).withColumn("_bucket", F.floor(F.col("rank") * buckets).cast("int"))
    )
    sums = dealt.groupBy("source", "_bucket").agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)).alias("_sum"),
    )
    source = Window.partitionBy("source")
    upto = source.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sums.withColumn("_before", F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
        .select(F.col("source").alias("_source"), F.col("_bucket").alias("_at"), "_before", "_sum")
    )
    placed = dealt.join(cuts, F.col("source").eqNullSafe(F.col("_source")) & F.col("_bucket").eqNullSafe(F.col("_at")))
    whole = F.col("_before") + F.col("_sum") <= F.col("_wanted")
    crossing = ~whole & (F.col("_before") <= F.col("_wanted")) & F.col("rank").isNotNull()
    running = F.sum("size").over(Window.partitionBy("source", "_bucket").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rest = placed.where(~F.coalesce(crossing, F.lit(False))).withColumn("extra", F.when(F.col("rank").isNotNull() & whole, 1).otherwise(0))
    cut = placed.where(crossing).withColumn("extra", F.when(F.col("_before") + running <= F.col("_wanted"), 1).otherwise(0))
    chosen = materialize(rest.unionByName(cut).drop("_bucket", "_source", "_at", "_before", "_sum"), "mix-chosen")
    for _ in range(CLOSING_ROUNDS):
        chosen = materialize(_close_gap(chosen), "mix-closed")
    return chosen


def _close_gap(chosen: DataFrame) -> DataFrame:
    """Take, in each source, the one more document that brings its words closest to what was wanted."""
    gaps = chosen.groupBy("source").agg(
        (F.first("_wanted") - F.sum(F.col("extra") * F.col("size"))).alias("_gap")
    ).withColumnRenamed("source", "_source")
    miss = F.abs(F.col("size") - F.col("_gap"))
    closing = (
        chosen.where("extra = 0 AND rank IS NOT NULL AND size > 0")
        .join(gaps, F.col("source").eqNullSafe(F.col("_source")))
        .where(miss < F.col("_gap"))
        .groupBy("source").agg(F.min(F.struct(miss, "rank", "doc_id"))["doc_id"].alias("_closing"))
        .select(F.col("source").alias("_source"), "_closing", F.lit(1).alias("_more"))
    )
    return (
        chosen.join(closing, F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_closing")), "left")
        .withColumn("extra", F.coalesce("_more", "extra"))
        .drop("_source", "_closing", "_more")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
