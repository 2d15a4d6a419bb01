"""Judge text quality by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character sequences (whole code
points of every script).  Its tables grow with the trusted text and stay distributed:
sequences are counted in the tasks that read the texts, and joins by sequence, context and
next shorter sequence give the probability of every sequence that any document holds.  The
``FREQUENT`` most frequent ones go to every task that scores documents; what a document holds
besides them is joined with the whole table, where no single sequence can be frequent.

A part of the trusted documents is kept from training.  Their perplexities set a lower and an
upper limit for each language: noise is harder to predict than trusted text, and text that
repeats itself is mostly easier or harder than varied text of its length can be by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import PIECE_BYTES, mix, text_buffer
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

ORDER = 5
CODE_POINTS = 0x110000
#: Most sequences that are sent to every scoring task, 12 bytes each.
FREQUENT = 1 << 21
#: One of so many trusted documents sets limits instead of training the model.
HELD_OUT = 5
#: The limits lie ``MARGIN`` times as far from the median as these quantiles, which are never
#: taken closer than ``NEAREST``, in logarithms of the perplexity times the root of the length.
QUANTILES, MARGIN, NEAREST = (0.01, 0.99), 3.0, 1.0
#: Chance evens out over a text's length; beyond so many code points, what is left is style.
STEADY = 2000
#: A language with fewer held-out documents takes the limits of all languages.
LEAST_HELD_OUT = 20
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Piece(NamedTuple):
    """A bounded run of a text column's code points; one sequence ends at each."""

    points: np.ndarray  #: ``ORDER`` rows: the code point itself, then those before it
    owner: np.ndarray  #: row number of the document of each code point

    def keys(self) -> np.ndarray:
        """64-bit hashes of the sequences."""
        total = np.zeros(len(self.owner), np.uint64)
        for row, weight in zip(self.points, _WEIGHTS):
            total += row * weight
        return mix(total)

    def strings(self, at: np.ndarray) -> pa.Array:
        """The sequences at these places as text, first code point first."""
        data = self.points[::-1, at].T.tobytes().decode("utf-32-le").encode()
        leads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        offsets = np.append(leads[::ORDER], len(data)).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def _equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, first, n)``: places that put equal keys side by side, the first place and the length of each run.

    Places are sorted within the low bits of their keys, much faster than an indirect sort.
    Where keys differ in these bits only, a run can come in parts.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    lined = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], lined[1:] != lined[:-1]])[: len(keys)])
    return order, order[begins], np.diff(np.append(begins, len(keys)))


def _pieces(column: pa.Array) -> Iterator[Piece]:
    """All sequences of a text column.  Digits count as 0; line ends stand before a document's start."""
    raw, bounds = text_buffer(column)
    at, tail, begun = 0, np.zeros(ORDER - 1, np.uint32), 0
    while at < len(raw):
        end = min(len(raw), at + PIECE_BYTES)
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        points = np.frombuffer(raw[at:end].tobytes().decode().encode("utf-32-le"), np.uint32)
        points = np.where((points >= 48) & (points <= 57), np.uint32(48), points)
        leads = np.concatenate([[0], np.cumsum((raw[at:end] & 0xC0) != 0x80)])
        starts = leads[np.clip(bounds, at, end) - at]  # in code points of this piece
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
        place = np.arange(len(points)) - starts[owner]
        place[owner == owner[0]] += begun if bounds[owner[0]] < at else 0
        line, known = np.concatenate([tail, points]), [points]
        for back in range(1, ORDER):
            known.append(np.where(place >= back, line[ORDER - 1 - back : len(line) - back], np.uint32(10)))
        yield Piece(np.stack(known), owner)
        at, tail, begun = end, line[len(line) - ORDER + 1 :], int(place[-1]) + 1


def count_sequences(texts: DataFrame) -> DataFrame:
    """``(sequence, n)`` of the column ``text``: every run of ``ORDER`` code points, summed before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch.column("text")):
                _, at, n = _equal_runs(piece.keys())
                yield pa.RecordBatch.from_arrays([piece.strings(at), pa.array(n)], names=["sequence", "n"])

    valid = texts.select(F.make_valid_utf8("text").alias("text"))
    return valid.mapInArrow(count, "sequence string, n bigint").groupBy("sequence").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count ``n``: one amount each for 1, 2 and 3 or more."""
    row = counts.agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)]).first()
    ones, base = [r or 0 for r in row], 0.5
    if ones[0]:
        base = ones[0] / (ones[0] + 2 * ones[1])
    cut = [min(i, max(0.0, i - (i + 1) * base * ones[i] / ones[i - 1])) if ones[i - 1] else base for i in (1, 2, 3)]
    return F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])


def sequence_probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(sequence, p)`` for each distinct ``sequence`` of ``wanted``: the chance of its last code point after the others.

    ``counts`` are those of the trusted text.  A shorter sequence counts by how many different
    code points come before it; the shortest falls back to an equal chance for all code points.
    """
    known, asked = [counts], [wanted.select("sequence")]
    for _ in range(ORDER - 1):
        suffix = F.expr("substring(sequence, 2)").alias("sequence")
        known.insert(0, materialize(known[0].groupBy(suffix).agg(F.count("*").alias("n")), "continuations"))
        asked.insert(0, asked[0].select(suffix).distinct())
    shorter = None
    for length, (table, grid) in enumerate(zip(known, asked), 1):
        context = F.expr(f"substring(sequence, 1, {length - 1})").alias("context")
        own = table.select("sequence", "n", _discount(table).alias("cut"))
        contexts = own.groupBy(context).agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
        joined = grid.withColumn("context", context).join(own, "sequence", "left").join(contexts, "context", "left")
        below = F.lit(1.0 / CODE_POINTS)
        if shorter is not None:
            joined = joined.withColumn("suffix", F.expr("substring(sequence, 2)")).join(shorter, "suffix")
            below = F.col("below")
        seen = F.coalesce((F.col("n") - F.col("cut")) / F.col("total"), F.lit(0.0))
        p = seen + F.coalesce(F.col("spare") / F.col("total"), F.lit(1.0)) * below
        done = materialize(joined.select("sequence", p.alias("p")), "sequence-probabilities")
        shorter = done.select(F.col("sequence").alias("suffix"), F.col("p").alias("below"))
    return done


def _frequent(costs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and costs of the most frequent sequences: all above a count that at most ``most`` exceed."""
    level = F.floor(F.log2("n") * 8).alias("level")
    above, least = 0, 0
    for row in sorted(costs.groupBy(level).count().collect(), reverse=True):  # at most 8 * 64 levels
        above += row["count"]
        if above > most:
            least = row["level"] + 1
            break

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.frombuffer("".join(batch.column("sequence").to_pylist()).encode("utf-32-le"), np.uint32)
            piece = Piece(points.reshape(-1, ORDER).T[::-1], np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays([pa.array(piece.keys().view(np.int64)), batch.column("cost")], names=["key", "cost"])

    table = costs.where(level >= least).select("sequence", "cost").mapInArrow(hashed, "key bigint, cost double").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["cost"].to_numpy()[order].astype(np.float32)


def score_perplexity(docs: DataFrame, costs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, lang, size, perplexity`` per code point of the whole text; null for null and empty texts.

    ``costs`` holds every ``sequence`` of the documents with its count ``n`` and ``cost``, minus
    the logarithm of its probability.  ``size`` is the number of code points.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(costs, frequent))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "lang", "size", "cost", "sequence", "n"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, cost = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            size, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for piece in _pieces(batch.column("text")):
                sought = piece.keys()
                order, first, n = _equal_runs(sought)
                at = np.minimum(np.searchsorted(keys, sought[first]), max(0, len(keys) - 1))
                hit = keys[at] == sought[first] if len(keys) else np.zeros(len(first), bool)
                known = np.where(hit, cost[at], 0) if len(keys) else np.zeros(len(first))
                size += np.bincount(piece.owner, minlength=len(batch))
                total += np.bincount(piece.owner[order], np.repeat(known, n), len(batch))
                rest = order[np.repeat(~hit, n)]
                if len(rest):  # rare sequences, once for each document
                    _, one, n = _equal_runs(mix(sought[rest] + piece.owner[rest].astype(np.uint64) * _WEIGHTS[0]))
                    rest = rest[one]
                    empty = [pa.nulls(len(rest), t) for t in (batch.column("doc_id").type, pa.string(), pa.int64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays([pa.array(row + piece.owner[rest]), *empty, piece.strings(rest), pa.array(n)], names=names)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(batch))), batch.column("doc_id"), batch.column("lang"), pa.array(size), pa.array(total),
                pa.nulls(len(batch), pa.string()), pa.nulls(len(batch), pa.int64()),
            ], names=names)
            row += len(batch)

    found = materialize(
        docs.select("doc_id", "lang", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(score, f"row bigint, doc_id {kind}, lang string, size bigint, cost double, sequence string, n bigint"), "known-costs"
    )
    rare = (
        found.where("sequence IS NOT NULL").select("row", "sequence", F.col("n").alias("times"))
        .join(costs.select("sequence", "cost"), "sequence").groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("more"))
    )
    mean = (F.col("cost") + F.coalesce("more", F.lit(0.0))) / F.col("size")
    return found.where("sequence IS NULL").drop("sequence", "n").join(rare, "row", "left").select(
        "doc_id", "lang", "size", F.when(F.col("size") > 0, F.exp(mean)).alias("perplexity")
    )


def perplexity_limits(scores: DataFrame) -> DataFrame:
    """``lang, held_out, middle, low, high`` of trusted ``scores``; the row without ``lang`` is for all languages.

    ``middle`` is the median logarithm of the perplexity, ``low`` and ``high`` are distances from it
    for a text whose ``_steadiness`` is 1.
    """
    each = scores.where("perplexity IS NOT NULL").select(
        F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("lang"), F.log("perplexity").alias("log"), _steadiness().alias("steady")
    )
    middles = each.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("log", 0.5, 10_000).alias("middle"), F.count("*").alias("held_out"))
    away = each.join(broadcast_if_bounded(middles), F.col("lang").eqNullSafe(F.col("of")))
    ends = F.percentile_approx((F.col("log") - F.col("middle")) * F.col("steady"), list(QUANTILES), 10_000)
    return away.groupBy("lang", "held_out", "middle").agg(ends.alias("ends")).select(
        "lang", "held_out", "middle",
        (MARGIN * F.least(F.col("ends")[0], F.lit(-NEAREST))).alias("low"), (MARGIN * F.greatest(F.col("ends")[1], F.lit(NEAREST))).alias("high"),
    )


def _steadiness() -> Column:
    """How little the perplexity of a text of this ``size`` varies by chance."""
    return 1 / F.sqrt(1 / F.greatest("size", F.lit(1)) + 1 / STEADY)


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, lowest, highest, keep`` for every row of ``docs`` (``doc_id, lang, text``).

    ``trusted`` lists the ids (``doc_id``) of trusted documents.  One in ``HELD_OUT`` of them sets
    the limits ``lowest`` and ``highest`` for each language and text length; the others train
    the model.  Languages with few held-out documents, and unknown ones, share the limits of all
    languages.  Documents without text are not kept.  Without held-out documents there are no
    limits and every document with text is kept.  Rows that repeat an id are judged each.
    """
    # sent to the tasks that read the texts while it is known to be small, else joined
    ids = trusted.select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    training = docs.select("doc_id", "text").join(broadcast_if_bounded(ids.where(~held_out)), "doc_id")
    counts = materialize(count_sequences(training), "trusted-counts")
    present = materialize(count_sequences(docs), "sequence-counts")
    costs = materialize(
        present.join(sequence_probabilities(counts, present), "sequence").select("sequence", "n", (-F.log("p")).alias("cost")), "sequence-costs"
    )
    scores = materialize(score_perplexity(docs, costs), "perplexities")
    limits = materialize(perplexity_limits(scores.join(broadcast_if_bounded(ids.where(held_out)), "doc_id")), "perplexity-limits")
    overall = limits.where("lang IS NULL").first()
    by_lang = limits.where((F.col("held_out") >= LEAST_HELD_OUT) & F.col("lang").isNotNull()).drop("held_out")
    middle, low, high = (F.coalesce(c, F.lit(overall and overall[c]).cast("double")) for c in ("middle", "low", "high"))
    return (
        scores.join(broadcast_if_bounded(by_lang), "lang", "left")
        .withColumn("lowest", F.coalesce(F.exp(middle + low / _steadiness()), F.lit(0.0)))
        .withColumn("highest", F.coalesce(F.exp(middle + high / _steadiness()), F.lit(float("inf"))))
        .select("doc_id", "lang", "perplexity", "lowest", "highest", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False)).alias("keep"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it reads like the trusted ones."""
    labels = read_table(spark, data_dir, "labels")
    return judge_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
