"""Audit how the words of each source differ from those of its language and of other sources.

Words are counted by sorting pointers.  In the bytes of many texts at once, one pointer marks
the start of each word; the pointers are sorted by the words that they point to, eight bytes
at a time, and only runs that are still equal are sorted on (multikey quicksort).  Equal words
then lie side by side, in the order of their documents, so the length of a run and the changes
of document and source in it give all counts without a table of words.

Shares of words are whole numbers of billionths and every step is exact, so audits of the same
texts agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.words import row_slices, text_buffer
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

#: Words in fewer documents of a language are left out.
LEAST_DOCUMENTS = 3
#: Telling words that are listed for each source.
MOST_WORDS = 200
#: Bytes of text whose words are sorted together, and bytes of a word that are compared by eights.
SORTED_BYTES, SHORT = 1 << 24, 64

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
#: ASCII letters and all bytes of other characters.
_LETTER = (np.arange(256) >= 128) | ((_lower >= 97) & (_lower <= 122))


def find_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all words; no word crosses the ``bounds`` between texts."""
    letter = _LETTER[raw]
    starts, ends = letter.copy(), letter.copy()
    starts[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    starts[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1 - first


def _eight_bytes(text: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes of each word as a number, with zeros after its end."""
    value = np.lib.stride_tricks.sliding_window_view(text, 8)[at].view(">u8").ravel().astype(np.uint64)
    spare = (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)
    return np.where(left > 0, value >> spare << spare, np.uint64(0))


def sort_words(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, new)``: the words in ascending order, and where in it another word begins.

    ``text`` ends with at least eight spare bytes.  Equal words keep the order of ``starts``.
    """
    key = _eight_bytes(text, starts, lengths)
    order = np.argsort(key, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    at, depth = np.arange(len(order)), 8
    while len(at):
        # runs of several words of which one at least goes on
        run = np.cumsum(new[at]) - 1
        goes_on = np.bincount(run, lengths[order[at]] > depth) > 0
        at = at[(goes_on & (np.bincount(run) > 1))[run]]
        if not len(at):
            break
        words, run = order[at], np.cumsum(new[at]) - 1
        if depth < SHORT:
            key = _eight_bytes(text, np.minimum(starts[words] + depth, len(text) - 8), lengths[words] - depth)
        else:  # what is left of long words is compared whole
            rest = np.empty(len(words), object)
            rest[:] = [text[a + depth : a + n].tobytes() for a, n in zip(starts[words], lengths[words])]
            key = np.unique(rest, return_inverse=True)[1]
        again = np.lexsort((key, run))
        order[at], key = words[again], key[again]
        new[at[1:]] |= key[1:] != key[:-1]
        if depth >= SHORT:
            break
        depth += 8
    return order, new


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` of each slice of documents."""
    for batch in batches:
        for at, texts in row_slices(batch.column("text"), SORTED_BYTES):
            groups = pa.RecordBatch.from_arrays([batch.column(c).slice(at, len(texts)) for c in ("lang", "source")], names=["lang", "source"])
            names = pa.StructArray.from_arrays(groups.columns, ["lang", "source"]).to_pylist()
            codes = {name: i for i, name in enumerate(dict.fromkeys((x["lang"], x["source"]) for x in names))}
            group = np.array([codes[x["lang"], x["source"]] for x in names])
            # documents of a source lie together, so a word's run has one stretch for each source
            together = np.argsort(group, kind="stable")
            raw, bounds = text_buffer(texts.take(pa.array(together)))
            starts, lengths = find_words(raw, bounds)
            if not len(starts):
                continue
            text = np.concatenate([_lower[raw], np.zeros(8, np.uint8)])
            order, new = sort_words(text, starts, lengths)
            document = (np.searchsorted(bounds, starts, "right") - 1)[order]
            source = group[together][document]
            new_document, new_source = new.copy(), new.copy()
            new_document[1:] |= document[1:] != document[:-1]
            new_source[1:] |= source[1:] != source[:-1]
            first, begin = np.flatnonzero(new), np.flatnonzero(new_source)
            terms = pa.array([text[a : a + n].tobytes() for a, n in zip(starts[order[first]], lengths[order[first]])], pa.binary()).cast(pa.string())
            lang, source_name = (pa.array([name[i] for name in codes], pa.string()).take(pa.array(source[begin])) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([
                lang, source_name, terms.take(pa.array(np.cumsum(new)[begin] - 1)), pa.array(np.diff(np.append(begin, len(order)))),
                pa.array(np.add.reduceat(new_document.astype(np.int64), begin)),
            ], names=["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often each word occurs in a source, and in how many documents.

    A word is a run of ASCII letters and characters beyond ASCII; A-Z are lower-cased.
    """
    return docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint").groupBy(
        "lang", "source", "term"
    ).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (n + 1) / (total + terms))`` by long division, three digits at a time."""
    whole, rest, out = total + terms, n + 1, F.lit(0).cast("long")
    for _ in range(3):
        out = out * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return out + 1


def difference(p: Column, q: Column) -> Column:
    """How far a share ``p`` lies from ``q``: the square of the difference, in parts of ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    Part ``pair`` holds each source against all others of its language (``item``): the sum of
    the differences of all words that at least ``LEAST_DOCUMENTS`` documents of the language
    use.  Part ``term`` lists the ``MOST_WORDS`` words that tell a source most from its language.
    Null texts, languages and sources count as empty ones.  A source without words takes part
    with a count of 0 for every word; an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(count_terms(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")
    kept = materialize(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0)
        .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "term-sources"
    )
    shares = materialize(
        kept.join(broadcast_if_bounded(groups), ["lang", "source"])
        .select("lang", "source", "term", "none", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_p")),
        "term-shares",
    )
    telling = shares.where("p > lang_p").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("lang_p")).alias("value"))
    value_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.withColumn("rank", F.row_number().over(value_order))
        for part in (telling, _pairs(shares, groups))
    ]
    return ranked[0].where(F.col("rank") <= MOST_WORDS).unionByName(ranked[1])


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum of differences of every two sources of a language.

    As a start no source has any word.  To this come the words that one source has, by how
    many have the same share, and last the words that both have.
    """
    p, q, none, other_none = (F.col(c) for c in ("p", "q", "none", "other_none"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    size = broadcast_if_bounded(other, bound_by=groups)
    start = groups.join(size, "lang").where("source <> item").select("lang", "source", "item", F.coalesce(F.col("terms") * difference(none, other_none), F.lit(0)).alias("value"))
    alone = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("words")).join(size, "lang").where("source <> item")
    one = alone.select("lang", "source", "item", (F.col("words") * (difference(p, other_none) - difference(none, other_none))).alias("value"))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("words") * (difference(other_none, p) - difference(other_none, none))).alias("value"))
    mine = shares.select("lang", "term", "source", "p", "none")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    both = mine.join(theirs, ["lang", "term"]).where("source <> item").select(
        "lang", "source", "item", (difference(p, q) - difference(p, other_none) - difference(none, q) + difference(none, other_none)).alias("value")
    )
    # each part is summed on its own first, so that no more than one row for each pair and task is shuffled
    return start.unionByName(one).unionByName(back).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of all documents differ between sources."""
    return audit_sources(read_table(spark, data_dir, "documents", ["lang", "source", "text"]))
