"""Find documents whose sets of word shingles overlap, exactly and without comparing all pairs.

Every document's shingles are put in one global order, rare ones first.  Two sets that are
similar enough must agree within short prefixes of that order.  Rare shingles in the prefix
are indexed one by one.  Frequent shingles would bring together everything that shares a
common passage, so they are dealt into classes, the prefix is extended, and only pairs of
shingles of one class are indexed: similar sets still share such a pair.  Pairs of documents
that meet in the index are first held against small profiles of their sets, which show how
much the two can share at most, and what remains is verified on the full texts.

Documents with equal sets are one node from the start.  Signatures with few members give all
their pairs.  The members of others are first compared with one central member, and afterwards
only members of different components are compared with each other, which finds the components
without comparing all members of a large group of near copies.  Similar sets always lie in one
component, so the links inside such a group are then counted block by block of its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import hash_words, mix, shingle, text_buffer
from kestrel.operators.graph import component_labels
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

WORDS = 5
#: Least similarity in percent: 100 * shared shingles >= SIMILARITY * all shingles.
SIMILARITY = 75
#: A shingle is frequent when about this share of the documents hold it, and at least LEAST_FREQUENT.
FREQUENT_SHARE = 0.001
LEAST_FREQUENT = 30
#: Signatures with more members than this go by their central member.
FEW_MEMBERS = 12
#: Members of a component are compared in blocks of about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20
#: Up to so many ids of verified documents are sent to the tasks that read the texts; more are joined.
BROADCAST_IDS = 1_000_000
_SLICE_BYTES = 1 << 22


def _documents(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The distinct shingles of each document, sorted, in slices of bounded size: ``(first row, sets)``."""
    raw, bounds = text_buffer(column)
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
        words, first = hash_words(raw[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        hashes, limits = shingle(words, first, WORDS)
        yield at, [np.unique(hashes[a:b]) for a, b in zip(limits, limits[1:])]
        at = end


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set: equal sets have equal keys."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def profile(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall into each of 2, 4, 8 ... hash classes, about three to a class."""
    counts = np.bincount((shingles & np.uint64((1 << (len(shingles) // 4).bit_length()) - 1)).astype(np.int64), minlength=1 << (len(shingles) // 4).bit_length())
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def most_shared(a: bytes, b: bytes) -> int:
    """The most shingles that two sets with these profiles can have in common."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.minimum(x, y.reshape(-1, len(x)).sum(axis=0)).sum())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and profile of each document's set; a slice's first row also carries its common shingles."""
    for batch in batches:
        ids = batch.column("doc_id")
        for at, sets in _documents(batch.column("text")):
            keys = [_set_key(s) if len(s) else None for s in sets]
            distinct = {k: s for k, s in zip(keys, sets) if k is not None}
            values, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True) if distinct else (np.zeros(0, np.uint64), np.zeros(0, int))
            common = counts >= max(2, FREQUENT_SHARE * len(sets))
            nothing = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays([
                ids.slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                pa.array([profile(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([values[common].view(np.int64), *nothing], pa.list_(pa.int64())),
                pa.array([counts[common], *nothing], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "key", "profile", "common", "counts"])


def signatures(shingles: np.ndarray, frequent: np.ndarray, similarity: int = SIMILARITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(signature, position, is_pair)`` of a set; two sets that are similar enough and not equal share one.

    ``shingles`` is sorted, ``frequent`` marks its frequent members.  A similar set may lack
    ``miss`` of these shingles at most.  The prefix is as long as it takes that two sets
    without a common signature differ in more.  Among frequent shingles, two sets without a
    common pair share one shingle of each class at most, so a class's first shingle does not
    count towards the length.
    """
    n = len(shingles)
    miss = n - -(-similarity * n // 100)
    rare, often = shingles[~frequent], shingles[frequent]
    if len(rare) > miss:
        return rare[: miss + 1], np.arange(miss + 1), np.zeros(miss + 1, bool)
    found, places = [rare], [np.arange(len(rare))]
    # sets of similar size must use the same number of classes, so it depends on a band of
    # sizes only; a set near a band's lower end also serves the band below
    for band in sorted({n.bit_length(), (-(-similarity * n // 100)).bit_length()}):
        classes = max(1, (1 << band) // 8)
        group = (mix(often) % np.uint64(classes)).astype(np.int64)
        counts = np.ones(len(often), bool)
        counts[np.unique(group, return_index=True)[1]] = False
        length = int(np.searchsorted(np.cumsum(counts), miss + 1 - len(rare))) + 1
        prefix, order = often[:length], np.argsort(group[:length], kind="stable")
        prefix, group = prefix[order], group[:length][order]
        for step in range(1, length):
            same = np.flatnonzero(group[step:] == group[:-step])
            if not len(same):
                break
            found.append(mix(prefix[same] * np.uint64(3) + mix(prefix[same + step] + np.uint64(band))))
            places.append(np.full(len(same), len(rare)))
    singles = len(rare)
    signature, position = np.concatenate(found), np.concatenate(places)
    return signature, position, np.arange(len(signature)) >= singles


def _index(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Index entries ``(signature, key, n, position, is_pair)`` of all documents."""
    # proven size: a document set of average size s has at most s / FREQUENT_SHARE frequent shingles
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(frequent))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        table = np.zeros(1 << 22, bool)
        table[often & np.uint64(len(table) - 1)] = True
        for batch in batches:
            done: set[int] = set()
            for _, sets in _documents(batch.column("text")):
                rows = []
                for s in sets:
                    if len(s) < 2 or (key := _set_key(s)) in done:
                        continue
                    done.add(key)
                    mark = table[s & np.uint64(len(table) - 1)]
                    maybe = np.flatnonzero(mark)
                    if len(maybe):
                        at = np.minimum(np.searchsorted(often, s[maybe]), len(often) - 1)
                        mark[maybe] = often[at] == s[maybe]
                    signature, position, pair = signatures(s, mark)
                    rows.append((signature, np.full(len(signature), key), np.full(len(signature), len(s)), position, pair))
                if rows:
                    signature, key, n, position, pair = (np.concatenate(c) for c in zip(*rows))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(signature.view(np.int64)), pa.array(key), pa.array(n.astype(np.int32)), pa.array(position.astype(np.int32)), pa.array(pair),
                    ], names=["signature", "key", "n", "position", "is_pair"])

    return docs.select("text").mapInArrow(index, "signature bigint, key bigint, n int, position int, is_pair boolean")


def _possible(a: str, b: str) -> Column:
    """Whether two sets can still share enough: nothing before the entries' positions is common."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.position"), F.col(f"{b}.n") - F.col(f"{b}.position")).cast("long")
    return (100 + SIMILARITY) * left >= SIMILARITY * (F.col(f"{a}.n").cast("long") + F.col(f"{b}.n"))


def _plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose profiles do not rule out that they are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y, sizes = (batch.column(c).to_pylist() for c in ("a", "b", "profile_a", "profile_b", "sizes"))
            fits = [p is None or q is None or (100 + SIMILARITY) * most_shared(p, q) >= SIMILARITY * n for p, q, n in zip(x, y, sizes)]
            yield pa.RecordBatch.from_pydict({"a": a, "b": b}, pa.schema([("a", pa.int64()), ("b", pa.int64())])).filter(pa.array(fits, pa.bool_()))

    side = lambda c: nodes.select(F.col("key").alias(c), F.col("profile").alias(f"profile_{c}"), F.col("n_shingles").alias(f"n_{c}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("sizes", F.col("n_a") + F.col("n_b"))
        .select("a", "b", "profile_a", "profile_b", "sizes").mapInArrow(compare, "a bigint, b bigint")
    )


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose shingle sets are similar enough."""
    pairs = materialize(_plausible(pairs, nodes), "plausible-pairs")
    used = materialize(pairs.select("a").unionAll(pairs.select("b")).distinct().join(nodes.withColumnRenamed("key", "a"), "a").select(F.col("a").alias("key"), "doc_id"), "verified-ids")
    texts = docs.select("doc_id", "text").join(F.broadcast(used) if used.count() <= BROADCAST_IDS else used, "doc_id")
    texts = materialize(texts.select("key", "text").dropDuplicates(["key"]), "verified-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for _, found in _documents(batch.column(c)) for s in found] for c in ("text_a", "text_b")]
            similar = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")
    )


def link_near_duplicates(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id, links`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of ``WORDS``-word shingles are similar by
    ``SIMILARITY``; ``component_id`` is the smallest id that links reach, the document's own
    included.  ``links`` counts all other sets that are similar to the document's set; documents
    with equal sets count as one.  Counting them costs most in large groups and is left out, with
    the column, without ``count_links``.  Words are runs without ASCII white space, A-Z
    lower-cased; a text with fewer words is one shingle.  Null texts and texts without words
    have no shingles and no links.  Rows that repeat an id are linked by their texts.
    """
    described = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, key bigint, profile binary, common array<bigint>, counts array<bigint>"
        ),
        "shingle-sets",
    )
    least = max(LEAST_FREQUENT, FREQUENT_SHARE * described.count())
    frequent = (
        described.where("common IS NOT NULL").select(F.explode(F.arrays_zip("common", "counts")).alias("c"))
        .groupBy("c.common").agg(F.sum("c.counts").alias("n")).where(F.col("n") >= least).select("common").toArrow()
    )
    entries = _index(docs, frequent["common"].to_numpy().view(np.uint64))
    # most rare shingles occur in one set only; what is left after this is small
    rare = (
        entries.where("NOT is_pair").selectExpr("signature", "key", "n", "position")
        .withColumns({"low": F.expr("min(key) OVER (PARTITION BY signature)"), "high": F.expr("max(key) OVER (PARTITION BY signature)")})
        .withColumn("members", F.expr("count(*) OVER (PARTITION BY signature)"))
        .where("low <> high").drop("low", "high")
    )
    often = entries.where("is_pair").selectExpr("signature", "key", "n", "position", f"{FEW_MEMBERS + 1}L AS members")
    shared = materialize(rare.unionByName(often).dropDuplicates(["signature", "key"]), "shared-entries")
    few, many = shared.where(F.col("members") <= FEW_MEMBERS).drop("members"), shared.where(F.col("members") > FEW_MEMBERS).drop("members")
    first = described.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(described.join(first, ["key", "doc_id"]).select("key", "doc_id", "n_shingles", "profile").dropDuplicates(["key"]), "distinct-sets")

    # the member with the fewest shingles before the entry is closest to what the others share
    center = many.groupBy("signature").agg(F.min(F.struct("position", "n", "key")).alias("c")).select("signature", "c.*")
    central = many.alias("a").join(center.alias("b"), "signature").where((F.col("a.key") != F.col("b.key")) & _possible("a", "b"))
    every = few.alias("a").join(few.alias("b"), "signature").where((F.col("a.key") < F.col("b.key")) & _possible("a", "b"))
    pair = [F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")]
    tried = materialize(central.select(*pair).unionAll(every.select(*pair)).distinct(), "central-pairs")
    links = materialize(_verify(tried, nodes, docs), "central-links")
    rest = materialize(_pairs_between(many, component_labels(links)).join(tried, ["a", "b"], "left_anti"), "other-pairs")
    links = materialize(links.unionByName(_verify(rest, nodes, docs)), "links")

    labels = component_labels(links).withColumnRenamed("id", "key")
    members = nodes.select("key", "doc_id").join(labels, "key", "left").select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    classes = members.join(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("key", "component_id")
    known = described.join(classes, "key", "left").select("key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    if not count_links:
        return known.drop("key")
    found = links.select("a").unionAll(links.select("b")).groupBy(F.col("a").alias("key")).agg(F.count("*").alias("found"))
    counted = materialize(_count_links(_partly_compared(many, labels), labels, nodes, docs), "counted-links")
    degrees = found.join(counted, "key", "left").select("key", F.coalesce("links", "found").alias("links"))
    return known.join(degrees, "key", "left").select("doc_id", "n_shingles", "component_id", F.coalesce("links", F.lit(0)).alias("links"))


def _partly_compared(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Components with members that meet in the index of large signatures, where not all pairs were compared."""
    met = shared.join(labels.withColumnRenamed("id", "key"), "key").groupBy("signature", "component").agg(F.count("*").alias("n"))
    return met.where("n > 1").select("component").distinct()


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """A square matrix that tells which of the sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    column = np.where(holders > 1, np.cumsum(holders > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, width = np.zeros((len(sets), len(sets)), np.int64), 1 << 13
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += (held @ held.T).astype(np.int64)
    return 100 * both >= SIMILARITY * (sizes[:, None] + sizes - both)


def _count_links(components: DataFrame, labels: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(key, links)``: the number of similar sets of every set in ``components`` of three sets or more.

    The sets of a component are dealt into blocks, and each task compares two of them.
    """
    placed = labels.withColumnRenamed("id", "key").join(components, "component").join(nodes, "key")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    sizes = placed.groupBy("component").agg(F.count("*").alias("sets"), blocks).where("sets > 2").drop("sets")
    dealt = materialize(
        placed.join(sizes, "component").select("key", "doc_id", "component", "blocks", F.expr("pmod(xxhash64(key), blocks)").cast("int").alias("block")), "counted-sets"
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(dealt) if dealt.count() <= BROADCAST_IDS else dealt, "doc_id").dropDuplicates(["key"])
    pairs = texts.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "text"
    )

    def count(group: pa.Table) -> pa.Table:
        similar = similar_sets([s for _, found in _documents(group["text"]) for s in found])
        block, one = group["block"].to_numpy(), group["low"][0] == group["high"][0]
        np.fill_diagonal(similar, False)
        if not one:
            similar &= block[:, None] != block
        return pa.table({"key": group["key"], "links": pa.array(similar.sum(axis=1), pa.int64())})

    return pairs.groupBy("component", "low", "high").applyInArrow(count, "key bigint, links bigint").groupBy("key").agg(F.sum("links").alias("links"))


def _pairs_between(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs that meet in the index and lie in different components.

    An entry's largest component is compared with the other members only, never with itself.
    """
    placed = shared.join(labels.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = placed.groupBy("signature", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("signature").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = materialize(placed.join(main, "signature").drop("parts"), "mixed-entries")
    return (
        mixed.where("component <> main").alias("a").join(mixed.alias("b"), "signature")
        .where((F.col("a.component") != F.col("b.component")) & _possible("a", "b"))
        .select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return link_near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
