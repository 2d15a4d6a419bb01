"""SimHash fingerprints of texts and a search for fingerprints that differ in few bits.

Every pair of neighbouring words votes with its hash, once for each time it occurs: each of
the ``BITS`` bits of a fingerprint is set when more than half of the votes set it.  Similar
texts share most votes and so most bits.  All work is done by Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.graph import component_labels
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.workspace import materialize

BITS = 128
#: Texts that share three quarters of their five-word shingles mostly differ in up to so many
#: bits (nine tenths of such pairs), unrelated texts in more than 40.
RADIUS = 17
#: Where more fingerprints than this meet, they are compared with one of them first.
FEW_MEMBERS = 12
_WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Votes that are counted in one row: fewer than four 16-bit counters in a 64-bit number can hold.
_PIECE = 1 << 15
_HALVES = range(BITS // 64)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _lanes(width: int) -> int:
    """A mask for the lowest bit of each field of ``width`` bits."""
    return sum(1 << at for at in range(0, 64, width))


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` with the fingerprint as an array of two longs.

    Upper and lower case are the same, and the whole text votes, however long.  Equal texts
    have equal fingerprints.  A null text counts as empty, and a text without words has one
    empty word.  Rows that repeat a key vote together.

    Four bits are counted in each 64-bit number, so a vote costs 32 additions instead of
    128; the counts are combined inside the tasks that read the texts.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _WORD_BREAK)
    votes = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    cast = docs.select(key, F.posexplode(votes).alias("at", "half0")).select(
        key, F.floor(F.col("at") / _PIECE).alias("piece"), "half0",
        *[F.xxhash64("half0", F.lit(half)).alias(f"half{half}") for half in _HALVES if half],
    )
    every_16th, every_32nd = F.lit(_lanes(16)), F.lit(_lanes(32) * 0xFFFF)
    pieces = cast.groupBy(key, "piece").agg(F.count("*").alias("votes"), *[
        F.sum(F.shiftrightunsigned(f"half{half}", i).bitwiseAND(every_16th)).alias(f"c{half}_{i}")
        for half in _HALVES for i in range(16)
    ])
    # the counts of a long text's pieces are added up in fields of 32 bits
    counts = pieces.groupBy(key).agg(F.sum("votes").alias("votes"), *[
        F.sum(F.shiftrightunsigned(f"c{half}_{i}", 16 * odd).bitwiseAND(every_32nd)).alias(f"c{half}_{i + 16 * odd}")
        for half in _HALVES for i in range(16) for odd in range(2)
    ])
    low = F.lit((1 << 32) - 1)

    def half_of_bits(half: int) -> Column:
        bits = [
            F.when(F.shiftrightunsigned(f"c{half}_{i}", 32 * upper).bitwiseAND(low) * 2 > F.col("votes"), F.lit(_signed(1 << (i + 32 * upper))))
            .otherwise(F.lit(0).cast("long"))
            for i in range(32) for upper in range(2)
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return counts.select(key, F.array(*[half_of_bits(half) for half in _HALVES]).alias("fingerprint"))


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    halves = F.transform(fingerprint, lambda half: F.lpad(F.hex(half), 16, "0"))
    return F.lower(F.array_join(halves, ""))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return F.lit(1.0) - distance(a, b) / F.lit(float(BITS))


def near_pairs(fingerprints: DataFrame, radius: int = 3, equal_blocks: int = 1) -> DataFrame:
    """``(a, b, bits)``: all pairs of different fingerprints that differ in at most ``radius`` bits.

    Fingerprints (column ``fingerprint``) are cut into ``radius + equal_blocks`` blocks, so
    two within the radius agree in at least ``equal_blocks`` of them.  One table for each
    choice of that many blocks, keyed by their values, brings all such pairs together.  More
    equal blocks mean more tables with fewer false candidates.  Repeated and null
    fingerprints count once and not at all.
    """
    blocks = radius + equal_blocks
    known = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    bits = F.concat(*[F.lpad(F.conv(F.hex(F.col("fingerprint")[half]), 16, 2), 64, "0") for half in range(BITS // 64)])
    parts = [F.substring("bits", a + 1, b - a) for a, b in zip(edges, edges[1:])]
    tables = F.array(*[
        F.xxhash64(F.lit(i), *[parts[p] for p in chosen]) for i, chosen in enumerate(combinations(range(blocks), equal_blocks))
    ])
    assert comb(blocks, equal_blocks) < 1000, "too many tables: choose fewer equal blocks"
    keyed = known.withColumn("bits", bits).select("fingerprint", F.explode(tables).alias("key"))
    a, b = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    return (
        a.join(b, "key").where((F.col("a") < F.col("b")) & (distance(F.col("a"), F.col("b")) <= radius))
        .select("a", "b").distinct().withColumn("bits", distance(F.col("a"), F.col("b")))
    )


def _halves(side: str) -> list[str]:
    return [f"{side}{half}" for half in _HALVES]


def _split(fingerprint: str, side: str) -> list[Column]:
    """The halves of a fingerprint as columns of their own, which take less room in a shuffle."""
    return [F.col(fingerprint)[half].alias(name) for half, name in zip(_HALVES, _halves(side))]


def _bits_between(other: Callable[[str], Column] = F.col) -> Column:
    """Number of bits in which ``a`` and ``b`` differ; ``other`` gives the halves of ``b`` by name."""
    return sum((F.bit_count(F.col(a).bitwiseXOR(other(b))) for a, b in zip(_halves("a"), _halves("b"))), F.lit(0))


def _listings(fingerprints: DataFrame, radius: int) -> tuple[DataFrame, Callable[..., Column]]:
    """Every ``key`` and fingerprint (``a0``, ``a1``) listed under it, and where two listings ``a`` and ``b`` meet first.

    The latter is a function like ``_bits_between``.

    With more than ``radius / 3`` blocks, two fingerprints within the radius differ in at most
    two bits of some block.  Each is listed under every block's value and under all values
    that differ from it in one bit, so the two meet.
    """
    # at least two blocks in each half, so that a block's number and value fit into one long
    each = max(2, -(-(radius // 3 + 1) // (BITS // 64)))
    blocks = [(half, 64 * i // each, 64 * (i + 1) // each - 64 * i // each) for half in _HALVES for i in range(each)]
    assert radius >= 0 and min(width for *_, width in blocks) > 8, "the radius is too large to search by blocks"

    def value(found: Column, start: int, width: int) -> Column:
        return F.shiftrightunsigned(found, start).bitwiseAND(F.lit(_signed((1 << width) - 1)))

    def key(block: int, found: Column) -> Column:
        return found.bitwiseOR(F.lit(block << 32).cast("long"))

    def meeting(block: int, other: Callable[[str], Column]) -> Column:
        half, *bits = blocks[block]
        mine = value(F.col(f"a{half}"), *bits)
        differ = mine.bitwiseXOR(value(other(f"b{half}"), *bits))
        lowest = F.when(F.bit_count(differ) == 2, differ.bitwiseAND(F.negate(differ))).otherwise(F.lit(0).cast("long"))
        return F.when(F.bit_count(differ) <= 2, key(block, mine.bitwiseXOR(lowest)))

    keys = F.array(*[
        key(i, value(F.col(f"a{half}"), start, width).bitwiseXOR(F.lit(change).cast("long")))
        for i, (half, start, width) in enumerate(blocks) for change in [0, *(1 << bit for bit in range(width))]
    ])
    first = lambda other=F.col: F.coalesce(*[meeting(i, other) for i in range(len(blocks))])
    return fingerprints.select(*_split("fingerprint", "a")).withColumn("key", F.explode(keys)), first


def _meet(listed: DataFrame, first: Callable[..., Column], radius: int) -> DataFrame:
    """All pairs ``a0, a1, b0, b1`` within the radius that are listed under one key, where they meet first."""
    other = listed.select("key", *[F.col(a).alias(b) for a, b in zip(_halves("a"), _halves("b"))])
    ordered = F.struct(*_halves("a")) < F.struct(*[F.col(b).alias(a) for a, b in zip(_halves("a"), _halves("b"))])
    return listed.select("key", *_halves("a")).join(other, "key").where(ordered & (_bits_between() <= radius) & (first() == F.col("key")))


def similar_pairs(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b, bits)`` like ``near_pairs``, for radii at which tables of equal blocks would be too many.

    Pairs count only where they meet first.
    """
    found = _meet(*_listings(fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct(), radius), radius)
    return found.select(F.array(*_halves("a")).alias("a"), F.array(*_halves("b")).alias("b"), _bits_between().alias("bits"))


def near_classes(prints: DataFrame, radius: int = RADIUS, name: str = "doc_id") -> DataFrame:
    """``(fingerprint, class_id)``: the smallest ``name`` that steps of at most ``radius`` bits lead to.

    No two fingerprints within the radius end up in different classes.  Where few meet under a
    key, all of them are compared.  Where many meet they are mostly copies of one text, so
    they are compared with one of them first, and then only with those that are still in
    other classes.  A group of near copies thus costs its size and not its pairs.  Pairs that
    are not within the radius are dropped where they are compared and never become rows.
    """
    nodes = materialize(prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min(name).alias("node")), "fingerprint-nodes")
    listed, first = _listings(nodes, radius)
    mine, other = _halves("a"), _halves("b")
    # windows instead of a join, since the listings are large and are shuffled once this way
    ordered = Window.partitionBy("key").orderBy(*mine)
    one = F.struct(*[F.col(a).alias(b) for a, b in zip(mine, other)])
    counted = (
        listed.withColumn("following", F.collect_list(one).over(ordered.rowsBetween(1, FEW_MEMBERS - 1)))
        .withColumn("center", F.first(one).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key")))
    )
    many = F.col("members") > FEW_MEMBERS
    near = F.filter(
        F.when(many, F.array("center")).otherwise(F.col("following")),
        lambda b: (_bits_between(b.getField) <= radius) & (many | (first(b.getField) == F.col("key"))),
    )
    met = counted.where("members > 1").withColumn("near", near).where(many | (F.size("near") > 0))
    found = materialize(met.select(F.when(many, F.col("key")).alias("key"), *mine, "near"), "met-fingerprints")

    known = broadcast_if_bounded(nodes.select(F.col("node"), *_split("fingerprint", "n")))

    def named(pairs: DataFrame) -> DataFrame:
        """Pairs ``(a, b)`` of nodes instead of fingerprints."""
        for side in "ab":
            pairs = pairs.join(known.withColumnsRenamed({"node": side} | dict(zip(_halves("n"), _halves(side)))), _halves(side))
        return pairs.select("a", "b")

    links = materialize(named(found.select(*mine, F.inline("near")).where(_bits_between() > 0).distinct()), "near-links")
    labels = component_labels(links).withColumnsRenamed({"id": "node", "component": "class"})
    placed = known.join(labels, "node", "left").select(F.coalesce("class", "node").alias("class"), *[F.col(n).alias(a) for n, a in zip(_halves("n"), mine)])
    # one row for each fingerprint meets its class, not one for each of its keys
    listings = found.where("key IS NOT NULL").groupBy(*mine).agg(F.collect_list("key").alias("keys"))
    crowded = materialize(listings.join(placed, mine).select(F.explode("keys").alias("key"), "class", *mine), "crowded-keys")
    sizes = crowded.groupBy("key", "class").agg(F.count(F.lit(1)).alias("n"))
    # the largest class of a key is compared with the others only
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count(F.lit(1)).alias("classes")).where("classes > 1").drop("classes")
    theirs = crowded.select("key", F.col("class").alias("other_class"), *[F.col(a).alias(b) for a, b in zip(mine, other)])
    apart = materialize(crowded.join(main, "key").where("class <> main").drop("main"), "smaller-classes")
    between = apart.join(theirs, "key").where((F.col("class") != F.col("other_class")) & (_bits_between() <= radius))
    more = materialize(named(between.select(*mine, *other).distinct()), "near-links")
    if more.head(1):
        labels = component_labels(links.unionByName(more)).withColumnsRenamed({"id": "node", "component": "class"})
    return nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("class", "node").alias("class_id"))
