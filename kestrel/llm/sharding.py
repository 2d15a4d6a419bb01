"""Assign documents to shards of equal row counts, keeping linked documents together.

Balanced label propagation: every document starts in a shard dealt by hash.  In each round a
linked document wishes to move to the shard where most of its neighbours are.  Moves between
two shards are matched one for one, so the counts never change: wishes in one direction are
paired with wishes in the other, and unlinked documents make up the difference.

Links are given as hubs: documents that share a hub value are neighbours.  Votes are counted
per hub and shard, so a hub with n members costs n rows and never n * n pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.numbering import bucket_count, number_rows, uniform
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

SHARDS = 8
ROUNDS = 10
#: Lots that decide between shards with equally many neighbours.
TIE_LOTS = 1 << 16
#: The part of hubs that are not split.
WHOLE = -1


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, hubs: Column | None = None
) -> DataFrame:
    """One row per row of ``docs`` with its ``shard`` (0 to ``shards - 1``) and ``slot`` in it.

    Shard row counts differ by one at most; slots count from 0 without gaps.  ``hubs`` is an
    array column of the hub values that link a row to others; by default rows with equal
    texts are linked.  A hub with more members than a shard is split by hash, since it cannot
    stay in one shard.  A null text counts as an empty one; null hubs link nothing.
    Repeated rows are assigned separately; an empty table gives an empty result.

    Returns ``doc_id, size, text_crc32, shard, slot``: the size is the text's UTF-8 bytes
    plus one, so that empty documents count too.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = materialize(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            (F.array(F.xxhash64(text)) if hubs is None else hubs).alias("hubs"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-nodes",
    )
    rows = nodes.count()
    buckets = bucket_count(rows)
    links = _links(nodes, max(1, rows // shards))
    state = materialize(
        number_rows(nodes.select("row"), [], "row", buckets, "number")
        .select("row", F.pmod("number", F.lit(shards)).cast("int").alias("shard")),
        "shard-state",
    )
    for turn in range(rounds):
        moved = _propagate(state, links, shards, buckets, turn)
        if moved is None:
            break
        state = moved if moved is state else materialize(moved, "shard-state")
    return number_rows(state.select("row", "shard"), ["shard"], "row", buckets, "slot").join(nodes, "row").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def _links(nodes: DataFrame, most: int) -> DataFrame:
    """``(row, hub, part)`` for hubs with at least two members.

    A hub of up to ``most`` members is one part, ``WHOLE``.  Larger ones are split into parts of about half
    as many, which find room more easily than full shards.
    """
    members = nodes.select("row", F.explode("hubs").alias("hub")).where("hub IS NOT NULL")
    hubs = members.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1")
    part = F.when(F.col("n") > most, F.pmod(F.xxhash64("row"), F.ceil(F.col("n") * 2 / most).cast("long"))).otherwise(WHOLE)
    return materialize(members.join(hubs, "hub").select("row", "hub", part.cast("int").alias("part")), "shard-links")


def _propagate(state: DataFrame, links: DataFrame, shards: int, buckets: int, turn: int) -> DataFrame | None:
    """The next state, the same one if no move can be matched, or None when no linked document wishes to move."""
    votes = links.join(state, "row").groupBy("hub", "part").agg(
        *[F.count_if(F.col("shard") == i).alias(f"in_{i}") for i in range(shards)]
    )
    # equal votes are decided by lot, anew for each hub and round, so that wishes meet in the end
    tie = lambda i: F.pmod(F.xxhash64("hub", "part", F.lit(i), F.lit(turn)), F.lit(TIE_LOTS))
    # the parts of a hub that must be split go to different shards, where all of them find room
    home = lambda i: F.when((F.col("part") != WHOLE) & (F.pmod(F.xxhash64("hub") + F.col("part"), F.lit(shards)) == i), TIE_LOTS * sum(F.col(f"in_{j}") for j in range(shards)))
    score = [F.sum(F.col(f"in_{i}") * TIE_LOTS + tie(i) + F.coalesce(home(i), F.lit(0))).alias(f"in_{i}") for i in range(shards)]
    scores = F.array(*[F.col(f"in_{i}") for i in range(shards)])
    wanted = links.join(votes, ["hub", "part"]).groupBy("row").agg(*score).select(
        "row", (F.array_position(scores, F.array_max(scores)) - 1).cast("int").alias("wanted")
    )
    asked = materialize(state.join(wanted, "row", "left"), "shard-wishes")
    # at most shards * (shards + 1) counts
    wish = {(r.shard, r.wanted): r["count"] for r in asked.groupBy("shard", "wanted").count().collect()}
    if not any(shard != to and to is not None for shard, to in wish):
        return None
    chances = F.array(*[F.array(*[F.lit(c) for c in _volunteers(wish, i, shards)]) for i in range(shards)])
    lot = uniform("row", seed=turn)
    drawn = F.size(F.filter(F.get(chances, F.col("shard")), lambda c: c <= lot))
    volunteer = F.when(drawn < shards, drawn).otherwise(F.col("shard"))
    wishes = asked.withColumn("to", F.coalesce("wanted", volunteer)).withColumn("free", F.when(F.col("wanted").isNull(), 1).otherwise(0))
    # at most 2 * shards * shards counts
    count = {(r.shard, r.to, r.free): r["count"] for r in wishes.groupBy("shard", "to", "free").count().collect()}
    quota = [_matched(count, a, b) for a in range(shards) for b in range(shards)]
    if not any(quota):
        return state
    movers = number_rows(wishes.where("shard <> to").select("row", "shard", "to", "free"), ["shard", "to"], "row", buckets, "place", first="free")
    allowed = F.element_at(F.array(*[F.lit(q) for q in quota]), F.col("shard") * shards + F.col("to") + 1)
    moves = movers.where(F.col("place") < allowed).select("row", F.col("to").alias("moved"))
    return state.join(moves, "row", "left").select("row", F.coalesce("moved", "shard").alias("shard"))


def _volunteers(wish: dict[tuple[int, int | None], int], shard: int, shards: int) -> list[float]:
    """Up to which lot an unlinked document of ``shard`` goes to each shard.

    As many are sent as documents come from there and none go back, and a few more, so that
    the lots hardly ever fall short.
    """
    missing = [max(0, wish.get((i, shard), 0) - wish.get((shard, i), 0)) if i != shard else 0 for i in range(shards)]
    sent = [n + 3 * n**0.5 for n in missing]
    total = max(sum(sent), wish.get((shard, None), 0), 1)
    return [sum(sent[: i + 1]) / total for i in range(shards)]


def _matched(count: dict[tuple[int, int, int], int], a: int, b: int) -> int:
    """Documents that may go from ``a`` to ``b``: as many as come back."""
    if a == b:
        return 0
    wish = [count.get((*way, 0), 0) for way in ((a, b), (b, a))]
    total = [w + count.get((*way, 1), 0) for w, way in zip(wish, ((a, b), (b, a)))]
    return min(max(wish), *total)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: equal row counts, equal texts together where they fit."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
