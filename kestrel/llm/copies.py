"""Find exact copies of texts with an index of live digests that can grow and shrink.

The digests are dealt to buckets.  Each bucket has a cuckoo filter: two bytes for each live
digest, which tell that a digest is new or has probably been met before.  New digests need no
further work, and most texts are new.  Only hits are held against the bucket's stored keys
and then, by their whole digests, against its content, so an accidental hit never joins two
different texts.  A filter that overflows is built anew, twice as large, from the stored keys.

Texts are the same when they are identical without ASCII white space.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import mix
from kestrel.operators.joins import broadcast_if_bounded
from kestrel.sources.tables import read_table
from kestrel.sources.workspace import materialize

#: Digests that a bucket is meant to hold; a bucket with more works too.
BUCKET_DIGESTS = 50_000
#: Places in each cell of a filter, and moves that are tried before it counts as full.
CELL, MOST_MOVES = 4, 200
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_FILTERS = "bucket int, cells binary, stored binary"


class CuckooFilter:
    """A set of 64-bit keys as 16-bit marks, each in one of two cells that its key names."""

    def __init__(self, cells: bytes = b"", stored: bytes = b"") -> None:
        self.cells = array("H", cells or bytes(2 * CELL * 16))
        self.stored = array("q", stored)

    def _places(self, keys: np.ndarray) -> tuple[list[int], list[int], list[int]]:
        """Mark and both places of each key; a mark and one place give the other."""
        spread = mix(keys.view(np.uint64))
        marks = (spread >> np.uint64(48)) % np.uint64(65_535) + np.uint64(1)
        last = np.uint64(len(self.cells) // CELL - 1)
        first = spread & last
        return marks.tolist(), (first * np.uint64(CELL)).tolist(), ((first ^ (mix(marks) & last)) * np.uint64(CELL)).tolist()

    def _place(self, mark: int, one: int, other: int) -> bool:
        """Put a mark into one of its cells, moving others on to theirs if both are full."""
        cells = self.cells
        for at in (one, other):
            for i in range(at, at + CELL):
                if not cells[i]:
                    cells[i] = mark
                    return True
        last, at = len(cells) // CELL - 1, other
        for move in range(MOST_MOVES):
            i = at + move % CELL
            mark, cells[i] = cells[i], mark
            at = ((at // CELL) ^ (int(mix(np.array([mark], np.uint64))[0]) & last)) * CELL
            for i in range(at, at + CELL):
                if not cells[i]:
                    cells[i] = mark
                    return True
        return False

    def _grow(self) -> None:
        """Twice as many cells, filled from the stored keys."""
        placed = False
        while not placed:
            self.cells = array("H", bytes(4 * len(self.cells)))
            placed = all(self._place(*place) for place in zip(*self._places(np.array(self.stored, np.int64))))

    def _store(self, keys: np.ndarray, sure: bool) -> list[int]:
        """Add keys in turn, all of them if ``sure``, else only those without a hit; returns the hits."""
        at, hits = 0, []
        while at < len(keys):
            for key, mark, one, other in zip(keys[at:].tolist(), *self._places(keys[at:])):
                at += 1
                if not sure and (mark in self.cells[one : one + CELL] or mark in self.cells[other : other + CELL]):
                    hits.append(key)
                    continue
                self.stored.append(key)
                if not self._place(mark, one, other):
                    self._grow()
                    break
        return hits

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add keys and return those that were there before or come more than once."""
        hits, times = np.unique(np.array(self._store(keys, sure=False), np.int64), return_counts=True)
        known = np.isin(hits, np.array(self.stored, np.int64))
        self._store(hits[~known], sure=True)  # hits by accident
        return hits[known | (times > 1)]

    def remove(self, keys: np.ndarray) -> None:
        """Take out live keys; others are passed over."""
        stored = np.array(self.stored, np.int64)
        gone = np.intersect1d(stored, keys)
        for mark, one, other in zip(*self._places(gone)):
            place = next(i for at in (one, other) for i in range(at, at + CELL) if self.cells[i] == mark)
            self.cells[place] = 0
        self.stored = array("q", stored[~np.isin(stored, gone)].tobytes())


@dataclass(frozen=True)
class CopyIndex:
    """Live documents, the filters of their digests, and the digests that were met again.

    ``content`` has ``bucket, key, text_sha256, doc_id, n_chars, row``; ``row`` tells repeated
    rows apart.  Changes return a new index and leave this one as it is.
    """

    content: DataFrame
    filters: DataFrame
    repeated: DataFrame
    buckets: int
    batches: int = 0


def new_index(spark: SparkSession, documents: int, id_type: str = "bigint") -> CopyIndex:
    """An empty index for about so many documents."""
    columns = f"bucket int, key bigint, text_sha256 string, doc_id {id_type}, n_chars bigint, row struct<batch: int, at: bigint>"
    return CopyIndex(
        spark.createDataFrame([], columns), spark.createDataFrame([], _FILTERS), spark.createDataFrame([], "key bigint"),
        max(1, -(-documents // BUCKET_DIGESTS)),
    )


def _at_most_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task has read of each key: one row, or two if it came again.

    A key that most documents share thus reaches its bucket as a few rows from each task.
    """
    once, twice = np.zeros(0, np.int64), np.zeros(0, np.int64)
    bucket_of: dict[int, int] = {}
    for batch in batches:
        keys, counts = np.unique(batch.column("key").to_numpy(), return_counts=True)
        twice = np.union1d(twice, np.concatenate([keys[counts > 1], np.intersect1d(once, keys)]))
        once = np.union1d(once, keys)
        bucket_of.update(zip(batch.column("key").to_pylist(), batch.column("bucket").to_pylist()))
    keys = np.concatenate([once, twice])
    yield pa.RecordBatch.from_arrays(
        [pa.array([bucket_of[k] for k in keys.tolist()], pa.int32()), pa.array(keys, pa.int64())], names=["bucket", "key"]
    )


def _change_filters(index: CopyIndex, keys: DataFrame, add: bool) -> DataFrame:
    """``bucket, cells, stored, hits`` of every bucket after ``keys`` (``bucket, key``) were added or removed."""

    def change(arriving: pa.Table, known: pa.Table) -> pa.Table:
        found = CuckooFilter(*(known[c][0].as_py() for c in ("cells", "stored"))) if len(known) else CuckooFilter()
        hits = np.zeros(0, np.int64)
        if add:
            hits = found.add(arriving["key"].to_numpy())
        else:
            found.remove(arriving["key"].to_numpy())
        bucket = (arriving if len(arriving) else known)["bucket"][0].as_py()
        return pa.table({
            "bucket": pa.array([bucket], pa.int32()), "cells": [found.cells.tobytes()], "stored": pa.array([found.stored.tobytes()], pa.binary()),
            "hits": pa.array([hits], pa.list_(pa.int64())),
        })

    changed = keys.groupBy("bucket").cogroup(index.filters.groupBy("bucket")).applyInArrow(change, f"{_FILTERS}, hits array<bigint>")
    return materialize(changed, "copy-filters")


def add_documents(index: CopyIndex, docs: DataFrame) -> CopyIndex:
    """The index with all rows of ``docs`` (``doc_id``, ``text``) added; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    digest = docs.select(F.sha2(F.regexp_replace(text, _WHITE_SPACE, ""), 256).alias("text_sha256"), "doc_id", F.char_length(text).cast("long").alias("n_chars"))
    key = F.xxhash64("text_sha256")
    arriving = materialize(
        digest.select(
            F.pmod(key, F.lit(index.buckets)).cast("int").alias("bucket"), key.alias("key"), "text_sha256", "doc_id", "n_chars",
            F.struct(F.lit(index.batches).alias("batch"), F.monotonically_increasing_id().alias("at")).alias("row"),
        ),
        "copy-content",
    )
    filters = _change_filters(index, arriving.select("bucket", "key").mapInArrow(_at_most_twice, "bucket int, key bigint"), add=True)
    return replace(
        index, content=index.content.unionByName(arriving), filters=filters.drop("hits"),
        repeated=index.repeated.unionByName(filters.select(F.explode("hits").alias("key"))).distinct(), batches=index.batches + 1,
    )


def remove_documents(index: CopyIndex, ids: DataFrame) -> CopyIndex:
    """The index without the documents whose ``doc_id`` is in ``ids``.

    A digest leaves its filter when its last document goes.  Unknown and null ids change nothing.
    """
    ids = broadcast_if_bounded(ids.select("doc_id").distinct())
    content = materialize(index.content.join(ids, "doc_id", "left_anti").select(*index.content.columns), "copy-content")
    gone = index.content.join(ids, "doc_id", "left_semi").select("bucket", "key").distinct()
    filters = _change_filters(index, gone.join(content.select("key"), "key", "left_anti").select("bucket", "key"), add=False)
    return replace(index, content=content, filters=filters.drop("hits"))


def copy_groups(index: CopyIndex) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document in the index.

    Of equal texts the longest in characters stays, then the one with the smallest id; null
    ids come last, and of repeated rows one stays.  Digests that no filter met twice belong to
    one document, so only the others are grouped.
    """
    order = F.struct(F.negative("n_chars").alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = (
        index.content.join(broadcast_if_bounded(index.repeated), "key", "left_semi")
        .groupBy("text_sha256").agg(F.min(order).alias("best"), F.count("*").alias("members")).where("members > 1")
    )
    # most copies may belong to few groups: while those are known to be few, no row is shuffled
    groups = broadcast_if_bounded(materialize(groups, "copy-groups"))
    alone = F.col("members").isNull()
    return index.content.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"), (alone | (F.col("row") == F.col("best.row"))).alias("kept"), "text_sha256",
    )


def group_copies(docs: DataFrame) -> DataFrame:
    """``copy_groups`` of a table (``doc_id``, ``text``): one row for each of its rows, dropped ones too."""
    index = new_index(docs.sparkSession, docs.count(), docs.schema["doc_id"].dataType.simpleString())
    return copy_groups(add_documents(index, docs.select("doc_id", "text")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of documents with the same text."""
    return group_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
