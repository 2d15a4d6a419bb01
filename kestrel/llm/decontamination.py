"""Find benchmark passages in documents by greedy string tiling.

Documents and benchmark items are compared as sequences of lower-cased words.  Runs of
``LEAST_TILE`` words that both share are the seeds that join a document to an item.  Each
joined pair is then tiled: the longest common run of unmarked words is found with rolling
hashes, marked on both sides, and the search goes on for the next longest.  The tiles need
not keep the item's order, so shuffled sentences are caught.  A document is contaminated when
the tiles cover at least ``LEAST_COVERAGE`` of an item's words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import PUNCTUATION, hash_words, row_slices, shingle, text_buffer
from kestrel.sources.tables import read_table

LEAST_TILE = 4
LEAST_COVERAGE = 0.5
#: Benchmark bytes that are sent to all tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


@dataclass
class BenchmarkBlock:
    """Word hashes of some benchmark items and their seeds, sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def benchmark_block(ids: pa.Array, texts: pa.Array, least: int) -> BenchmarkBlock:
    words, first = hash_words(*text_buffer(texts), PUNCTUATION)
    seeds, bounds = shingle(words, first, least)
    item = np.repeat(np.arange(len(ids)), np.diff(bounds))
    order = np.argsort(seeds, kind="stable")
    at = np.arange(len(seeds)) - bounds[item]
    return BenchmarkBlock(np.asarray(ids.to_pylist(), object), words, first, seeds[order], item[order], at[order])


def tile(a: np.ndarray, b: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(start in a, start in b, length)`` of non-overlapping common runs.

    Longest runs first; equal lengths in the order of ``a``, each with the first free run of
    ``b``.  Runs shorter than ``least`` are ignored.
    """
    sides = []
    for words in (a, b):
        step, back = np.full(len(words) + 1, _STEP, np.uint64), np.full(len(words) + 1, _BACK, np.uint64)
        step[0] = back[0] = 1
        up = np.multiply.accumulate(step)
        sides.append((np.concatenate([[np.uint64(0)], np.cumsum(words * up[:-1])]), np.multiply.accumulate(back), np.zeros(len(words), bool)))

    def windows(side: tuple, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and rolling hash of every run of ``size`` unmarked words."""
        sums, back, marked = side
        taken = np.concatenate([[0], np.cumsum(marked)])
        free = np.flatnonzero(taken[size:] == taken[:-size])
        return free, (sums[free + size] - sums[free]) * back[free]

    def common(size: int) -> bool:
        return bool(np.isin(windows(sides[0], size)[1], windows(sides[1], size)[1]).any())

    tiles, longest = [], min(len(a), len(b))
    while longest >= least and common(least):
        low, high = least, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        longest = low
        (at_a, hash_a), (at_b, hash_b) = windows(sides[0], longest), windows(sides[1], longest)
        places: dict[int, list[int]] = {}
        for start, h in zip(at_b[::-1].tolist(), hash_b[::-1].tolist()):
            places.setdefault(h, []).append(start)
        for start, h in zip(at_a.tolist(), hash_a.tolist()):
            if h not in places or sides[0][2][start : start + longest].any():
                continue
            while places[h] and sides[1][2][places[h][-1] : places[h][-1] + longest].any():
                places[h].pop()
            if places[h]:
                other = places[h].pop()
                sides[0][2][start : start + longest] = sides[1][2][other : other + longest] = True
                tiles.append((start, other, longest))
    return tiles


def _matches(
    column: pa.Array, block: BenchmarkBlock, least: int, coverage: float
) -> Iterator[tuple[int, int, float, int]]:
    """``(row, item, share of the item covered, longest tile)`` of contaminated rows."""
    for at, rows in row_slices(column):
        for row, *match in _matches_in(rows, block, least, coverage):
            yield at + row, *match


def _matches_in(
    column: pa.Array, block: BenchmarkBlock, least: int, coverage: float
) -> Iterator[tuple[int, int, float, int]]:
    words, first = hash_words(*text_buffer(column), PUNCTUATION)
    seeds, bounds = shingle(words, first, least)
    if not len(seeds) or not len(block.seeds):
        return
    # a table of the seeds' low bits sorts out nearly all runs before the exact search
    table = np.zeros(1 << 22, bool)
    table[block.seeds & np.uint64(len(table) - 1)] = True
    maybe = np.flatnonzero(table[seeds & np.uint64(len(table) - 1)])
    left, right = (np.searchsorted(block.seeds, seeds[maybe], side) for side in ("left", "right"))
    hit, left, times = maybe[right > left], left[right > left], (right - left)[right > left]
    row = np.searchsorted(bounds, hit, "right") - 1
    for r in np.unique(row):
        mine = row == r
        at = np.repeat(hit[mine] - bounds[r], times[mine])
        offset = np.arange(len(at)) - np.repeat(np.cumsum(times[mine]) - times[mine], times[mine])
        seed = np.repeat(left[mine], times[mine]) + offset
        for item in np.unique(block.seed_item[seed]):
            chosen = block.seed_item[seed] == item
            target = block.words[block.first[item] : block.first[item + 1]]
            width = min(least, len(target))
            possible = np.zeros(len(target) + least, bool)
            possible[(np.unique(block.seed_at[seed[chosen]])[:, None] + np.arange(width)).ravel()] = True
            if possible.sum() < coverage * len(target):
                continue
            text = words[first[r] : first[r + 1]]
            inside = np.zeros(len(text) + least, bool)
            inside[(np.unique(at[chosen])[:, None] + np.arange(width)).ravel()] = True
            places = np.flatnonzero(inside[: len(text)])
            # shared stretches only, kept apart by a value that is no word's hash
            stretches = np.insert(text[places], np.flatnonzero(np.diff(places) > 1) + 1, np.uint64(0))
            tiles = tile(stretches, target, width)
            share = sum(size for _, _, size in tiles) / len(target)
            if share >= coverage:
                yield int(r), int(item), share, max(size for _, _, size in tiles)


def _blocks(benchmark: DataFrame, least: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        yield benchmark_block(part["item_id"], part["text"], least)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """``doc_id, item_id, coverage, longest_tile`` for every document that holds enough of an item.

    Whole texts are compared.  Null and empty texts and items match nothing.  An item with
    fewer than ``least`` words is found only as a document's whole text.  Repeated rows are
    reported as often as they occur.
    """
    spark = docs.sparkSession
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{kinds}, coverage double, longest_tile int"
    found = []
    for block in _blocks(benchmark, least):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch.column("doc_id"), list(_matches(batch.column("text"), shared.value, least, coverage))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([r for r, *_ in rows], pa.int64())),
                    pa.array([shared.value.ids[i] for _, i, *_ in rows], batch_type),
                    pa.array([c for _, _, c, _ in rows], pa.float64()), pa.array([t for *_, t in rows], pa.int32()),
                ], names=["doc_id", "item_id", "coverage", "longest_tile"])

        batch_type = pa.int64() if "item_id bigint" in kinds else None
        found.append(docs.select("doc_id", "text").mapInArrow(search, schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """``docs`` without the rows that hold enough of a benchmark item; all columns stay.

    The rows are filtered where they are read: one pass for each block, no shuffle.
    """
    for block in _blocks(benchmark, least):
        docs = docs.mapInArrow(_keeper(docs.sparkSession.sparkContext.broadcast(block), least, coverage), docs.schema)
    return docs


def _keeper(shared, least: int, coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[r for r, *_ in _matches(batch.column("text"), shared.value, least, coverage)]] = False
            yield batch.filter(pa.array(clean))

    return keep


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
