"""Vectorised word and shingle hashes of whole Arrow text columns.

A text column is one buffer of UTF-8 bytes, so words are found and hashed for a batch of
documents at once with numpy.  Long inputs are worked off in pieces of bounded size.  Equal
words have equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_bytes = np.arange(256)
#: Separators: ASCII white space; and ASCII white space, punctuation and symbols.
WHITE_SPACE = np.isin(_bytes, [9, 10, 11, 12, 13, 32])
PUNCTUATION = (_bytes < 128) & ~np.isin(_bytes, [*range(48, 58), *range(65, 91), *range(97, 123)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)`` of a string column: document i is ``bytes[bounds[i]:bounds[i + 1]]``; null is empty."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(column: pa.Array, most_bytes: int = 2 * PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` in slices with a bounded amount of text, or one row each."""
    _, bounds = text_buffer(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def hash_words(
    raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the lower-cased (A-Z) words of document i are ``hashes[first[i]:first[i + 1]]``.

    With ``stem``, only so many bytes at the beginning of each word count.
    """
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = min(len(raw), at + PIECE_BYTES)
        if end < len(raw):  # back to the last separator, or on to the next one if a word fills the piece
            gaps = np.flatnonzero(separators[raw[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(raw) and not separators[raw[end]]:
                    end += 1
        piece = raw[at:end]
        word = ~separators[piece]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = bounds[(bounds > at) & (bounds < end)] - at
        begins[inner] = word[inner]
        first = np.flatnonzero(begins)
        if len(first):
            up, down = _powers(1 << max(21, (len(piece) - 1).bit_length()))
            value = (_lower[piece].astype(np.uint64) + np.uint64(1)) * up[: len(piece)]
            value[_stems(begins, word, stem) if stem else ~word] = 0
            hashes.append(mix(np.add.reduceat(value, first) * down[first]))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _stems(begins: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    """True for bytes that are not among the first ``length`` of their word."""
    stem, step = begins.copy(), begins
    for _ in range(length - 1):
        step = np.concatenate([[False], step[:-1]]) & word & ~begins
        stem |= step
    return ~stem


def shingle(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a document, in text order, and their bounds.

    A document with fewer words gives its whole word sequence as one; without words, nothing.
    """
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(words)), counts)
    begin = first[owner] + np.arange(bounds[-1]) - bounds[owner]
    end = first[owner + 1]
    total = np.zeros(len(begin), np.uint64)
    for i in range(width):
        inside = begin + i < end
        total += np.where(inside, hashes[np.minimum(begin + i, len(hashes) - 1)] * np.uint64((_BASE * (2 * i + 3)) & _MASK), np.uint64(0)) if len(hashes) else np.uint64(0)
    return mix(total), bounds
