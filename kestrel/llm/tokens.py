"""Token counts of the fields or sections of documents.

A document is encoded once as a whole, as training will see it; encoding its parts one by one
would give other tokens at their borders.  The tokens' byte spans are then joined to the spans
of the parts.  A token that crosses a border goes to the part that holds its middle byte (or
its first or last one, as chosen), so the parts' counts always add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: White space that the split pattern cannot work off in one piece.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


class ByteTokenizer:
    """Byte-level encoder from a file of base64 tokens and ranks."""

    def __init__(self, ranks: bytes):
        import tiktoken

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = [len(token) for token in self.ranks]

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; text that looks like a special token is ordinary text."""
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) >= 20_000 else ():
            # the pattern leaves the last space to the word after it
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            ids += self.encoding.encode_ordinary(text[at : gap.start()])
            ids += self.encoding._core_bpe.encode_single_piece(text[gap.start() : end].encode())
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def ends(self, text: str) -> np.ndarray:
        """Byte offset after each token."""
        return np.cumsum(self.sizes[np.asarray(self.encode(text), np.int64)])


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def allocate(token_ends: np.ndarray, part_ends: np.ndarray, rule: str = "middle") -> np.ndarray:
    """Tokens of each part, given the byte offsets after every token and every part.

    ``rule`` names the byte of a token that decides: ``first``, ``middle`` or ``last``.  Of an
    even number of bytes the earlier middle one counts.
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    byte = {"first": starts, "middle": (starts + token_ends - 1) // 2, "last": token_ends - 1}[rule]
    return np.bincount(np.searchsorted(part_ends, byte, side="right"), minlength=len(part_ends))


def attribute_tokens(docs: DataFrame, parts: Column, vocabulary: str, key: str = "doc_id", rule: str = "middle") -> DataFrame:
    """``(key, part, n_bytes, n_tokens)``: one row for each element of the array column ``parts``.

    ``vocabulary`` is the path of a rank file.  A document is its parts put together: lines,
    paragraphs, or fields with their separators.  Null parts are empty.  A document with no
    parts, or null for them, gives one empty part.  Repeated rows are counted each.
    """
    with open(vocabulary, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of fixed size
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            lists = batch.column("parts")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            texts = lists.flatten().to_pylist()
            tokens, n_bytes, at = [], [], 0
            for size in sizes:
                own = texts[at : at + size]
                lengths = np.array([len(p.encode()) for p in own], np.int64)
                tokens.append(allocate(tokenizer.ends("".join(own)), np.cumsum(lengths), rule)[:size])
                n_bytes.append(lengths)
                at += size
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            join = lambda found: np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(place.astype(np.int32)),
                pa.array(join(n_bytes)), pa.array(join(tokens)),
            ], names=[key, "part", "n_bytes", "n_tokens"])

    filled = F.transform(parts, lambda p: F.coalesce(p, F.lit("")))
    return docs.select(key, F.when(F.size(filled) > 0, filled).otherwise(F.array(F.lit(""))).alias("parts")).mapInArrow(
        count, f"`{key}` {kind}, part int, n_bytes bigint, n_tokens bigint"
    )


def line_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens in every line of every document, with the vocabulary in ``TOKENIZER_DIR`` unless given."""
    lines = F.regexp_extract_all("text", F.lit(r"[^\n]*\n|[^\n]+"), F.lit(0))
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return attribute_tokens(read_table(spark, data_dir, "documents"), lines, path).withColumnRenamed("part", "line")
