"""Tokenising text lines into words.

Words are the pieces between runs of characters that are not Unicode letters,
Unicode numbers (superscripts and Roman numeral signs included) or underscore,
the rule of Python's Unicode-aware ``\\W+``.  Spark's own ``\\W`` is ASCII-only and
would cut accented words apart.  Empty pieces (an empty line, a leading or trailing
separator run) are real pieces and are counted unless ``drop_empty`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.fields import split_on

NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def literal_pieces(col: Column | str, sep: str = " ") -> Column:
    """Pieces between single occurrences of ``sep``; case and punctuation kept."""
    return split_on(col, sep)


def word_pieces(col: Column | str) -> Column:
    """Pieces between maximal runs of non-word characters, not yet lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, NON_WORD_RUN, -1)


def lowercase(col: Column | str) -> Column:
    """Unicode lower-casing."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def tokenize_literal(
    df: DataFrame, col: str, sep: str = " ", out: str = "word", drop_empty: bool = False
) -> DataFrame:
    """One row per piece between single ``sep`` characters, exactly as written."""
    words = df.select(F.explode(literal_pieces(col, sep)).alias(out))
    return words.where(F.col(out) != "") if drop_empty else words


def tokenize_words(
    df: DataFrame, col: str, out: str = "word", lower: bool = True, drop_empty: bool = False
) -> DataFrame:
    """One row per word piece, lower-cased after splitting."""
    pieces = word_pieces(col)
    if lower:
        pieces = F.transform(pieces, lowercase)
    words = df.select(F.explode(pieces).alias(out))
    return words.where(F.col(out) != "") if drop_empty else words
