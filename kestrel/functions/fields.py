"""Column helpers for delimited text: splitting, positional fields and number parsing.

Spark's ``split`` takes a regular expression, so separators are quoted literally
(a bare ``|`` would split between every character).  Splits keep every piece,
trailing empty ones included, and positions are zero-based.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# A plain decimal number: optional minus sign, digits, optional dot followed by digits.
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Exact type for amounts read from text; wide enough for long sums of short decimals.
AMOUNT_TYPE = DecimalType(38, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_regex(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_on(col: Column | str, sep: str) -> Column:
    """All pieces of ``col`` between occurrences of ``sep``; no quoting, empty pieces kept."""
    return F.split(_col(col), literal_regex(sep), -1)


def field(col: Column | str, sep: str, index: int) -> Column:
    """Zero-based field ``index``, or NULL when the line has fewer fields."""
    return F.get(split_on(col, sep), index)


def tail_field(col: Column | str, sep: str, from_end: int) -> Column:
    """Field counted from the end (1 is the last), or NULL when the line is too short."""
    return F.try_element_at(split_on(col, sep), F.lit(-from_end))


def field_count(col: Column | str, sep: str, minus: int = 0) -> Column:
    """Number of pieces less a constant; an empty line has one piece."""
    return (F.size(split_on(col, sep)) - F.lit(minus)).cast("int")


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_TEXT``); NULL-safe."""
    return F.coalesce(_col(col).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(col: Column | str, dtype: DataType = AMOUNT_TYPE) -> Column:
    """The exact value of decimal text, NULL when the text is not a plain decimal number."""
    c = _col(col)
    return F.when(is_decimal_text(c), c.cast(dtype))


def parse_number(col: Column | str, dtype: DataType | str, strict: bool = True) -> Column:
    """Text to a number.  Strict parsing fails the job on bad text (ANSI cast);
    lenient parsing gives NULL instead."""
    c = _col(col)
    return c.cast(dtype) if strict else c.try_cast(dtype)


def extract_fields(df: DataFrame, col: str, sep: str, fields: Mapping[str, int]) -> DataFrame:
    """Add one column per ``name -> zero-based position``; the line is split only once."""
    parts = split_on(col, sep)
    return df.withColumn("_parts", parts).withColumns(
        {name: F.get(F.col("_parts"), i) for name, i in fields.items()}
    ).drop("_parts")


def extract_tail_fields(df: DataFrame, col: str, sep: str, fields: Mapping[str, int]) -> DataFrame:
    """Add one column per ``name -> position from the end`` (1 is the last field), so
    extra separators earlier in the line do not shift them."""
    return df.withColumn("_parts", split_on(col, sep)).withColumns(
        {name: F.try_element_at(F.col("_parts"), F.lit(-n)) for name, n in fields.items()}
    ).drop("_parts")

