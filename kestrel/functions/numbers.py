"""Rounding and labelling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_amount(col: Column | str, scale: int = 2) -> Column:
    """Round half to even ("banker's rounding") at ``scale`` decimals; exact on decimals."""
    return F.bround(F.col(col) if isinstance(col, str) else col, scale)


def format_label(*parts: Column | str | int | float) -> Column:
    """Concatenate columns and literal text into one string, e.g. a value and its unit.

    Strings are taken as literal text; wrap column names in ``F.col``.
    """
    cols = [p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat(*cols)
