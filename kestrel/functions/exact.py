"""Exact sums of decimal numbers written as text, whatever their length.

A number is cut into four groups of 18 digits around its decimal point.  The groups are
summed on their own as whole numbers, which merges partially before a shuffle and in
streaming state, and are put together only when the total is read.  Text with more than 36
digits before or after the point fails the job; nothing is cut off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUPS = ("sum_high", "sum_low", "sum_fraction", "sum_fine")
_DIGITS = 18
_WHOLE = "decimal(38,0)"


def _base() -> Column:
    return F.lit(10**_DIGITS).cast(_WHOLE)


def _groups(text: Column) -> list[Column]:
    """The signed groups of plain decimal text; NULL for NULL."""
    whole = F.regexp_replace(F.regexp_extract(text, r"^-?0*([0-9]*)", 1), "^$", "0")
    fraction = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]*)$", 1), "0+$", "")
    long = (F.length(whole) > 2 * _DIGITS) | (F.length(fraction) > 2 * _DIGITS)
    padded = F.concat(F.lpad(whole, 2 * _DIGITS, "0"), F.rpad(fraction, 2 * _DIGITS, "0"))
    checked = F.when(long, F.raise_error(F.concat(F.lit("too many digits: "), text))).otherwise(padded)
    sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1)).cast(_WHOLE)
    part = lambda i: F.substring(checked, i * _DIGITS + 1, _DIGITS).cast(_WHOLE)
    return [(part(i) * sign).cast(_WHOLE) for i in range(4)]


def exact_sums(text: Column | str) -> list[Column]:
    """Aggregates named ``GROUPS`` whose values together are the exact sum of ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return [F.sum(g).cast(_WHOLE).alias(name) for g, name in zip(_groups(text), GROUPS)]


def _carried(sums: list[Column]) -> list[Column]:
    """The sums with all but the first between 0 and 10**18; their order is the totals' order."""
    out, carry = [], F.lit(0).cast(_WHOLE)
    for value in reversed(sums[1:]):
        value = (value + carry).cast(_WHOLE)
        rest = F.pmod(value, _base()).cast(_WHOLE)
        carry = ((value - rest).cast(_WHOLE) / _base()).cast(_WHOLE)
        out.insert(0, rest)
    return [(sums[0] + carry).cast(_WHOLE), *out]


def total_order(*sums: Column | str) -> list[Column]:
    """Columns that sort like the exact totals."""
    return _carried([F.col(s) if isinstance(s, str) else s for s in sums or GROUPS])


def rounded_total(*sums: Column | str) -> Column:
    """The total rounded half to even to two decimals, as the nearest double."""
    high, low, fraction, fine = total_order(*sums)
    unit = F.lit(10 ** (_DIGITS - 2)).cast(_WHOLE)
    rest = F.pmod(fraction, unit).cast(_WHOLE)
    cents = ((fraction - rest).cast(_WHOLE) / unit).cast(_WHOLE)
    half = F.lit(5 * 10 ** (_DIGITS - 3)).cast(_WHOLE)
    up = (rest > half) | ((rest == half) & ((fine > 0) | (F.pmod(cents, F.lit(2).cast(_WHOLE)) == 1)))
    whole = ((high * _base()).cast(_WHOLE) + low).cast(_WHOLE)
    all_cents = ((whole * 100).cast(_WHOLE) + cents + F.when(up, 1).otherwise(0)).cast(_WHOLE)
    return F.concat(all_cents.cast("string"), F.lit("e-2")).cast("double")


def nearest_double(*sums: Column | str) -> Column:
    """The exact total as the nearest double."""
    given = [F.col(s) if isinstance(s, str) else s for s in sums or GROUPS]

    def text(parts: list[Column]) -> Column:
        high, low, fraction, fine = _carried(parts)
        pad = lambda c: F.lpad(c.cast("string"), _DIGITS, "0")
        return F.concat(high.cast("string"), pad(low), F.lit("."), pad(fraction), pad(fine))

    negative = _carried(given)[0] < 0
    return F.when(negative, F.concat(F.lit("-"), text([-s for s in given]))).otherwise(text(given)).cast("double")
