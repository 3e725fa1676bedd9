"""Names and numbers as they arrive in text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from powerpanel.schemas import MEASURE

# Unicode White_Space plus the ASCII separators U+001C..U+001F, the characters
# a Python str.strip() removes.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A plain decimal literal: optional sign, digits with an optional point, and
# an optional exponent. Thousands separators, dashes and NaN spellings fail.
DECIMAL_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.btrim(col, F.lit(WHITESPACE))


def to_measure(col: Column) -> Column:
    """Text to ``decimal(18,3)`` rounded half up; anything but a plain literal is NULL."""
    return F.when(col.rlike(DECIMAL_LITERAL), col.try_cast(MEASURE))


def peak_demand(peak_met: Column, peak_shortage: Column) -> Column:
    """Peak demand is peak met plus the shortage at peak; a missing shortage counts as 0."""
    return (peak_met + F.coalesce(peak_shortage, F.lit(0).cast(MEASURE))).cast(MEASURE)
