"""Exact rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, digits: int) -> Column:
    """Round a decimal half away from zero and hand it out as a double."""
    return F.round(col, digits).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator.cast("double")))


def rounded_percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole of decimals with up to 3 places, rounded once, half away from zero, by whole-number division."""
    top, bottom = [(F.abs(c) * 1000).cast("decimal(30,0)") for c in (part, whole)]
    steps = F.call_function("div", top * (200 * 10 ** digits) + bottom, bottom * 2)
    return F.when(whole != 0, F.signum(part.cast("double")) * F.signum(whole.cast("double")) * steps / 10 ** digits)
