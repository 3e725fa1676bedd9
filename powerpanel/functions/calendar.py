"""Calendar attributes: fiscal year, season, weekday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month ranges of the three seasons; every other month is Winter.
SUMMER_MONTHS = (3, 6)
MONSOON_MONTHS = (7, 9)
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def fiscal_start_year(day: Column, start_month: int = 4) -> Column:
    """Calendar year in which the fiscal year holding ``day`` began."""
    return F.when(F.month(day) >= start_month, F.year(day)).otherwise(F.year(day) - 1)


def fiscal_year(day: Column, start_month: int = 4) -> Column:
    """Fiscal year label such as ``2024-2025`` (April to March by default)."""
    start = fiscal_start_year(day, start_month)
    return F.concat_ws("-", start.cast("string"), (start + 1).cast("string"))


def fiscal_label_start(label: Column) -> Column:
    """Start year of a ``YYYY-YYYY`` fiscal-year label."""
    return F.split_part(label, F.lit("-"), F.lit(1)).cast("int")


def season(month: Column) -> Column:
    return (F.when(month.between(*SUMMER_MONTHS), "Summer")
            .when(month.between(*MONSOON_MONTHS), "Monsoon")
            .otherwise("Winter"))


def day_of_week(day: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(day)


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5
