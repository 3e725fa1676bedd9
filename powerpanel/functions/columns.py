"""Columns that Spark works out once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are worked out once for each row.

    Spark copies a column's expression to where the column is used, also into
    functions that run for each element of an array. It doesn't look behind a
    generator, so these stay values.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))
