"""Joining rows that hold whole texts with a list of ids, while shuffling few of the texts.

The ids set bits in a table of fixed size, which every task gets. A row whose
bit isn't set has none of the ids, so only the others are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # about 30 MB in each executor when all are set


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``, which is false only where ``key`` is surely in no row of ``ids``."""
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))
    own, bit = F.floor(slot / 64).alias("_word"), F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    words = ids.select(slot.alias("_slot"), own).groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    joined = rows.select("*", slot.alias("_slot"), own).join(F.broadcast(words), "_word", "left")
    maybe = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined.select(*rows.columns, maybe.alias("_maybe"))


def having(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, a whole number, is in ``ids``."""
    return _marked(rows, ids, key).filter("_maybe").drop("_maybe").join(ids, key, "left_semi")


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key``, a whole number, is not in ``ids``. It reads ``rows`` twice."""
    marked = _marked(rows, ids, key)
    rest = marked.filter("_maybe").drop("_maybe").join(ids, key, "left_anti").select(rows.columns)
    return marked.filter("not _maybe").select(rows.columns).unionByName(rest)
