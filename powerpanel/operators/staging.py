"""State and region staging: merging feeds, newest row per key winning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.schemas import MEASURES

STATE_KEY = ["report_date", "state"]
REGION_KEY = ["report_date", "system", "region"]


def last_row_per_key(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """One row per key: the row greatest in the number ``order`` wins whole, NULL measures included.

    Each measure is a fixed-width value with a fixed-width order, so Spark keeps them in place in a hash table, before
    and after the shuffle, and sorts nothing.
    """
    return rows.groupBy(*key).agg(*[F.max_by(m, order).alias(m) for m in MEASURES])


def merge_staging(batches: list[DataFrame], key: list[str]) -> DataFrame:
    """Merge staging batches, oldest first: per key the row of the latest batch that has it wins whole.

    Merging the same rows again changes nothing.
    """
    tagged = [b.select(*key, *MEASURES, F.lit(i).alias("_batch")) for i, b in enumerate(batches)]
    return last_row_per_key(reduce(DataFrame.unionByName, tagged), key, "_batch")


def unmapped_entities(staging: DataFrame, seed: DataFrame) -> DataFrame:
    """Staged names with no exact seed name, and how many staging rows carry each (NULL listed once)."""
    names = seed.select(F.col("state_name").alias("state")).distinct()
    missing = staging.join(names, staging["state"].eqNullSafe(names["state"]), "left_anti")
    return missing.groupBy("state").agg(F.count("*").alias("rows"))
