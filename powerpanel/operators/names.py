"""Name normalisation against alias maps and non-state entity lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def alias_map(aliases: DataFrame, source: str) -> DataFrame:
    """The ``alias -> canonical`` pairs of one source, one row per alias."""
    return (aliases.filter(F.col("source") == source)
            .groupBy("alias").agg(F.min("canonical").alias("_canonical")))


def apply_aliases(df: DataFrame, name_col: str, aliases: DataFrame, source: str) -> DataFrame:
    """Replace ``name_col`` by its canonical name where it equals an alias exactly; others pass unchanged."""
    amap = alias_map(aliases, source)
    joined = df.join(amap, df[name_col] == amap["alias"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_canonical"), F.col(name_col))).drop("alias", "_canonical")


# Region codes of the roll-up rows (compared upper-case) and national-total
# labels (compared lower-case) found among the rows of a daily report.
REGION_CODES = ["NR", "WR", "SR", "ER", "NER"]
NATIONAL_LABELS = ["all india", "total", "all-india", "india"]


def is_national_label(name: Column) -> Column:
    return F.lower(name).isin(NATIONAL_LABELS)


def is_rollup_label(name: Column) -> Column:
    return F.upper(name).isin(REGION_CODES) | is_national_label(name)
