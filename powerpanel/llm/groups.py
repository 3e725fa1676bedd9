"""Comparing rows within groups of any size, and connecting the links found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from powerpanel.llm.storage import saved


def in_blocks(members: DataFrame, visitors: DataFrame, key: str, row_id: str, rows: int) -> GroupedData:
    """Groups of equal ``key`` as a grid of tasks that each hold about ``rows`` members and ``rows`` visitors.

    Every visitor of a group meets every member of it in exactly one task. A
    group of ordinary size is one task. Both tables have the same columns; the
    column ``visits`` tells visitors from members.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / rows).cast("int").alias(name))

    grid = saved(counted(members, "_rows").join(counted(visitors, "_columns"), key), "group-sizes")

    def dealt(df: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        df = df.select(*members.columns).join(grid, key).select(
            *members.columns, F.lit(visits).alias("visits"), F.pmod(F.xxhash64(row_id), own).cast("int").alias("_own"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("_other"))
        names = {"_own": "_column", "_other": "_row"} if visits else {"_own": "_row", "_other": "_column"}
        return df.withColumnsRenamed(names)

    both = dealt(members, "_rows", "_columns", False).unionByName(dealt(visitors, "_columns", "_rows", True))
    return both.groupBy(key, "_row", "_column")


def local_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions linked as ``left``–``right``, the smallest of ``ids`` that each position reaches."""
    label = np.unique(ids, return_inverse=True)[1]
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == label).all():
            return np.unique(ids)[label]
        label = new


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for all nodes of ``links`` (a, b) but those linked to none.

    Each round hangs a node's larger neighbours below its smallest one, and
    then its smaller ones, until all links point at the smallest node. The
    minima are aggregated before they are joined back, so a node with very many
    links is no single task's work.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.filter("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        new = saved(near.select("l.*").filter("a != b").distinct(), "links")
        # Done when every node hangs below one node that hangs below none.
        tails = new.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a").union(
            new.select("a").join(new.select(F.col("b").alias("a")), "a", "left_semi"))
        links = new
        if tails.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
