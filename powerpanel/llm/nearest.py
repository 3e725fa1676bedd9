"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table's hash cuts several random projections into cells of equal width, and
vectors with the same cells share a bucket. A query visits its own bucket and
then perturbed ones, those first whose cells begin closest to its projections
and so most likely hold neighbours. Candidates of all tables are merged and
ranked by their exact inner product. The likeliest buckets are ranked first;
the others then send only what comes up to the worst neighbour found there.
Queries whose buckets hold too few vectors are compared with all of them.

Nearness is the largest inner product. One more component makes all vectors
equally long, so that their nearest by distance are the largest by product.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.llm.groups import in_blocks
from powerpanel.llm.storage import saved
from powerpanel.llm.vectors import matrix, usable

TABLES = 2
SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 300
BLOCK_ROWS = 4000
FIRST_PROBES = 4  # buckets of each table that a query visits before the others


class Hashes:
    """The tables' projections, fitted in width and number of probes to a sample of the indexed vectors."""

    def __init__(self, sample: np.ndarray, longest: float, hashes: int, nearest: int, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = longest
        points, queries = self.lifted(sample), self.lifted(sample[:SAMPLE_QUERIES], query=True)
        self.axes = rng.standard_normal((TABLES, points.shape[1], hashes))
        self.shifts = rng.random((TABLES, 1, hashes))
        self.steps = np.array(list(itertools.product((0, -1, 1), repeat=hashes)))
        scores = sample[:SAMPLE_QUERIES] @ sample.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argsort(-scores, axis=1)[:, :min(nearest, max(1, len(sample) - 1))]
        self.width = 2.0 * max(float((points @ self.axes[0]).std()), 1e-12)
        while True:  # wider cells until the neighbouring ones hold enough of the sample's neighbours
            buckets = self.buckets(points)
            turns = np.full(best.shape, len(self.steps))
            for table, order in enumerate(self.probes(queries, 0, len(self.steps))):
                same = order[:, None, :] == buckets[table][best][:, :, None]
                turns = np.minimum(turns, np.where(same.any(axis=2), same.argmax(axis=2), len(self.steps)))
            self.turns = int(np.sort(turns, axis=None)[math.ceil(recall * turns.size) - 1]) + 1
            if self.turns <= len(self.steps):
                return
            self.width *= 1.5

    def lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(axis=1), 0))
        return np.column_stack([x, rest])

    def places(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.axes) / self.width + self.shifts

    def numbered(self, cells: np.ndarray) -> np.ndarray:
        """One number for a bucket's cells."""
        number = np.zeros(cells.shape[:-1], dtype=np.int64)
        for k in range(cells.shape[-1]):
            number = number * 1_000_003 + cells[..., k].astype(np.int64)
        return number

    def buckets(self, x: np.ndarray) -> np.ndarray:
        return self.numbered(np.floor(self.places(x)))

    def probes(self, x: np.ndarray, first: int, last: int) -> Iterator[np.ndarray]:
        """For each table the buckets that each query visits from its ``first`` turn to before its ``last``, most likely ones first."""
        for place in self.places(x):
            cell = np.floor(place)
            beyond = place - cell
            ways = np.stack([np.zeros_like(beyond), 1 - beyond, beyond]) ** 2  # by step 0, 1 and -1
            effort = sum(ways[self.steps[:, k], :, k] for k in range(place.shape[-1]))
            order = np.argsort(effort, axis=0, kind="stable")[first:last].T
            yield self.numbered(cell[:, None, :] + self.steps[order])


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.97, seed: int = 1) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for each of ``queries`` (both vec_id long, embedding).

    All vectors are indexed. Only the hashes' width and the number of probes are
    fitted, on the first ``SAMPLE_ROWS`` vectors by a hash of their id, so that
    the sample's own neighbours are found with this ``recall``. In the whole
    table neighbours are closer than in a sample. Every query gets ``nearest``
    rows, or all candidates if they are fewer.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. A query's own vec_id is no
    candidate. Vectors that are null, zero or hold null or non-finite components
    take no part; rows with the same vec_id count once, by their best product.
    The others must have the same length.
    """
    good, asked = usable(vectors), usable(queries)
    count, longest = good.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda a, x: a + x * x)))).first()
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    schema = "query_id long, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashes = Hashes(matrix(sample["embedding"]), longest, min(max(round(math.log2(count / 500 + 1) / 1.5), 2), 7),
                    nearest, recall, seed)

    def placed(df: DataFrame, turns: tuple[int, int] | None = None) -> DataFrame:
        """``df`` with one row for each bucket: those that queries visit in these ``turns``, or those that hold members."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for low in range(0, len(batch), 1000):
                    part = batch[low:low + 1000]
                    x = hashes.lifted(matrix(part["embedding"]), bool(turns))
                    found = hashes.probes(x, *turns) if turns else hashes.buckets(x)[:, :, None]
                    for table, buckets in enumerate(found):
                        yield part.assign(bucket=list(buckets * TABLES + table))

        return df.mapInPandas(run, "vec_id long, embedding array<double>, floor double, bucket array<long>").withColumn(
            "bucket", F.explode("bucket"))

    def rank(both: pd.DataFrame) -> pd.DataFrame:
        """The nearest members of a block for each of its visitors, none below the visitor's floor."""
        both = both.sort_values("vec_id")
        x, ids, visits = matrix(both["embedding"]), both["vec_id"].to_numpy(), both["visits"].to_numpy()
        members, starts = np.unique(ids[~visits], return_index=True)
        parts = [pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": x[:0, 0]})]
        visitors = np.flatnonzero(visits) if len(members) else []
        for low in range(0, len(visitors), 200):
            part = visitors[low:low + 200]
            scores = np.maximum.reduceat(x[part] @ x[~visits].T, starts, axis=1)  # the best of rows with the same vec_id
            scores[(ids[part][:, None] == members) | (scores < both["floor"].to_numpy()[part][:, None])] = -np.inf
            if len(members) > nearest:
                least = np.partition(scores, -nearest, axis=1)[:, -nearest, None]
                scores[scores < least] = -np.inf
            q, v = np.nonzero(scores > -np.inf)
            found = pd.DataFrame({"row": q, "query_id": ids[part][q], "vec_id": members[v], "score": scores[q, v]})
            found = found.sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
            parts.append(found[found.groupby("row").cumcount() < nearest].drop(columns="row"))
        return pd.concat(parts)

    def compared(members: DataFrame, visitors: DataFrame) -> DataFrame:
        return in_blocks(members, visitors, "bucket", "vec_id", BLOCK_ROWS).applyInPandas(rank, schema)

    def best(found: DataFrame) -> DataFrame:
        merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
            "query_id", "rank", "vec_id", "score")

    no_floor = F.lit(float("-inf")).alias("floor")
    good, asked = good.select("*", no_floor), asked.select("*", no_floor)
    members = placed(good)
    near = saved(best(compared(members, placed(asked, (0, FIRST_PROBES)))), "likely-neighbours")
    if hashes.turns > FIRST_PROBES:
        # Products of the same vectors may differ in their last digits, so floors are slightly lower.
        worst = near.filter(F.col("rank") == nearest).select("query_id", (
            F.col("score") - F.abs("score") * 1e-12).alias("worst"))
        others = asked.join(worst, asked["vec_id"] == worst["query_id"], "left").select(
            "vec_id", "embedding", F.coalesce("worst", "floor").alias("floor"))
        further = compared(members, placed(others, (FIRST_PROBES, hashes.turns)))
        near = saved(best(near.select("query_id", "vec_id", "score").unionByName(further)), "neighbours")
    full = near.filter(F.col("rank") == nearest).select("query_id")
    short = saved(asked.join(full, asked["vec_id"] == full["query_id"], "left_anti"), "short-queries")
    if short.isEmpty():
        return near
    one_bucket = F.lit(0).cast("long").alias("bucket")
    return near.join(full, "query_id", "left_semi").select(near.columns).unionByName(
        best(compared(good.select("*", one_bucket), short.select("*", one_bucket))))
