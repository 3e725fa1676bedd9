"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two unit vectors that are close lie close on every line. Many random
projections are sorted, each vector opens a window around its own value on
every line, and the hits of each pair are counted. Pairs with enough hits are
verified by their exact cosine. How wide windows are and how many hits are
enough follows from the wanted recall at the cosine's threshold.

To meet only likely partners, a vector goes to the few of many random
directions that it leans to most. Close vectors share at least one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.groups import components, in_blocks, local_roots
from powerpanel.llm.storage import saved
from powerpanel.llm.vectors import matrix, usable

LINES = 16  # one-dimensional projections
LEANINGS = 8  # directions that each vector goes to
ROWS_PER_DIRECTION = 80
BLOCK_ROWS = 1500
VERIFIED_PAIRS = 20_000  # at a time


def least_hits(chance: float, recall: float) -> int:
    """The most hits that a pair with this chance on each line reaches with probability ``recall``."""
    tail = 0.0
    for hits in range(LINES, -1, -1):
        tail += math.comb(LINES, hits) * chance ** hits * (1 - chance) ** (LINES - hits)
        if tail >= recall:
            return hits
    return 0


def collisions(members: np.ndarray, visitors: np.ndarray, window: float) -> np.ndarray:
    """For projections of both sides (rows x lines): hits of each visitor's windows with each member."""
    hits = np.zeros((len(members), len(visitors)), dtype=np.int8)
    everyone = np.arange(len(visitors))
    for line in range(members.shape[1]):
        order = np.argsort(members[:, line])
        values = members[order, line]
        edges = np.zeros((len(members) + 1, len(visitors)), dtype=np.int8)
        edges[np.searchsorted(values, visitors[:, line] - window), everyone] += 1
        edges[np.searchsorted(values, visitors[:, line] + window, "right"), everyone] -= 1
        hits[order] += np.cumsum(edges[:-1], axis=0, dtype=np.int8)
    return hits


def link(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, seed: int = 1) -> DataFrame:
    """Link ``vectors`` (vec_id long, embedding) found with at least this ``cosine``, in double precision.

    Returns one row for each row given: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id that links reach, itself
    included) and kept (whether that is its own). Vectors that are null, zero
    or hold null or non-finite components have no links, nor do rows with a
    null vec_id. Rows with the same vec_id are one vector's and not linked with
    each other. Vectors must have the same length. Further columns are not kept.
    """
    good = usable(vectors)
    size = good.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((size[1] or 1, min(max(LEANINGS, size[0] // ROWS_PER_DIRECTION), 1 << 14)))
    lines = rng.standard_normal((size[1] or 1, LINES))
    spread = math.sqrt(2 - 2 * cosine)  # of a projection's difference, for a pair at the threshold
    window = 1.5 * spread
    enough = least_hits(math.erf(1.5 / math.sqrt(2)), recall)

    def lean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch[low:low + 2000]
                x = matrix(part["embedding"])
                most = np.argpartition(-(x @ directions), LEANINGS - 1, axis=1)[:, :LEANINGS]
                yield part.assign(cells=list(np.sort(most, axis=1).astype(np.int32)))

    placed = saved(good.mapInPandas(lean, "vec_id long, embedding array<double>, cells array<int>"), "leanings")
    placed = placed.withColumn("cell", F.explode("cells"))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        cell = int(both["cell"].iloc[0])
        x = matrix(both["embedding"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, visits = both["vec_id"].to_numpy(), both["visits"].to_numpy()
        own, others = np.flatnonzero(~visits), np.flatnonzero(visits)
        near = collisions(x[own] @ lines, x[others] @ lines, window) >= enough
        near &= ids[own][:, None] != ids[others]
        i, j = np.nonzero(near)
        for low in range(0, len(i), VERIFIED_PAIRS):
            part = slice(low, low + VERIFIED_PAIRS)
            near[i[part], j[part]] = np.einsum("ij,ij->i", x[own[i[part]]], x[others[j[part]]]) >= cosine
        i, j = np.nonzero(near)
        roots = local_roots(ids, own[i], others[j])
        # A pair counts in the first cell that both vectors go to.
        cells = np.stack(both["cells"].to_numpy())
        earlier = np.unique(cells[cells < cell])
        goes = (cells[:, :, None] == earlier).any(axis=1).astype(np.float32)
        near &= goes[own] @ goes[others].T == 0
        links = np.zeros(len(ids), dtype=np.int64)
        links[others] = near.sum(axis=0)
        return pd.DataFrame({"a": ids, "b": roots, "n": links})[(roots != ids) | (links > 0)]

    found = saved(in_blocks(placed, placed, "cell", "vec_id", BLOCK_ROWS).applyInPandas(compare, "a long, b long, n long"),
                  "vector-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n")).filter("n > 0")
    ids = vectors.select("vec_id")
    linked = ids.join(counts, ids["vec_id"] == counts["a"], "left").drop("a")
    roots = components(found.select("a", "b"))
    linked = linked.join(roots, linked["vec_id"] == roots["node"], "left")
    component = F.coalesce("component", "vec_id")
    return linked.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
