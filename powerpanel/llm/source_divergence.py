"""How far the wording of sources differs: divergences between all sources of a language, and the terms behind them.

Each source has a share for each term of its language, so a divergence between
two sources is a sum over all terms. Most terms are missing from most sources.
The sum is therefore taken as if every term were missing from both, and then
corrected for terms that one of them has (by the distinct shares of a source)
and for terms that both have. For these a frequent-pattern tree is used: a
term's shares in source order are a path, equal beginnings of paths are stored
once with the number of their terms, and each node is compared with its
ancestors once for all of them. Paths arrive in order, so only the part of the
tree around the present one is held.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.llm.storage import saved

# A term is a run of ASCII letters and of all characters beyond ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SCALE = 1_000_000_000
COUNTED = 300_000  # distinct terms by source that a task counts before it hands them on, about 60 MB
COMBINATIONS = 500_000  # pairs of a node and an ancestor that are compared at once, about 50 MB


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term), once for each key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[tuple[str, str], Counter] = {}
        held: dict[tuple[str, str], Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for key, counter in terms.items():
                columns = [pa.array([k] * len(counter), pa.string()) for k in key]
                columns += [pa.array(list(counter), pa.binary()).cast(pa.string()), pa.array(list(counter.values()), pa.int64()),
                            pa.array(list(map(held[key].__getitem__, counter)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            terms.clear()
            held.clear()

        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256).to_pydict()
                for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                    words = text.encode().translate(TERM_BYTES).split()
                    terms.setdefault((lang, source), Counter()).update(words)
                    held.setdefault((lang, source), Counter()).update(set(words))
                if sum(map(len, terms.values())) > COUNTED:
                    yield from rows()
        yield from rows()

    counted = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, in whole numbers and at least 1."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(28,0)") * SCALE, (total + terms).cast("decimal(28,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def add_up(sources: np.ndarray, shares: np.ndarray, missing: np.ndarray, starts: np.ndarray, terms: np.ndarray,
           totals: Counter) -> None:
    """Add the corrections of one ordered batch of paths to ``totals``, by (source, other source).

    Path i has the positions ``starts[i]`` to ``starts[i + 1]`` of the first three arrays (source, its share of the
    term, its share of a missing term) and stands for ``terms[i]`` terms.
    """
    sizes = np.diff(starts)
    # How many positions from the start each path shares with the path before it: those nodes exist already.
    shared = np.zeros(len(sizes), dtype=np.int64)
    alike = np.flatnonzero(np.minimum(sizes[1:], sizes[:-1]) > 0) + 1
    depth = 0
    while len(alike):
        now, before = starts[alike] + depth, starts[alike - 1] + depth
        alike = alike[(sources[now] == sources[before]) & (shares[now] == shares[before])]
        depth += 1
        shared[alike] = depth
        alike = alike[(sizes[alike] > depth) & (sizes[alike - 1] > depth)]
    for depth in range(1, int(sizes.max(initial=0))):
        opens = np.flatnonzero(shared <= depth)
        below = np.add.reduceat(terms, opens)  # the terms whose paths run through the node that opens here
        nodes, below = opens[sizes[opens] > depth], below[sizes[opens] > depth]
        step = max(1, COMBINATIONS // depth)
        for first in range(0, len(nodes), step):
            own = starts[nodes[first:first + step]]
            above = (own[:, None] + np.arange(depth)).ravel()
            node = np.repeat(own + depth, depth)
            weight = np.repeat(below[first:first + step], depth)
            for a, b in ((above, node), (node, above)):
                value = weight * sum(sign * ((p - q) ** 2 // q) for sign, p, q in (
                    (1, shares[a], shares[b]), (-1, shares[a], missing[b]), (-1, missing[a], shares[b]),
                    (1, missing[a], missing[b])))
                pairs, at = np.unique(np.stack([sources[a], sources[b]]), axis=1, return_inverse=True)
                sums = np.zeros(pairs.shape[1], dtype=np.int64)
                np.add.at(sums, at.ravel(), value)
                for source, other, total in zip(*pairs.tolist(), sums.tolist()):
                    totals[source, other] += total


def both_present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, item and value: the corrections for terms that both sources have, from paths in order."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(codes == code)  # side by side, as the paths are in order
            part = batch.slice(rows[0], len(rows))
            path = part["path"].flatten()
            names = path.field("source").dictionary_encode()
            starts = np.concatenate([[0], np.cumsum(part["path"].value_lengths().to_numpy())])
            totals: Counter = Counter()
            add_up(names.indices.to_numpy().astype(np.int64), path.field("p").to_numpy(), path.field("missing").to_numpy(),
                   starts, part["terms"].to_numpy(), totals)
            names = names.dictionary.to_pylist()
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(totals), "source": [names[a] for a, _ in totals], "item": [names[b] for _, b in totals],
                 "value": pa.array(totals.values(), pa.int64())})


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank, from 1 for each source of a language and part.

    A language has the terms of at least ``least_docs`` of its documents. Part
    "pair" has the divergence from every other source of the language, part
    "term" the ``top`` terms that the source uses more than its language, with
    their share of the divergence from it. Values descend; ties are in UTF-8
    order of the items. Null text, lang and source count as empty. A language
    without such terms has divergences of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    counted = term_counts(docs).groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("found"),
                                                            F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
    terms = saved(counted.filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    found = terms.select("lang", "term", "in_lang", F.inline("found"))

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(languages, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups = saved(groups.withColumn("missing", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))),
                   "sources")
    rated = found.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"), "missing")
    rated = saved(rated, "term-shares")

    # Every pair of sources: all terms missing from both, then the corrections.
    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("other"))
    base = groups.join(other, "lang").filter("source != item")
    none = base.select("lang", "source", "item", F.coalesce(F.col("terms") * distance(F.col("missing"), F.col("other")), F.lit(0))
                       .alias("value"))
    own = rated.groupBy("lang", "source", "p", "missing").agg(F.count("*").alias("terms")).join(other, "lang")
    p, missing, unseen = F.col("p"), F.col("missing"), F.col("other")
    one = own.filter("source != item").select("lang", F.inline(F.array(
        F.struct("source", "item", (F.col("terms") * (distance(p, unseen) - distance(missing, unseen))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("terms") * (distance(unseen, p) - distance(unseen, missing))).alias("value")))))
    paths = rated.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "missing"))).alias("path"))
    paths = paths.filter(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    ordered = saved(paths, "paths").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    both = ordered.mapInArrow(both_present, "lang string, source string, item string, value bigint")
    pairs = none.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = F.col("q")
    typical = rated.filter("p > q").select("lang", "source", F.col("term").alias("item"), distance(p, q).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    parts = [df.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, df in (("pair", pairs), ("term", typical))]
    return parts[0].unionByName(parts[1].filter(F.col("rank") <= top))
