"""Exact join of documents whose sets of word shingles have a high Jaccard similarity.

Documents of about the same size with the same least shingle form a group;
similar documents mostly do. A token-group matrix says which groups' unions hold
which shingles, and a document looks at a group only if both hold one of their
rarest shingles. A bitmap of the group's union, as wide as its sets are large,
then bounds the document's overlap with any member. Only groups that can qualify
are opened, that is, compared member by member.

Two sets of similarity t must share one of their (1 - t) n + 1 first shingles in
any order that all sets keep to. Ordering by frequency makes these rare. The
frequencies are counted over all documents in a fixed number of slots, which
is enough, as any common order gives the same links. The first shingle that two
sets share also says how much they can have in common: no more than what comes
from it on in either set. So most chance meetings end where the shingles are
joined, and the tables after that stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.groups import components, in_blocks, local_roots
from powerpanel.llm.shingles import Shingler
from powerpanel.llm.storage import saved
from powerpanel.llm.wide_rows import having

SLOTS, CHUNK = 1 << 18, 1 << 12
BLOCK_ROWS = 2000
MATRIX_CELLS = 30_000_000
BITS_PER_SHINGLE = 4  # at least, in a set's bitmap


def slot_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle in each of ``SLOTS`` slots, capped at 2**31 - 1."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, total = Shingler(words), np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, shingler.shingles(text) % np.uint64(SLOTS), 1)
        yield pd.DataFrame({"chunk": range(SLOTS // CHUNK), "counts": list(total.reshape(-1, CHUNK))})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"chunk": parts["chunk"][:1], "counts": [np.sum(np.stack(parts["counts"]), axis=0)]})

    schema = "chunk int, counts array<long>"
    rows = docs.select("text").mapInPandas(count, schema).groupBy("chunk").applyInPandas(add, schema).toPandas()
    counts = np.zeros((SLOTS // CHUNK, CHUNK), dtype=np.int64)
    for chunk, part in zip(rows["chunk"], rows["counts"]):
        counts[chunk] = part
    return np.minimum(counts.ravel(), 2**31 - 1).astype(np.int32)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, a digest of its set, its group and its rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, words))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, counts = Shingler(words), shared.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                own = shingler.shingles(text)
                first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                rare = own[np.lexsort((own, counts[own % np.uint64(SLOTS)]))[:first]].view(np.int64)
                bitmap = np.zeros(max(64, 1 << (BITS_PER_SHINGLE * len(own) - 1).bit_length()), dtype=bool)
                bitmap[own % np.uint64(len(bitmap))] = True
                group = (own[:1] + np.uint64(len(bitmap))).view(np.int64)  # so all bitmaps of a group are equally wide
                out.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), int(group.sum()), rare,
                            np.packbits(bitmap).view(np.int64)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(
                out, columns=["n_shingles", "set_id", "group", "rare", "bitmap"], index=batch.index)], axis=1)

    return docs.mapInPandas(sign, "doc_id long, n_shingles long, set_id binary, group long, rare array<long>, "
                                  "bitmap array<long>")


def folded(bitmap: Column, words: Column) -> Column:
    """``bitmap`` made as narrow as ``words`` of 64 bits, by laying its parts over each other."""
    return F.aggregate(F.sequence(F.lit(0), (F.size(bitmap) / words).cast("int") - 1), F.slice(bitmap, 1, words),
                       lambda total, k: F.zip_with(total, F.slice(bitmap, k * words + 1, words), lambda a, b: a.bitwiseOR(b)))


def group_visits(sets: DataFrame, percent: int) -> DataFrame:
    """The (rep, group) where a member of the group can be similar enough, by sizes and places of a shingle that both hold.

    For two similar sets this is true of the first shingle that they share, and one such shingle is enough.
    """
    own = F.col("n_shingles")
    # Dealt out once: both sides of the join below read this one shuffle, as they need the same columns and rows of it.
    tokens = sets.filter("n_shingles > 0").select("rep", "group", "n_shingles", F.posexplode("rare").alias("place", "token"))
    tokens = tokens.select("token", "rep", "group", "n_shingles", (own - F.col("place")).alias("rest")).repartition("token")
    matrix = tokens.groupBy("token", F.col("group").alias("other")).agg(
        F.count("rep").alias("holders"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"), F.max("rest").alias("most"))
    # A set looks at its own group only if another member holds one of its rarest shingles.
    return tokens.join(matrix, "token").filter("other != group or holders > 1").filter(
        (100 * own >= percent * F.col("low")) & (100 * F.col("high") >= percent * own)
        & ((100 + percent) * F.least("rest", "most") >= percent * (own + F.col("low")))).select(
        "rep", F.col("other").alias("group")).distinct()


def can_qualify(visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``visits`` (rep, group) whose group may have a member similar enough, by its union's bitmap.

    Each bit that only the visitor has stands for at least one shingle that no member has.
    """
    own = F.col("n_shingles")
    words = sets.join(visits.select("group").distinct(), "group", "left_semi").select(
        "group", F.posexplode("bitmap").alias("place", "word")).groupBy("group", "place").agg(F.bit_or("word").alias("word"))
    unions = words.groupBy("group").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("union"))
    narrow = F.least(F.size("bitmap"), F.size("union"))
    missing = F.aggregate(F.zip_with(folded(F.col("bitmap"), narrow), folded(F.col("union"), narrow),
                                     lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b)))),
                          F.lit(0), lambda total, n: total + n)
    return visits.join(sets.select("rep", "n_shingles", "bitmap"), "rep").join(unions, "group").filter(
        100 * (own - missing) >= percent * own).select("rep", "group")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingler.shingles(t).tobytes() for t in batch["text"]]})

    return docs.mapInPandas(run, "doc_id long, shingles binary")


def linked(members: list[np.ndarray], visitors: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of members and visitors whose sets reach the similarity."""
    left, right, first = [], [], 0
    sizes = np.array([len(m) for m in members])
    while first < len(members):
        fitting = np.cumsum(sizes[first:]) * np.arange(1, len(members) - first + 1) <= MATRIX_CELLS
        part = members[first:first + max(1, int(fitting.sum()))]
        union, at = np.unique(np.concatenate(part), return_inverse=True)
        matrix = np.zeros((len(union), len(part)), dtype=bool)
        matrix[at, np.repeat(np.arange(len(part)), sizes[first:first + len(part)])] = True
        for v, own in enumerate(visitors):
            at = np.searchsorted(union, own)
            at = at[union[np.minimum(at, len(union) - 1)] == own]
            if 100 * len(at) < percent * len(own):  # no member can share more with it than the union does
                continue
            shared = np.count_nonzero(matrix[at], axis=0)
            found = np.flatnonzero(100 * shared >= percent * (sizes[first:first + len(part)] + len(own) - shared))
            left.append(found + first)
            right.append(np.full(len(found), v))
        first += len(part)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link ``docs`` (doc_id long, text) whose shingle sets share ``percent`` in 100 or more of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, itself included. Documents without words, null texts among them,
    have no shingles and no links. Rows with the same doc_id count as one
    document that has all their links; rows with a null doc_id stay unlinked,
    with a null component. Further columns are not kept.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = saved(signatures(docs, words, percent), "shingle-signatures")
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets need no comparison: all hang below their smallest document.
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.any_value("group").alias("group"),
                                      F.any_value("rare").alias("rare"), F.any_value("bitmap").alias("bitmap"),
                                      F.any_value("n_shingles").alias("n_shingles"))
    sets = saved(sets.drop("set_id"), "distinct-sets")
    copies = full.join(full.groupBy("set_id").agg(F.min("doc_id").alias("b")), "set_id").select(F.col("doc_id").alias("a"), "b")

    visits = saved(group_visits(sets, percent), "fitting-visits")
    visits = saved(can_qualify(visits, sets, percent), "group-visits")
    members = sets.select("rep", "group").join(visits.select("group").distinct(), "group", "left_semi")

    needed = members.select("rep").union(visits.select("rep")).distinct().withColumnRenamed("rep", "doc_id")
    contents = saved(shingle_sets(having(docs, needed, "doc_id"), words), "shingle-sets")
    contents = contents.withColumnRenamed("doc_id", "rep")

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        own, others = both[~both["visits"]], both[both["visits"]]
        sets_of = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (own, others)]
        left, right = linked(*sets_of, percent)
        ids = np.concatenate([own["rep"], others["rep"]])
        return pd.DataFrame({"a": ids, "b": local_roots(ids, left, right + len(own))}).query("a != b").drop_duplicates()

    found = in_blocks(members.join(contents, "rep"), visits.join(contents, "rep"), "group", "rep", BLOCK_ROWS
                      ).applyInPandas(compare, "a long, b long")
    roots = components(copies.union(found))
    return signed.join(roots, signed["doc_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
