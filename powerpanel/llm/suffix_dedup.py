"""Removing long byte strings that occur more than once in a corpus.

A string of the wanted length always contains the same smallest hash of its
short substrings, wherever it stands. Documents are cut into sections of
consecutive strings with the same smallest hash, so equal strings meet in the
same group of sections. Equal sections repeat as a whole. Where sections of a
group differ, their suffixes are sorted, and breadth-first backward extension
on the Burrows-Wheeler transform derives the common prefixes of neighbouring
suffixes in increasing length. It stops at the wanted length: suffixes still
undivided there begin with a repeated string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.shingles import scrambled
from powerpanel.llm.storage import saved
from powerpanel.llm.tokens import in_slices

GRAM = 32  # bytes of the substrings that are hashed; must not exceed the wanted length
SECTION_STARTS = 4096
SLICE_CHARACTERS = 300_000  # of the texts that are cut into sections at once; their arrays then fit the cache
TASK_BYTES = 50_000
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64))
CROWD = 1_000_000  # bytes of one group's differing sections, beyond which their strings are spread over the cluster


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of ``GRAM`` bytes."""
    h, factor, k = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while k < GRAM:
        h = h[:-k] * np.uint64(factor) + h[k:]
        factor, k = factor * factor % (1 << 64), 2 * k
    return scrambled(h)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    k = 1
    while 2 * k <= width:
        values, k = np.minimum(values[:-k], values[k:]), 2 * k
    return np.minimum(values[:len(values) - width + k], values[width - k:])


def powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor**2, ... as unsigned 64-bit numbers."""
    steps = np.full(count, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def sections(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The sections of some texts: text (its position), group, content (a digest), start, n and inner.

    ``inner`` tells whether a section may hold a string twice. Texts are
    treated as one array, as most of them are short.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    if ends[-1] < length:
        return {name: np.zeros(0, np.int64) for name in ("text", "group", "content", "start", "n")} | {
            "inner": np.zeros(0, bool)}
    values = np.frombuffer(b"".join(texts), np.uint8)
    hashes, width = gram_hashes(values), length - GRAM + 1
    least = sliding_min(hashes, width)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.union1d(change, np.concatenate(
        [np.arange(a, b - length + 1, SECTION_STARTS) for a, b in zip(begins.tolist(), ends.tolist())]))
    text = np.searchsorted(ends, start, side="right")
    whole = start <= ends[text] - length  # other strings would run into the next text
    start, text = start[whole], text[whole]
    after = ends[text] - length + 1
    n = np.minimum(np.append(start[1:], after[-1:]), after) - start
    # Only a section that holds its smallest hash twice can hold a string twice. Such hashes are the largest minimum around.
    edge = np.zeros(width - 1, np.uint64)
    around = ~sliding_min(~np.concatenate([edge, least, edge]), width)
    spots = np.flatnonzero(hashes == around)
    first, count = np.searchsorted(spots, start), np.searchsorted(spots, start + n + width - 1)
    count -= first
    section = np.repeat(np.arange(len(start)), count)
    spot = spots[np.arange(len(section)) + np.repeat(first - np.cumsum(count) + count, count)]
    times = np.bincount(section[hashes[spot] == least[start][section]], minlength=len(start))
    # Digests are differences of a running sum of bytes times powers, shifted back to the section's start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[values] * powers(BASE, len(values)), dtype=np.uint64)])
    content = (sums[start + n + length - 1] - sums[start]) * powers(pow(BASE, -1, 1 << 64), len(values))[start]
    return {"text": text, "group": least[start].view(np.int64),
            "content": scrambled(content + n.astype(np.uint64)).view(np.int64),
            "start": start - begins[text], "n": n, "inner": times > 1}


def sectioned(docs: DataFrame, length: int) -> DataFrame:
    """All sections of ``docs`` (doc_id, text): group, content (a digest), doc_id, start, n and inner."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for a, b in in_slices(texts, SLICE_CHARACTERS):
                found = pd.DataFrame(sections([t.encode() for t in texts[a:b]], length))
                yield found.assign(doc_id=ids[a:b][found.pop("text")])

    return docs.mapInPandas(run, "group long, content long, doc_id long, start long, n long, inner boolean")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` sorted by their first ``depth`` symbols or more, by doubling what is compared."""
    rank, k = text + 1, 1
    while True:
        key = rank * (int(rank.max()) + 1)
        key[:-k] += rank[k:]
        order = np.argsort(key)
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) > 0]))
        rank, k = new, 2 * k
        if k >= depth or rank[order[-1]] == len(text):
            return order


def long_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``length`` symbols with the one before it.

    An interval of suffixes that begin with some string w leads, for each
    symbol c in front of them, to the interval of cw. The suffix after it has
    a common prefix just as long as w with the one before, unless that is
    known to be shorter.
    """
    n = len(text)
    symbols, front = np.unique(text[order - 1], return_inverse=True)
    # How often each symbol stands in the transform before a place: the counts at each 256th place, and those since then.
    blocks, at = n // 256 + 1, np.arange(n)
    since = np.zeros((blocks * 256, len(symbols)), dtype=np.uint8)
    inside = at[(at + 1) % 256 > 0]
    since[inside + 1, front[inside]] = 1
    steps = since.reshape(blocks, 256, -1)
    np.cumsum(steps, axis=1, dtype=np.uint8, out=steps)
    counts = np.bincount(at // 256 * len(symbols) + front, minlength=blocks * len(symbols)).reshape(blocks, -1)
    until = np.cumsum(counts, axis=0) - counts
    until += np.cumsum(counts.sum(axis=0)) - counts.sum(axis=0)  # now places among the sorted suffixes
    into = until[at // 256, front] + since[at, front]  # where an interval of one suffix leads
    undivided = np.ones(n + 1, dtype=bool)
    undivided[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        wide = high - low > 1
        one = into[low[~wide]]
        a, b = (until[place // 256] + since[place] for place in (low[wide], high[wide]))
        low, high = np.concatenate([a[b > a], one]), np.concatenate([b[b > a], one + 1])
        new = undivided[high]
        # The last interval has nothing after it, but leads on to others.
        new |= high == n
        low, high = low[new], high[new]
        undivided[high] = False
        if not len(low):
            break
    return undivided[:n]


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, whether the string at each start occurs again in any of the parts."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes + 1)
    # A separator of its own after each part keeps common prefixes within parts.
    text = np.zeros(ends[-1], dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64) + len(parts)
    text[ends - 1] = np.arange(len(parts))
    order = suffix_array(text, length)
    # The transform needs no more than one separator, as no string of interest crosses it.
    shared = long_common_prefixes(np.maximum(text, len(parts) - 1), order, length)
    found = np.zeros(len(text), dtype=bool)
    found[order[shared]] = True
    found[order[:-1][shared[1:]]] = True
    return [found[e - s - 1:e - length] for e, s in zip(ends.tolist(), sizes.tolist())]


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeats(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and spans, an array of the (first, last) starts of its repeated strings, last exclusive."""
    whole = saved(sectioned(docs, length), "all-sections")
    place = F.struct("doc_id", "start", "n")
    contents = saved(whole.groupBy("group", "content").agg(F.min(place).alias("at"), F.max(place).alias("again"),
                                                             F.any_value("inner").alias("inner")), "sections")
    differing = contents.groupBy("group").agg(F.count("*").alias("sections"), F.max("inner").alias("within"),
                                              F.sum(F.col("at.n") + length - 1).alias("crowd"))
    differing = differing.filter("sections > 1 or within").select("group", "crowd")
    mixed = saved(contents.join(differing, "group").select("group", "content", "crowd", "at.*"), "mixed-sections")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = batch[["group", "content", "crowd"]].apply(np.concatenate)
            parts = []
            for text, starts, sizes in zip(batch["text"], batch["start"], batch["n"]):
                data = text.encode()
                parts += [data[s:s + n + length - 1] for s, n in zip(starts.tolist(), sizes.tolist())]
            yield pd.DataFrame({**wanted, "bytes": parts})

    columns = ["group", "content", "crowd", "start", "n"]
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    texts = saved(docs.join(wanted, "doc_id").select("text", *[f"wanted.{c}" for c in columns]).mapInPandas(
        cut, "group long, content long, crowd long, bytes binary"), "section-texts")
    size = texts.filter(f"crowd <= {CROWD}").agg(F.sum(F.octet_length("bytes"))).first()[0] or 0

    def expand(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, marks in zip(part[["group", "content"]].to_numpy(), repeated_starts(list(part["bytes"]), length)):
            out += [(*row, int(a), int(b)) for a, b in zip(*runs(marks))]
        return pd.DataFrame(out, columns=["group", "content", "first", "last"]).astype("int64")

    found = texts.filter(f"crowd <= {CROWD}").withColumn("task", F.pmod("group", F.lit(math.ceil(size / TASK_BYTES) + 1)))
    found = found.groupBy("task").applyInPandas(expand, "group long, content long, first long, last long")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, content, data in zip(batch["group"], batch["content"], batch["bytes"]):
                starts = range(len(data) - length + 1)
                yield pd.DataFrame({"group": group, "content": content, "first": starts,
                                    "string": [xxhash.xxh3_128_digest(data[s:s + length]) for s in starts]})

    # The sections of a crowded group are too many for one task, so their single strings are compared by digest.
    single = texts.filter(f"crowd > {CROWD}").mapInPandas(strings, "group long, content long, first long, string binary")
    spot = F.struct("content", "first")
    twice = single.groupBy("group", "string").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a != b")
    crowded = single.join(twice.select("group", "string"), ["group", "string"], "left_semi").select(
        "group", "content", "first", (F.col("first") + 1).alias("last"))

    again = contents.filter("at != again").select("group", "content", F.lit(0).cast("long").alias("first"),
                                                  F.col("at.n").alias("last"))
    # One row for each distinct section, so that its copies don't multiply its marks; a section has few enough.
    marked = saved(found.union(crowded).union(again).groupBy("group", "content").agg(
        F.collect_list(F.struct("first", "last")).alias("marks")), "repeated-strings")
    spans = F.transform("marks", lambda mark: F.struct((F.col("start") + mark["first"]).alias("first"),
                                                       (F.col("start") + mark["last"]).alias("last")))
    return whole.join(marked, ["group", "content"]).groupBy("doc_id").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove from ``docs`` (doc_id long, text) each byte of a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8, strings don't cross documents, and all occurrences go, the
    first one too. Adds kept (binary, the remaining bytes), n_bytes, n_removed
    and n_spans (removed runs) to the columns of ``docs``, replacing any of
    these names. Null texts count as empty. A doc_id stands for one document:
    rows that repeat it are no repetition of each other. Rows with a null
    doc_id lose nothing.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeats(texts.filter("doc_id is not null"), length)
    joined = docs.drop(*added, "spans").join(found, "doc_id", "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def strip(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            data = text.encode()
            if own is None or not len(own):
                out.append((data, len(data), 0, 0))
                continue
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(steps, [s["first"] for s in own], 1)
            np.add.at(steps, [s["last"] + length - 1 for s in own], -1)
            gone = np.cumsum(steps[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((kept, len(data), len(data) - len(kept), len(runs(gone)[0])))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    done = joined.withColumn("_done", strip(F.coalesce("text", F.lit("")), "spans"))
    return done.select(*[c for c in docs.columns if c not in added], "_done.*")
