"""Token-id files in Simple-8b: ids packed into 64-bit words.

The upper 4 bits of a word select how many values it holds and of how many
bits each. A value of over 60 bits is kept in a list of escapes, and its word
holds the place in that list. Values are coded in blocks of fixed size, and the
file keeps the first word of each block, so that all blocks are decoded at once
with array operations.

A file is a Parquet table; each row holds the ids of some consecutive documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerpanel.llm.storage import saved
from powerpanel.llm.tokens import piece_encoder, read_tokenizer, small_batches

# Selector s + 1: how many values a word holds, and their bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 1024


def pack_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unsigned 64-bit ``values`` as words, the first word of each block, and escapes."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    position = np.arange(n)
    block_end = np.minimum((position // BLOCK + 1) * BLOCK, n)
    step, selector = np.ones(n, dtype=np.int64), np.full(n, ESCAPE)
    for s in range(len(COUNTS) - 1, -1, -1):
        wide = np.append(np.where(values >> np.uint64(BITS[s]), position, n), n)
        fits = np.minimum.accumulate(wide[::-1])[::-1][:n] >= np.minimum(position + COUNTS[s], block_end)
        if not fits.any():
            break
        step[fits], selector[fits] = COUNTS[s], s + 1
    at, starts = np.arange(0, n, BLOCK), []
    while len(at):  # one word of every block that has values left
        starts.append(at)
        following = at + step[at]
        at = following[following < block_end[at]]
    starts = np.sort(np.concatenate(starts)) if starts else position
    kind = selector[starts]
    words = kind.astype(np.uint64) << np.uint64(60)
    padded, ends = np.append(values, np.zeros(60, dtype=np.uint64)), block_end[starts]
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        here = np.flatnonzero(kind == s + 1)
        for k in range(count if len(here) else 0):
            at = starts[here] + k
            words[here] |= np.where(at < ends[here], padded[at], 0).astype(np.uint64) << np.uint64(k * bits)
    escaped = np.flatnonzero(kind == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)), values[starts[escaped]]


def unpack_values(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_values`` packed."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    kind = (words >> np.uint64(60)).astype(np.int64)
    count = np.append(COUNTS, 1)[kind - 1]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    width = BLOCK + int(COUNTS[0])  # a block's last word may have unused places
    at = block * width + before - before[blocks][block]
    out = np.zeros(len(blocks) * width, dtype=np.uint64)
    for s, bits in enumerate(BITS):
        here = np.flatnonzero(kind == s + 1)
        for k in range(COUNTS[s] if len(here) else 0):
            out[at[here] + k] = words[here] >> np.uint64(k * bits) & np.uint64((1 << int(bits)) - 1)
    escaped = kind == ESCAPE
    out[at[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out.reshape(len(blocks), width)[:, :BLOCK].ravel()[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each with ``end_id`` after it, in ascending doc_id order.

    Null text counts as empty and gives the end id alone. Rows with the same
    doc_id stay side by side in any order; null ids come first. Further columns
    are not written, and an empty table gives files without rows.
    """
    spec = read_tokenizer(tokenizer)
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = piece_encoder(spec), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for whole in batches:
            for batch in small_batches(whole):
                ids = [x + end for x in encoder.encode(batch["text"])]
                lengths = [len(x) // 4 for x in ids]
                coded = pack_values(np.frombuffer(b"".join(ids), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                     pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
                     pa.array([lengths], pa.list_(pa.int32())),
                     *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in zip(coded, ("<u8", "<u4", "<u8")))],
                    names=["part", "before", "doc_ids", "lengths", "words", "blocks", "escapes"])
                before += sum(lengths)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"part int, before long, doc_ids array<{kind}>, lengths array<int>, words binary, "
                            "blocks binary, escapes binary").write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row for each file written, so this single ordered window stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "file-starts")
    placed = files.join(starts, "part").withColumn("before", F.col("first") + F.col("before")).drop("first", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch["lengths"][i].values.to_numpy()
                words, blocks, escapes = (np.frombuffer(batch[c][i].as_py(), t)
                                          for c, t in (("words", "<u8"), ("blocks", "<u4"), ("escapes", "<u8")))
                ends = np.cumsum(lengths, dtype=np.int64)
                ids = unpack_values(words, blocks.astype(np.int64), escapes, int(ends[-1])).astype("<u4").tobytes()
                parts = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(batch["before"][i].as_py() + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
