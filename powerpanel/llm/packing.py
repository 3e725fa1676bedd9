"""Packing documents into training sequences with a controlled mixture of sources.

Each source is a queue of tokens. Deficit round-robin fills one window (one
sequence) after another: every window adds each source's share to what that
source is owed, whole tokens are taken from the queues, and the rest stays owed
to the next window.

The schedule depends only on the tokens in each queue, not on documents. So a
task works out the few blocks of windows that its own documents fall in, and
token ids never move between machines. What the blocks' borders owe each source
is dealt in turn in whole tokens, which carries deficits across blocks, and so
across tasks, without running through earlier windows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.llm.storage import saved
from powerpanel.llm.tokens import piece_encoder, read_tokenizer, small_batches

BLOCK_WINDOWS = 256


def dealt(total: int, hands: int, first: int) -> int:
    """How many of ``total`` tokens, dealt in turn to ``hands`` hands, the ``first`` hands get."""
    return total // hands * first + min(total % hands, first)


class Schedule:
    """Maps positions in the source queues to positions in the packed stream of tokens.

    ``totals`` are the tokens of each queue and ``shares`` their target
    proportions. While all queues last, windows hold exactly these. When one is
    empty, the next stretch of the stream shares among the others. Queues
    without a share come last.
    """

    def __init__(self, totals: list[int], shares: list[float], window: int):
        self.window = window
        self.stretches: list[tuple[int, np.ndarray, np.ndarray]] = []  # first rank, first positions, tokens
        left, at, rank = np.array(totals, dtype=np.int64), np.zeros(len(totals), dtype=np.int64), 0
        while left.any():
            active = [s for s in range(len(left)) if left[s] and shares[s] > 0]
            weights = {s: shares[s] for s in active} or {s: int(left[s]) for s in np.flatnonzero(left)}
            shortest = min(weights, key=lambda s: left[s] / weights[s])
            tokens = np.zeros_like(left)
            for s, weight in weights.items():
                same = weight * int(left[shortest]) == int(left[s]) * weights[shortest]
                tokens[s] = left[s] if same else min(left[s], int(left[shortest] / weights[shortest] * weight))
            self.stretches.append((rank, at.copy(), tokens))
            left, at, rank = left - tokens, at + tokens, rank + int(tokens.sum())
        self.block = lru_cache(maxsize=256)(self._block)

    def _blocks(self, stretch: int) -> int:
        return -(-int(self.stretches[stretch][2].sum()) // (self.window * BLOCK_WINDOWS))

    def _served(self, stretch: int, source: int, block: int) -> int:
        """Tokens that the stretch takes from a queue before ``block``."""
        before = int(self.stretches[stretch][2][:source].sum())
        blocks = self._blocks(stretch)
        return (dealt(before + int(self.stretches[stretch][2][source]), blocks, block)
                - dealt(before, blocks, block))

    def _block(self, stretch: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window of a block and source: tokens taken before it, and the rank of its first one.

        The windows end where sequences do, at multiples of the window's length.
        """
        first, _, tokens = self.stretches[stretch]
        total, blocks = int(tokens.sum()), self._blocks(stretch)
        start, end = first + dealt(total, blocks, block), first + dealt(total, blocks, block + 1)
        edges = np.unique([start, *range(-(-start // self.window) * self.window, end, self.window), end])
        quota = np.array([self._served(stretch, s, block + 1) - self._served(stretch, s, block)
                          for s in range(len(tokens))], dtype=np.int64)
        size, owed = int(end - start), np.zeros(len(tokens), dtype=np.int64)  # owed: in parts of 1 / size token
        taken = np.zeros((len(edges), len(tokens)), dtype=np.int64)
        ranks = np.zeros_like(taken)
        for w, room in enumerate(np.diff(edges)):
            owed += quota * room
            take = np.maximum(owed // size, 0)
            spare = int(room - take.sum())
            rest = owed - take * size
            if spare > 0:  # a token more for those who are owed most
                take[np.argsort(-rest, kind="stable")[:spare]] += 1
            elif spare < 0:  # earlier windows have lent these tokens
                take[np.argsort(np.where(take > 0, rest, size), kind="stable")[:-spare]] -= 1
            owed -= take * size
            taken[w + 1] = taken[w] + take
            ranks[w] = edges[w] + np.cumsum(take) - take
        return taken, ranks

    def places(self, source: int, start: int, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces of ``length`` tokens from ``start`` on in a queue: offsets from ``start``, lengths, ranks."""
        end = start + length
        for stretch, (_, firsts, tokens) in enumerate(self.stretches):
            low, high = max(start, int(firsts[source])), min(end, int(firsts[source] + tokens[source]))
            if low >= high:
                continue
            base = int(firsts[source])
            block = bisect_right(range(self._blocks(stretch) + 1), low - base,
                                 key=lambda b: self._served(stretch, source, b)) - 1
            while low < high:
                taken, ranks = self.block(stretch, block)
                zero = base + self._served(stretch, source, block)
                borders = zero + taken[:, source]
                stop = min(high, int(borders[-1]))
                if stop > low:
                    w = np.arange(np.searchsorted(borders, low, "right") - 1, np.searchsorted(borders, stop, "left"))
                    w = w[borders[w + 1] > borders[w]]
                    begin, finish = np.maximum(borders[w], low), np.minimum(borders[w + 1], stop)
                    yield begin - start, finish - begin, ranks[w, source] + begin - borders[w]
                low, block = stop, block + 1


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, and its place among those of its source in its partition."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, ahead = piece_encoder(tokenizer_json), TaskContext.get().partitionId(), defaultdict(int)
        end = end_id.to_bytes(4, "little")
        for whole in batches:
            for batch in small_batches(whole):
                ids = [x + end for x in encoder.encode(batch["text"])]
                at = []
                for source, x in zip(batch["source"].to_pylist(), ids):
                    at.append(ahead[source])
                    ahead[source] += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()), pa.array(at, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "source", "part", "at", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, source string, part int, at long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into sequences of ``length`` tokens.

    ``mixture`` gives sources their target proportions; by default each has its
    share of all tokens, so that all queues end together. Returns one row for
    each piece: doc_id, source, start (tokens of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset. Only the last sequence may be short; a loader pads it.

    Null text counts as empty and gives the end id alone; a null source is the
    source ''. Repeated rows are packed each for itself, an empty table gives
    no rows, and further columns are not kept. The list of sources must fit in
    the driver's memory, as a mixture does.
    """
    tokens = saved(tokenized(docs, read_tokenizer(tokenizer), end_id), "tokens")
    sizes = saved(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "queue-sizes")
    totals = {r["source"]: r["tokens"] for r in
              sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()}
    shares = [float(mixture.get(s, 0)) for s in totals] if mixture else list(totals.values())
    counts, numbers = list(totals.values()), {s: i for i, s in enumerate(totals)}
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(sizes.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first")),
                   "queue-starts")
    placed = tokens.join(starts, ["source", "part"])
    placed = placed.select("doc_id", "source", (F.col("first") + F.col("at")).alias("at"), "doc_tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(counts, shares, length)
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                rows, begins, sizes_, ranks, parts = [], [], [], [], []
                for row, (source, at, n, ids) in enumerate(zip(*(batch[c].to_pylist() for c in
                                                                 ("source", "at", "doc_tokens", "ids")))):
                    for begin, size, rank in schedule.places(numbers[source], at, n):
                        rows.append(np.full(len(begin), row))
                        begins.append(begin)
                        sizes_.append(size)
                        ranks.append(rank)
                        parts += [ids[4 * b:4 * (b + m)] for b, m in zip(begin.tolist(), size.tolist())]
                if not rows:
                    continue
                row, rank = pa.array(np.concatenate(rows)), np.concatenate(ranks)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["source"].take(row), pa.array(np.concatenate(begins)),
                     pa.array(np.concatenate(sizes_)), pa.array(parts, pa.binary()), batch["doc_tokens"].take(row),
                     pa.array(rank // length), pa.array(rank % length)],
                    names=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, source string, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")
