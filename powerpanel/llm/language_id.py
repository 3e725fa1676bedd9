"""Language identification by prediction by partial matching over bytes.

Each language has a tree of contexts of up to two bytes. A context predicts the
bytes it was seen with; others cost an escape to the next shorter context,
which predicts among the remaining bytes. Once training ends the statistics are
frozen, so the code length of each byte after each context is a fixed number,
and a text's code length is a sum of table entries. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.tokens import in_slices

UNDETERMINED = "und"
BEFORE = b"\n\n"  # the context that every text starts in


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes with the first context before each, and (start, end) of each text."""
    lengths = np.array([len(t) for t in texts]) + len(BEFORE)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(BEFORE + t for t in texts) + BEFORE, np.uint8)
    return data, np.stack([ends - lengths + len(BEFORE), ends], axis=1)


def triples(data: np.ndarray, size: int) -> np.ndarray:
    """For each position the two symbols before it and its own, as one number; the first two count as 0."""
    data = data.astype(np.int32)
    return np.concatenate([np.zeros(2, np.int32), (data[:-2] * size + data[1:-1]) * size + data[2:]])


def triple_counts(docs: DataFrame) -> DataFrame:
    """How often each language of ``docs`` (text, lang) has each byte after each two: lang, triple, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for first, last in in_slices(texts):
                    data, spans = joined([t.encode() for t in texts[first:last]])
                    own = np.ones(len(data), dtype=bool)
                    for k in range(1, len(BEFORE) + 1):
                        own[spans[:, 0] - k] = False
                    own[-len(BEFORE):] = False
                    found, n = np.unique(triples(data, 256)[own], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "triple": found, "n": n})

    known = docs.filter("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    return known.mapInPandas(count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each context's next symbol, given those of the contexts that are one byte shorter.

    The escape is as likely as if it had been seen once for each distinct
    symbol, and what it leads to is shared out among symbols not seen here.
    """
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    rest = np.where(seen, 0, shorter).sum(-1, keepdims=True)
    kinds = np.where(rest > 0, kinds, 0)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
    return np.where(seen, counts / np.maximum(total + kinds, 1), escape * shorter / np.where(rest > 0, rest, 1))


class Model:
    """``bits[context, symbol, language]`` is a byte's exact code length after two others; ``symbol`` numbers the bytes seen.

    ``context`` numbers the pairs of bytes. Pairs never seen share the context of their last byte, as they tell no more.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        triple = counts["triple"].to_numpy()
        bytes_of = np.stack([triple >> 16, triple >> 8 & 255, triple & 255])
        seen = np.unique(np.append(bytes_of, list(BEFORE)))
        self.size = len(seen) + 1  # the last symbol stands for all bytes never seen
        self.symbol = np.full(256, len(seen), dtype=np.uint8)
        self.symbol[seen.astype(int)] = np.arange(len(seen))
        self.seen = bytes(seen.astype(np.uint8))
        self.unseen_bits = np.log2(max(256 - len(seen), 1))  # tell which of the bytes never seen one is
        a, b, c = self.symbol[bytes_of].astype(np.int64)
        pairs = np.arange(self.size ** 2)
        contexts = np.where(np.isin(pairs, a * self.size + b), pairs, self.size ** 2 + pairs % self.size)
        _, first, self.context = np.unique(contexts, return_index=True, return_inverse=True)
        self.bits = np.zeros((len(first), self.size, len(self.languages)), dtype=np.float32)
        for i, lang in enumerate(self.languages):
            own = (counts["lang"] == lang).to_numpy()
            table = np.zeros((self.size,) * 3)
            table[a[own], b[own], c[own]] = counts["n"].to_numpy()[own]
            chances = np.full(self.size, 1 / self.size)
            for part in (table.sum((0, 1)), table.sum(0), table):
                chances = with_escapes(part, chances)
            self.bits[:, :, i] = -np.log2(chances.reshape(-1, self.size)[first])

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text in each language, all bytes never seen being one symbol."""
        data, spans = joined(texts)
        pair, symbol = np.divmod(triples(self.symbol[data], self.size), self.size)
        bits = self.bits[self.context[pair], symbol]
        return np.add.reduceat(bits, spans.ravel(), axis=0, dtype=np.float64)[::2]


def train(docs: DataFrame) -> Model | None:
    """A model of every language in ``docs`` (text, lang), from whole texts; None if no row has both.

    What reaches the driver is bounded by the languages and the possible
    triples of bytes, not by the documents.
    """
    counts = triple_counts(docs).toPandas()
    return Model(counts) if len(counts) else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits``.

    ``score`` is the language's probability by the code lengths of the whole
    text, ``bits`` the shortest code's bits for each byte, which are few for
    text like the learned one and up to 8 for random bytes. Null texts, texts
    without a letter, and all texts if there is no model, are "und" with score 0
    and null bits. Equal code lengths go to the first language by name. Rows
    keep their columns, but for own columns of these names.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "bits")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits double")
    def best(texts: pd.Series) -> pd.DataFrame:
        own, found = shared.value, []
        texts = texts.tolist()
        for first, last in in_slices(texts, 1_000_000):
            data = [t.encode() for t in texts[first:last]]
            bits = own.code_lengths(data)
            odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
            unseen = np.array([len(t.translate(None, own.seen)) for t in data])
            found.append(pd.DataFrame({"lang_pred": np.array(own.languages, dtype=object)[bits.argmin(axis=1)],
                                       "score": odds.max(axis=1) / odds.sum(axis=1),
                                       "bits": (bits.min(axis=1) + unseen * own.unseen_bits) / np.maximum(list(map(len, data)), 1)}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": [], "bits": []})

    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rated = docs.select(*kept, spoken.alias("_spoken"), best(F.coalesce("text", F.lit(""))).alias("_best"))
    return rated.select(*kept, F.when(F.col("_spoken"), F.col("_best.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("_spoken"), F.col("_best.score")).otherwise(0.0).alias("score"),
                        F.when(F.col("_spoken"), F.col("_best.bits")).alias("bits"))
