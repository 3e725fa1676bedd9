"""Byte-pair encoding and decoding with a byte-level ``tokenizers`` file.

A short word is held as a contiguous array of parts beside an array with the
merge rank of each adjacent pair. The encoder scans the ranks for the least,
deletes that boundary and refreshes the two neighbouring ranks. Words too long
for repeated scans keep their pairs in a heap. Distinct words are encoded once
and remembered.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.tokens import CACHED_LENGTH, CACHED_PIECES, in_slices, pieces, read_tokenizer

# The byte-level split of texts into words: contractions, letters, digits, other signs, white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = 1 << 60
SHORT_WORD = 128


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary: printable Latin-1 as it is, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, number in vocabulary.items():
            self.bytes_of[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) \
                else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.made.append(vocabulary[left + right])
        self.words = regex.compile(WORDS)
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def merge_short(self, parts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i] = self.made[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, from a heap of pairs and links to neighbours."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.made[rank], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (r := self.ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> bytes:
        ids = self.known_words.get(word)
        if ids is None:
            parts = [self.byte_ids[b] for b in word.encode()]
            ids = array("I", self.merge_short(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)).tobytes()
            if len(word) <= CACHED_LENGTH:
                self.known_words[word] = ids
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a text, or of a part of one that no word crosses the ends of."""
        if self.around is None or "<" not in piece and not self.around.search(piece):
            return b"".join(map(self.encode_word, self.words.findall(piece)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else
                        b"".join(map(self.encode_word, self.words.findall(part))) for part in self.around.split(piece))

    def encode(self, text: str) -> bytes:
        head, *rest = pieces(text)
        known, ids = self.known_pieces, [self.encode_piece(head)]
        for piece in rest:
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(" " + piece)
                if len(piece) <= CACHED_LENGTH:
                    known[piece] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")

    def trim(self) -> None:
        for known in (self.known_words, self.known_pieces):
            if len(known) > CACHED_PIECES // 2:
                known.clear()


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """One coder for each Python worker, kept with what it remembers from task to task."""
    return BytePairs(tokenizer_json)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ids, little-endian unsigned 32-bit integers.

    Null text counts as empty and has no ids. Repeated rows are encoded each
    for itself, an empty table gives no rows, further columns are not kept.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(spec)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, last in in_slices(texts):
                coder.trim()
                ids = [coder.encode(text) for text in texts[first:last]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds to ``encoded`` (doc_id, ids) the decoded text; bytes that are no UTF-8 become U+FFFD. Null ids: empty."""
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(spec)
        for batch in batches:
            texts = [coder.decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")
