"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 150_000  # about 25 MB in each Python worker
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
                       dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that their order is a random one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """``shingles(text)`` hashes the runs of ``words`` words, in lower case for A-Z and split at ASCII white space.

    A shorter text is one shingle, and one without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in {word for word in words if word not in known}:
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        length = min(self.words, len(words))
        mixed = np.full(len(words) - length + 1, length, dtype=np.uint64)
        for k in range(length):
            mixed = scrambled(mixed + hashes[k:len(words) - length + 1 + k] * MULTIPLIERS[k % 5])
        return np.unique(mixed)
