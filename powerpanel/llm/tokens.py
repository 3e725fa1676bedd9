"""Fast token ids of whole texts with a ``tokenizers`` file.

Both kinds of file used here never build a token across the border between a
visible character and following white space. Texts are therefore cut there,
and each distinct piece is encoded once and remembered. Runs of white space
stay whole, as a token can span spaces, no-break spaces and line ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PIECES = 100_000  # about 25 MB; a Python worker keeps at most twice as many
CACHED_LENGTH = 48
SPACE_IN_RUN = re.compile(r"\s ")
SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
OTHER_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
KNOWN_BYTES = 16_000_000  # of pieces and their ids that a Python worker remembers, beside those of the texts at hand


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pieces(text: str) -> list[str]:
    """``text`` cut before each space after a visible character; every piece but the first has lost that space."""
    return SPACE_AFTER_WORD.split(text) if SPACE_IN_RUN.search(text) else text.split(" ")


def marked(texts: pa.StringArray, mark: str) -> pa.StringArray:
    """``texts`` with ``mark`` before each run of white space that follows a visible character and begins with a space or line end."""
    if pc.any(pc.match_substring_regex(texts, f"[{OTHER_SPACE}][ \n]")).as_py():
        return pc.replace_substring_regex(texts, f"([^ \n{OTHER_SPACE}])([ \n])", f"\\1{mark}\\2")
    for old, new in (("\n", mark + "\n"), (" ", mark + " "), ("\n" + mark, "\n"), (" " + mark, " ")):
        texts = pc.replace_substring(texts, old, new)
    return texts


def gathered(ids: np.ndarray, borders: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at ``places``, one after another, and their borders. Run i lies from borders[i] to borders[i + 1]."""
    sizes = np.diff(borders)[places]
    found = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.arange(found[-1]) + np.repeat(borders[places] - found[:-1], sizes)], found


class PieceEncoder:
    """``encode(texts)`` gives each text's ids as little-endian unsigned 32-bit integers.

    The pieces known so far are one Arrow array, and their ids one array of numbers, so pieces are looked up and their
    ids put together for many texts at once.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Each letter of a token stands for one byte; "</w>" only marks the end of a word.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token.removesuffix("</w>")) for token in vocabulary]
        # Whether the tokens hold white space.
        self.space = self.token_bytes[self.tokenizer.encode(" a", add_special_tokens=False).ids].sum() == 2
        self.known = pa.array([], pa.string())
        self.ids, self.borders = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _bytes(self, piece: str) -> int:
        """How many bytes the tokens of ``piece`` stand for."""
        if self.tokenizer.normalizer and not piece.isascii():
            piece = self.tokenizer.normalizer.normalize_str(piece)
        return len((piece if self.space else "".join(piece.split())).encode())

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` and how many each has.

        Pieces from white space to a visible character are encoded many at a time as one text, and the ids dealt out by
        their bytes. Where borders of pieces and ids differ, and for other pieces, each is encoded for itself.
        """
        joint = [i for i, piece in enumerate(pieces) if piece[:1] in (" ", "\n") and not piece[-1].isspace()]
        alone = sorted(set(range(len(pieces))).difference(joint))
        order, ids, sizes = [], [], []
        lines = [joint[i:i + 500] for i in range(0, len(joint), 500)]
        for line, encoding in zip(lines, self.tokenizer.encode_batch_fast(["".join([pieces[i] for i in line]) for line in lines],
                                                                          add_special_tokens=False)):
            own = np.array(encoding.ids, dtype="<u4")
            edges = np.concatenate([[0], np.cumsum(self.token_bytes[own])])
            ends = np.cumsum([self._bytes(pieces[i]) for i in line])
            behind = np.searchsorted(edges, ends, side="right") - 1
            if behind[-1] != len(own) or (edges[behind] != ends).any():
                alone += line
                continue
            order += line
            ids.append(own)
            sizes.append(np.diff(behind, prepend=0))
        for encoding in self.tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False):
            ids.append(np.array(encoding.ids, dtype="<u4"))
            sizes.append([len(ids[-1])])
        borders = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        ids, borders = gathered(np.concatenate(ids), borders, np.argsort(order + alone))
        return ids, np.diff(borders)

    def _places(self, pieces: pa.StringArray) -> np.ndarray:
        """Where each of the distinct ``pieces`` is among the known ones, which take in new ones."""
        if self.known.nbytes + self.ids.nbytes > KNOWN_BYTES:  # forget what these texts don't use
            used = pc.index_in(self.known, value_set=pieces).is_valid()
            self.known = self.known.filter(used)
            self.ids, self.borders = gathered(self.ids, self.borders, np.flatnonzero(used))
        places = pc.index_in(pieces, value_set=self.known)
        fresh = places.is_null()
        places = places.fill_null(0).to_numpy().astype(np.int64)
        new = pieces.filter(fresh)
        if len(new):
            ids, sizes = self._encoded(new.to_pylist())
            places[np.flatnonzero(fresh)] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.borders = np.concatenate([self.borders, self.borders[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        return places

    def encode(self, texts: pa.StringArray | list[str]) -> list[bytes]:
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        if not len(texts):
            return []
        # A character that no text holds marks where to cut.
        unused = (c for c in map(chr, chain(range(14, 32), range(0xE000, 0x110000))) if not pc.any(pc.match_substring(texts, c)).as_py())
        mark = next(unused)
        cut = pc.split_pattern(marked(texts, mark), mark)
        words = cut.flatten().dictionary_encode()
        places = self._places(words.dictionary)[words.indices.to_numpy()]
        ids, borders = gathered(self.ids, self.borders, places)
        ends = borders[np.cumsum(pc.list_value_length(cut).to_numpy())].tolist()
        return [ids[first:end].tobytes() for first, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each Python worker, kept with its cache from task to task."""
    return PieceEncoder(tokenizer_json)


def in_slices(texts: list[str], characters: int = 1_000_000):
    """(first, last) positions of slices of ``texts`` that hold about so many characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def small_batches(batch: pa.RecordBatch, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``text`` holds about ``size`` bytes."""
    behind = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // size
    borders = np.unique([0, *(np.flatnonzero(np.diff(behind, prepend=0)) + 1), batch.num_rows]).tolist()
    for first, last in zip(borders, borders[1:]):
        yield batch.slice(first, last - first)
