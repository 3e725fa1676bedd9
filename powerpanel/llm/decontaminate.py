"""Benchmark items that stand in documents, found and cut out by a suffix automaton of words.

The items are put into a generalised suffix automaton, which recognises every
run of words of every item. Documents stream through it word by word; the
automaton knows at each word how long a run ending there also stands in an
item. Runs of ``least`` words or more, and whole items that are shorter, are
hits.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.functions.columns import computed
from powerpanel.llm.secret_scan import redact
from powerpanel.llm.storage import saved

# A word is a run of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# An automaton of so many words takes up to about 150 MB in each Python worker. More items are searched in several passes.
WORDS_IN_PASS = 1_000_000
# Longer items are cut into pieces that share ``least`` - 1 words, so that passes are of even size and no run is lost.
WORDS_IN_PIECE = 10_000

COLUMNS = ["n_words", "n_hit", "longest", "items", "spans"]
FOUND = ("n_words bigint, n_hit bigint, longest bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>, "
         "runs array<bigint>")


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All runs of words of the items added, each a state with the length of its longest run.

    Most states are left by one word only, so that word and the next state are
    kept in arrays; ``branches`` has the others. State 0 is the empty run.
    """

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.word, self.target, self.link, self.length = (array("i", [-1]) for _ in range(4))
        self.length[0] = 0
        self.branches: dict[int, dict[int, int]] = {}

    def next(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        return self.target[state] if self.word[state] == word else self.branches.get(state, {}).get(word, -1)

    def _set(self, state: int, word: int, target: int) -> None:
        if state in self.branches:
            self.branches[state][word] = target
        elif self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.branches[state] = {self.word[state]: self.target[state], word: target}
            self.word[state] = -1

    def _new(self, length: int, link: int) -> int:
        for column, value in ((self.word, -1), (self.target, -1), (self.link, link), (self.length, length)):
            column.append(value)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the run of ``state`` and ``word`` a state of its own, apart from the longer runs of ``target``."""
        own = self._new(self.length[state] + 1, self.link[target])
        self.word[own], self.target[own] = self.word[target], self.target[target]
        if target in self.branches:
            self.branches[own] = dict(self.branches[target])
        self.link[target] = own
        while state >= 0 and self.next(state, word) == target:
            self._set(state, word, own)
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        known = self.next(last, word)
        if known >= 0:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._new(self.length[last] + 1, 0), last
        while state >= 0 and self.next(state, word) < 0:
            self._set(state, word, new)
            state = self.link[state]
        if state >= 0:
            known = self.next(state, word)
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, word, known)
        return new

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))

    def walk(self, words: list[bytes]) -> Iterator[int]:
        """The states of an added item's runs from its first word on."""
        state = 0
        for word in words:
            state = self.next(state, self.numbers[word])
            yield state


class ItemFinder:
    """Finds runs of ``least`` words of the items, and whole shorter items, in documents."""

    def __init__(self, pieces: list[tuple[str | None, list[bytes], bool]], least: int):
        """``pieces`` are (item id, words, whether the item is shorter than ``least``)."""
        self.least = least
        self.automaton = automaton = SuffixAutomaton()
        for _, words, _ in pieces:
            automaton.add(words)
        self.ids = sorted({item for item, _, _ in pieces if item is not None})
        number = {item: i for i, item in enumerate(self.ids)}
        length, link = automaton.length, automaton.link
        by_length = np.argsort(np.frombuffer(length, dtype=np.int32), kind="stable")[1:].tolist()

        # ``whole``: the short items that are exactly a state's longest run. ``shorter``: the next such state up the links.
        self.whole: dict[int, list[int]] = {}
        ends, owners = array("i"), array("i")
        for item, words, short in pieces:
            states = list(automaton.walk(words))
            if short:
                self.whole.setdefault(states[-1], []).extend([number[item]] if item is not None else [])
            elif item is not None:
                ends.extend(states[least - 1:])
                owners.extend([number[item]] * (len(states) - least + 1))
        states = len(link)
        self.shorter = array("i", [0]) * states
        # ``window``: the state of the last ``least`` words of a state's runs. A run's items are those of all states
        # linked to it, directly or not, which an order of the states from links to linked ones puts side by side.
        self.window = array("i", [0]) * states
        self.watched = bytearray(states)
        size = array("i", [1]) * states
        for state in by_length:
            up = link[state]
            self.shorter[state] = up if up in self.whole else self.shorter[up]
            self.window[state] = self.window[up] or (state if length[state] >= least else 0)
            self.watched[state] = bool(self.window[state] or self.shorter[state] or state in self.whole)
        for state in reversed(by_length):
            size[link[state]] += size[state]
        place, free = array("i", [0]) * states, array("i", [1]) * states
        for state in by_length:
            up = link[state]
            place[state] = free[up]
            free[up] += size[state]
            free[state] = place[state] + 1
        at = np.frombuffer(place, dtype=np.int32)[np.frombuffer(ends, dtype=np.int32)]
        order = np.argsort(at, kind="stable")
        self.at, self.owners = at[order], np.frombuffer(owners, dtype=np.int32)[order]
        self.place, self.size = place, size

    def items_with(self, window: int) -> np.ndarray:
        """Numbers of the items that hold the run of a ``window`` state."""
        first, last = np.searchsorted(self.at, [self.place[window], self.place[window] + self.size[window]])
        return self.owners[first:last]

    def search(self, words: list[bytes]) -> tuple[list[list[int]], int, set[str]]:
        """The hit runs as [first, behind last] word, the longest matching length among them, and the items' ids."""
        known, link, length = self.automaton.numbers.get, self.automaton.link, self.automaton.length
        only, target, branches = self.automaton.word, self.automaton.target, self.automaton.branches
        watched, least = self.watched, self.least
        runs: list[list[int]] = []
        windows, wholes, longest = set(), set(), 0
        state = matched = 0
        for i, word in enumerate(map(known, words)):
            if word is None:
                state = matched = 0
                continue
            while True:
                if only[state] == word:
                    state = target[state]
                    matched += 1
                    break
                if state in branches and word in branches[state]:
                    state = branches[state][word]
                    matched += 1
                    break
                if not state:
                    break
                state = link[state]
                matched = length[state]
            if not watched[state]:
                continue
            hit = 0
            if matched >= least:
                windows.add(self.window[state])
                hit = matched
            inner = state if state in self.whole and matched == length[state] else self.shorter[state]
            hit = max(hit, length[inner])
            while inner and inner not in wholes:
                wholes.add(inner)
                inner = self.shorter[inner]
            if hit:
                longest = max(longest, hit)
                first = i + 1 - hit
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append([first, i + 1])
        found = {n for state in wholes for n in self.whole[state]}
        if windows:
            seen = np.zeros(len(self.ids), dtype=bool)
            for window in windows:
                seen[self.items_with(window)] = True
            found.update(np.flatnonzero(seen).tolist())
        return runs, longest, {self.ids[n] for n in found}


def pieces_of(item: str | None, text: str | None, least: int) -> Iterator[tuple[str | None, list[bytes], bool]]:
    words = words_of(text)
    step = WORDS_IN_PIECE - least + 1
    for first in range(0, max(len(words) - least + 1, min(len(words), 1)), step):
        yield item, words[first:first + WORDS_IN_PIECE], len(words) < least


def item_pieces(items: DataFrame, least: int) -> DataFrame:
    """item_id, words, short and ``share``, the pass over the documents that searches the piece."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(item, b" ".join(words), short, len(words)) for item, text in zip(batch["item_id"], batch["text"])
                    for item, words, short in pieces_of(item, text, least)]
            yield pd.DataFrame(rows, columns=["item_id", "words", "short", "n"])

    texts = items.filter("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    pieces = saved(texts.mapInPandas(cut, "item_id string, words binary, short boolean, n bigint"), "item-pieces")
    passes = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // WORDS_IN_PASS)
    return pieces.withColumn("share", F.pmod(F.xxhash64("words"), F.lit(max(passes, 1))))


def joined_runs(runs: list[list[int]]) -> list[list[int]]:
    """Runs in ascending order, those that touch or overlap as one."""
    joined: list[list[int]] = []
    for first, last in sorted(runs):
        if joined and joined[-1][1] >= first:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def search_texts(finder: Broadcast) -> Column:
    """A function of a text and of what earlier passes found in it, which gives what is found by now."""
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, runs, items, longest in zip(texts, before["runs"], before["items"], before["longest"]):
            words = words_of(text)
            found, length, ids = finder.value.search(words)
            if runs is not None and len(runs):
                found = joined_runs(found + np.reshape(runs, (-1, 2)).tolist())
                ids, length = ids.union(items), max(length, int(longest))
            spans = []
            if found:
                at = [match.span() for match in WORD.finditer(text)]
                spans = [{"start": at[first][0], "end": at[last - 1][1]} for first, last in found]
            rows.append((len(words), sum(last - first for first, last in found), length, sorted(ids), spans,
                         [n for run in found for n in run]))
        return pd.DataFrame(rows, columns=[*COLUMNS, "runs"])

    return F.pandas_udf(search, FOUND)


def find(docs: DataFrame, items: DataFrame, least: int = 10) -> DataFrame:
    """Adds to ``docs`` what of ``items`` (item_id, text) stands in the text.

    ``n_words`` and ``n_hit`` count its words and those hit, ``longest`` is the
    longest run of words that also stands in an item (at most WORDS_IN_PIECE),
    ``items`` are the ids of the items hit, sorted as strings, and ``spans`` the
    hit parts in code points, end exclusive. Null and empty texts have no words.
    Items without words hit nothing; those without an id hit words but are not
    listed. Rows keep their columns, but for own ones with these names.
    """
    pieces = item_pieces(items, least)
    shares = [row["share"] for row in pieces.select("share").distinct().collect()]
    found = docs.drop(*COLUMNS).withColumn("_found", F.lit(None).cast(f"struct<{FOUND}>"))
    for number, share in enumerate(shares or [0]):
        rows = pieces.filter(F.col("share") == share).collect()  # about WORDS_IN_PASS words
        finder = ItemFinder([(row["item_id"], bytes(row["words"]).split(), row["short"]) for row in rows], least)
        if number:
            found = saved(found, "found-items")
        found = computed(found.withColumnRenamed("_found", "_before"),
                         _found=search_texts(docs.sparkSession.sparkContext.broadcast(finder))("text", "_before")).drop("_before")
    return found.select("*", *[F.col("_found")[name].alias(name) for name in COLUMNS]).drop("_found")


def cut_out(found: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """The documents of ``find`` without their hit spans. Those with over ``most_hit`` of their words hit go whole."""
    return redact(found.filter(F.col("n_hit") <= most_hit * F.col("n_words")), mark="").drop(*COLUMNS)
