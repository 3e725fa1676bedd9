"""Groups of spelling variants: words one edit apart, each with its more common form.

The vocabulary is an acceptor, a minimised automaton of its words. Composed
with a transducer that makes exactly one edit and with itself, it accepts the
pairs of words one edit apart. The composition is enumerated by initial state:
two such words share their first half, or else their last half, so words are
dealt out by each half, and the composition starts behind it. For a shared last
half the words are read backwards.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel.llm.storage import saved

# A word is a run of A-Z, a-z and U+00C0 to U+00FF. In Latin-1 each of these is one byte; all others become spaces.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
COUNTED = 500_000  # distinct words that a task counts before it hands them on, about 60 MB
STATES = 500_000  # remembered states and pairs of states, about 200 MB in a Python worker; then they are found anew
WORDS_IN_BLOCK = 20_000  # words with the same half that one comparison holds; more are compared block by block


def word_counts(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """word and n, its occurrences in all texts, for words of ``least_length`` letters or more. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= least_length}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array([word.decode("latin-1") for word in kept], pa.string()),
                                               "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().encode("latin-1", "replace").translate(LETTER_BYTES).split())
                if len(counts) > COUNTED:
                    yield rows()
        yield rows()

    texts = docs.filter("text is not null").select("text")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised automaton of sets of words; the words of one set are of equal length.

    Each state has its outgoing letters, with the next state and the number of
    its words with smaller letters there. A word is known by its position among
    the sorted words of the state where its set starts. State 0 ends all words.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.edges: list[dict[str, tuple[int, int]]] = [{}]
        self.length = [0]
        self.same: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.edited: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def __len__(self) -> int:
        return len(self.edges) + len(self.same) + len(self.edited)

    def start(self, words: list[str]) -> int:
        """The state from which the sorted ``words`` are accepted."""
        return self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], first: int, last: int, depth: int) -> int:
        if depth == len(words[first]):
            return 0
        start, edges = first, []
        while first < last:
            letter, behind = words[first][depth], first + 1
            while behind < last and words[behind][depth] == letter:
                behind += 1
            edges.append((letter, self._state(words, first, behind, depth + 1), first - start))
            first = behind
        number = self.numbers.setdefault(tuple(edges), len(self.edges))
        if number == len(self.edges):
            self.edges.append({letter: (target, before) for letter, target, before in edges})
            self.length.append(len(words[start]) - depth)
        return number

    def in_both(self, a: int, b: int) -> list[tuple[int, int]]:
        """Positions of the words that both states accept; theirs are of equal length."""
        found = self.same.get((a, b))
        if found is None:
            there = self.edges[b]
            found = [(before + x, there[letter][1] + y) for letter, (target, before) in self.edges[a].items() if letter in there
                     for x, y in self.in_both(target, there[letter][0])] if a and b else [(0, 0)]
            self.same[a, b] = found
        return found

    def one_edit(self, a: int, b: int) -> list[tuple[int, int]]:
        """Positions of words of ``a`` that become a word of ``b`` by one letter replaced, or deleted if ``a`` has longer ones.

        The edit is where the words first differ, so each pair is found once.
        """
        found = self.edited.get((a, b))
        if found is not None:
            return found
        found, there, longer = [], self.edges[b], self.length[a] > self.length[b]
        for letter, (target, before) in self.edges[a].items():
            if longer and not b:
                found.append((before, 0))
            behind = self.edges[target]
            for other, (next_b, others) in there.items():
                if letter == other:  # no edit yet
                    pairs = self.one_edit(target, next_b)
                elif not longer:
                    pairs = self.in_both(target, next_b)
                elif other in behind:  # the letter goes, the next one stays
                    next_a, between = behind[other]
                    pairs = [(between + x, y) for x, y in self.in_both(next_a, next_b)]
                else:
                    continue
                found += [(before + x, others + y) for x, y in pairs]
        self.edited[a, b] = found
        return found


def near_words(groups: Iterator[tuple[tuple, list[tuple]]]) -> Iterator[tuple[str, int, int, str]]:
    """word, n_near, and n and word of the best near word, for words of each group with any.

    A group has the rows (block, rest, n, word) of words with the same half.
    ``rest`` is the other half from the inside out, in one of two lengths.
    """
    acceptor = Acceptor()
    for (half, length, low, high), rows in groups:
        if len(rows) < 2:
            continue
        if len(acceptor) > STATES:
            acceptor = Acceptor()
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * length + 1000))  # a call for each letter
        sets: dict[tuple[int, bool], list[tuple]] = {}
        for row in rows:
            sets.setdefault((row[0], len(row[3]) > length), []).append(row)
        starts = {key: acceptor.start([row[1] for row in found]) for key, found in sets.items()}
        near: dict[str, list] = {}
        for a, b in {((low, False), (high, False)), ((low, True), (high, False)), ((high, True), (low, False))}:
            if a not in sets or b not in sets:
                continue
            for x, y in acceptor.one_edit(starts[a], starts[b]):
                one, other = sets[a][x], sets[b][y]
                # A pair is found once: in order, and by its last half only if the edit is before the middle.
                if a == b and x > y or half < 0 and a[1] and one[1][1:] == other[1]:
                    continue
                for word, n, found in ((one[3], other[2], other[3]), (other[3], one[2], one[3])):
                    best = near.setdefault(word, [0, 0, ""])
                    best[0] += 1
                    if n > best[1] or n == best[1] and found < best[2]:
                        best[1:] = n, found
        for word, best in near.items():
            yield word, *best


def halves(words: DataFrame) -> DataFrame:
    """Each word once for each half that it can share with a word one edit away: half, length, key, rest, n, word.

    A comparison is of words of ``length`` letters with one another and with those one letter longer. ``half`` is 1
    if the first half is shared and -1 if it is the last.
    """
    size, length = F.length("word"), F.col("length")
    middle = F.floor(length / 2).cast("int")
    turned, behind = F.reverse("word"), length - middle
    sized = words.select("*", F.explode(F.array(size, size - 1)).alias("length"))
    return sized.select("length", "n", "word", F.inline(F.array(
        F.struct(F.lit(1).alias("half"), F.substr("word", F.lit(1), middle).alias("key"), F.substr("word", middle + 1).alias("rest")),
        F.struct(F.lit(-1).alias("half"), F.substr(turned, F.lit(1), behind).alias("key"), F.substr(turned, behind + 1).alias("rest")))))


def neighbours(words: DataFrame) -> DataFrame:
    """word, n_near, form_n and form for the words of ``words`` (word, n) that are one edit from another."""
    key = ["half", "length", "key"]
    shared = halves(words)
    crowds = shared.groupBy(*key).agg(F.ceil(F.count("*") / WORDS_IN_BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = shared.join(crowds, key, "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = cells.select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "rest", "n", "word")
    order = [*key, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        groups = ((key, [row[5:] for row in found]) for key, found in groupby(rows, key=itemgetter(0, 1, 2, 3, 4)))
        found = near_words(((half, length, low, high), rows) for (half, length, _, low, high), rows in groups)
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*part), (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "form_n", "form"])

    found = cells.repartition(*order).sortWithinPartitions(*order, "block", F.length("word"), "rest").mapInArrow(
        compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def variants(words: DataFrame, least: int = 3, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for ``words`` (word, n) that occur ``least`` times.

    Words are near if one letter is added, deleted or replaced. A word's form is
    its most common near word, the first in code-point order among equals, if
    that is ``times`` as common as the word. The root is reached by following
    forms. Words without a form have null there and are their own root. Rows
    with a null word or n are left out, and repeated words add up.
    """
    words = words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    words = saved(words, "words")
    rated = words.join(neighbours(words), "word", "left").fillna(0, ["n_near"])
    has_form = F.col("form_n") >= times * F.col("n")
    rated = saved(rated.select("word", F.when(has_form, F.col("form")).alias("form"), "n", "n_near",
                               F.when(has_form, F.col("form_n")).alias("form_n")), "word-forms")
    # Each round doubles the steps taken. Forms are ever more common, so there are few.
    steps = rated.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(steps.join(ahead, "root", "left"), "word-roots")
        steps = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.filter("next is not null").isEmpty():
            break
    return rated.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
