import random
import re
from collections import Counter

import pytest

from powerpanel.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparison(counts, least=3, times=2):
    """The variants of ``counts``, by comparing all pairs of words."""
    counts = {word: n for word, n in counts.items() if n >= least}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(word, forms[word], root(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()}


def made_up_words():
    """Words of few letters, so that many are near one another."""
    rng = random.Random(8)
    counts = {"".join(rng.choice("abé") for _ in range(rng.choice([5, 5, 6, 7, 8, 9]))): rng.choice([1, 2, 3, 3, 4, 7, 20, 90])
              for _ in range(500)}
    return counts | {"a" * 3000: 9, "a" * 2999 + "b": 3, "ÿ" * 6: 3, "ÿ" * 7: 6}


@pytest.mark.parametrize("block, states", [(20_000, 500_000), (7, 0)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, states):
    monkeypatch.setattr(spelling, "WORDS_IN_BLOCK", block)
    monkeypatch.setattr(spelling, "STATES", states)
    counts = made_up_words()
    found = spelling.variants(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n bigint"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_comparison(counts)


def test_words_of_texts(spark):
    texts = ["Straße straße, STRASSE! été-Éclat ×÷ 日本語kanji", None, "", "word words " * 500, "word words " * 500, "naïvely2naïvely"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts
                   for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert dict(spelling.word_counts(docs).collect()) == {word: n for word, n in want.items() if len(word) >= 5}


def test_no_words(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "text string"))).count() == 0
