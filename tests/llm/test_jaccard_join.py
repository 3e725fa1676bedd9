"""Components of similar documents against all pairs compared in Python."""

import random

import pytest

from powerpanel.llm import jaccard_join
from powerpanel.llm.groups import components

rng = random.Random(3)


def texts():
    """Made-up documents: chains of edits, copies, shared passages and odd rows."""
    word = lambda: "w" + str(rng.randrange(4000))
    out = [None, "", " \t\n", "one", "ONE ", "one two", "a\x1cb c d", "É a b c", "é a b c"]
    passage = [word() for _ in range(60)]
    for base in range(12):
        words = [word() for _ in range(rng.choice([5, 40, 90, 150]))] + (passage if base % 3 else [])
        for _ in range(12):
            out.append("  ".join(words))
            words = words.copy()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
    return out


def expected(docs, n, percent):
    sets = {}
    for i, t in docs:
        w = (t or "").encode().lower().split()
        sets.setdefault(i, []).append({tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and any(a and b and 100 * len(a & b) >= percent * len(a | b) for a in sets[i] for b in sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: (len(sets[i][0]), find(i)) for i in sets}


@pytest.mark.parametrize("words, percent, block", [(3, 90, 2000), (5, 80, 3)])
def test_components_equal_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)  # also with groups split over several tasks
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts())]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, group int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar(df, words, percent).collect()}
    assert got == expected(docs, words, percent)
    assert len({c for _, c in got.values()}) < len(got)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([((i * 37) % 101, (i * 37 + 37) % 101) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 501: 500}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    rows = jaccard_join.similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (1, 1), (2, 1), (2, 1)]
    assert jaccard_join.similar(docs.limit(0)).count() == 0


def test_chance_meetings_end_before_groups_are_looked_up(spark):
    # Of 100 shingles, 90 % of the union can only be shared if the first one in common is among the first six.
    sets = spark.createDataFrame([(1, 10, 100, [1, 2, 3, 4, 5, 6, 7, 8, 9, 99, 11]), (2, 20, 100, [21, 22, 23, 24, 25, 26, 27, 28, 29, 99, 31]),
                                  (3, 30, 100, [4, 41, 42, 43, 44, 45, 46, 47, 48, 49, 50])],
                                 "rep long, group long, n_shingles long, rare array<long>")
    assert sorted(map(tuple, jaccard_join.group_visits(sets, 90).collect())) == [(1, 30), (3, 10)]
