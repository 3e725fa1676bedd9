"""Removed bytes against every string of the wanted length counted in Python."""

import random
from collections import Counter

import pytest

from powerpanel.llm import suffix_dedup
from powerpanel.llm.suffix_dedup import remove_repeats, repeated_starts

rng = random.Random(8)


def text(n, letters="abcdefghij é\n"):
    return "".join(rng.choice(letters) for _ in range(n))


def corpus():
    """Made-up documents with shared passages, copies, near copies and runs of one letter."""
    passages = [text(n) for n in (39, 40, 41, 90, 300)]
    docs = [None, "", "short", "z" * 200, "z" * 39, "ab" * 100]
    for i in range(60):
        docs.append(text(rng.randrange(120)) + rng.choice(passages) + text(rng.randrange(60)) + rng.choice(passages)[:rng.randrange(20, 90)])
    near = text(400)
    for i in range(20):
        docs.append(near[:i * 17] + "#" + near[i * 17 + 1:])
    return docs + [near, near]


def expected(docs, length):
    data = [(t or "").encode() for t in docs]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), len([p for p in bytes(gone).split(b"\0") if p])


@pytest.mark.parametrize("crowd", [2000, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)  # also with groups spread over the cluster
    monkeypatch.setattr(suffix_dedup, "TASK_BYTES", 5000)
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(df, 40).collect()}
    assert [got[i] for i in range(len(docs))] == list(expected(docs, 40))


def test_interval_expansion():
    parts = [b"abracadabra", b"cadabrab", b"xyz", b"aaaaaa"]
    counts = Counter(p[i:i + 4] for p in parts for i in range(len(p) - 3))
    for part, marks in zip(parts, repeated_starts(parts, 4)):
        assert marks.tolist() == [counts[part[i:i + 4]] > 1 for i in range(len(part) - 3)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
