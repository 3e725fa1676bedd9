import random
import re

import pytest

from powerpanel.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_comparison(text, items, least):
    """Words, hit words and items hit, by comparing every run of words with every window of every item."""
    words = WORD.findall(lowered(text))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall(lowered(item_text))
        size = min(least, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, sorted(str(item) for item in found if item is not None)


def made_up_tables():
    rng = random.Random(5)
    letters = ["a", "B", "c", "é", "7"]

    def text(n):
        return "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 4, 5, 9, 30]))) for i in range(12)]
    items += [(12, items[5][1]), (3, "zebra crossing ahead"), (None, "quite another line of words"), (20, ""), (21, None), (22, "...")]
    docs = [(i, text(rng.choice([0, 2, 10, 40, 200]))) for i in range(60)]
    docs += [(60, None), (61, "Mind the ZEBRA crossing—ahead, or quite another line of words!"), (61, docs[4][1]), (62, "x " * 3000)]
    return docs, items


@pytest.mark.parametrize("least, words_in_pass", [(4, 1_000_000), (6, 1_000_000), (4, 40)])
def test_hits_equal_a_comparison_of_all_windows(spark, monkeypatch, least, words_in_pass):
    monkeypatch.setattr(decontaminate, "WORDS_IN_PASS", words_in_pass)
    monkeypatch.setattr(decontaminate, "WORDS_IN_PIECE", 15)
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(*row, "own") for row in docs], "doc_id int, text string, spans string")
    found = decontaminate.find(frame, spark.createDataFrame(items, "item_id int, text string"), least).collect()
    got = sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r["items"]) for r in found)
    want = []
    for doc, text in docs:
        n, hit, ids = by_comparison(text, items, least)
        want.append((doc, text or "", n, len(hit), ids))
    assert got == sorted(want)
    for r in found:
        inside = [len(WORD.findall(lowered(r.text[s.start:s.end]))) for s in r.spans]
        assert sum(inside) == r.n_hit


def test_cutting_out_leaves_the_rest(spark):
    item = "one two three four five"
    docs = [(1, f"Before it. {item.title()}! And a good many words that follow it."), (2, item), (3, "clean"), (4, None)]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    found = decontaminate.find(frame, spark.createDataFrame([("q", item)], "item_id string, text string"), 4)
    assert [r.longest for r in found.orderBy("doc_id").collect()] == [5, 5, 0, 0]
    rest = decontaminate.cut_out(found)
    assert rest.columns == ["doc_id", "text"]
    assert {r.doc_id: r.text for r in rest.collect()} == {
        1: "Before it. ! And a good many words that follow it.", 3: "clean", 4: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    row = decontaminate.find(docs, items).first()
    assert (row.n_words, row.n_hit, row["items"], row.spans) == (2, 0, [], [])
    assert decontaminate.find(docs.limit(0), items).count() == 0
