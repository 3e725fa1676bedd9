"""Near-duplicate links and nearest neighbours against brute force."""

import numpy as np
import pytest

from powerpanel.llm import embedding_dedup, nearest

rng = np.random.default_rng(4)


def vectors(n, copies):
    """Random vectors, with one large group of near copies and many small ones."""
    x = rng.standard_normal((n, 32)) * rng.uniform(0.5, 2, (n, 1))
    x[:copies] = x[0] + 0.15 * np.linalg.norm(x[0]) / 6 * rng.standard_normal((copies, 32))
    for i in range(copies, copies + 200, 2):
        x[i + 1] = x[i] * 3 + 0.03 * rng.standard_normal(32)
    return x


ODD = [(90_001, None), (90_002, [0.0] * 32), (90_003, [None] + [1.0] * 31), (90_004, [float("nan")] * 32), (90_005, [float("inf")] * 32)]


@pytest.mark.parametrize("block", [1500, 60])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)  # also with groups split over several tasks
    x = vectors(1500, 150)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.link(df).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (u @ u.T >= 0.9).sum(axis=1) - 1
    links = np.array([got[i]["n_links"] for i in range(len(x))])
    assert len(got) == len(x) + len(ODD) and (links <= true).all() and links.sum() >= 0.97 * true.sum() > 1000
    assert all(got[i]["component_id"] == 0 for i in range(150)) and got[151]["component_id"] == 150 and not got[151]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _ in ODD)


def test_neighbours_reach_recall(spark):
    x = vectors(3000, 100)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<double>")
    rows = nearest.search(df, df.filter("vec_id % 20 = 0")).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 21)) and all(abs(s - scores[q, v]) < 1e-9 for _, v, s in own)
        assert [r[2] for r in own] == sorted((r[2] for r in own), reverse=True)
        hits += len({v for _, v, _ in own} & set(np.argsort(-scores[q])[:20].tolist()))
    assert hits >= 0.9 * 20 * 150 and len(rows) == 20 * 150


@pytest.mark.parametrize("n", [21, 2000])
def test_every_query_gets_all_its_rows(spark, monkeypatch, n):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 700)
    x = rng.standard_normal((n, 32))
    asked = np.vstack([x[:5], 1000 * x[5:10]])  # the last ones are far longer than all indexed vectors
    df, queries = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
                   for m in (x, asked))
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest.search(df, queries).collect()}
    assert len(got) == 10 * 20
    scores = asked @ x.T
    scores[range(10), range(10)] = -np.inf
    for q in range(0 if n == 21 else 5, 10):
        assert [got[q, k] for k in range(1, 21)] == np.argsort(-scores[q])[:20].tolist()


def test_repeated_ids_and_ties_take_no_places(spark):
    x = rng.standard_normal((60, 8))
    x[30:60] = x[0]  # exact copies: ties go to the smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(40, (x[0] * 2).tolist())] * 30  # one id on many rows
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [r["vec_id"] for r in nearest.search(df, df.filter("vec_id = 0")).orderBy("rank").collect()]
    best = {i: max(float(x[0] @ v) for j, v in [*enumerate(x), (40, 2 * x[0])] if j == i) for i in range(1, 60)}
    assert got == sorted(best, key=lambda i: (-round(best[i], 9), i))[:20] and got[0] == 40


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r["vec_id"], r["score"]) for r in nearest.search(few, few.filter("vec_id = 0")).orderBy("rank").collect()] == [(1, 1.0), (2, 1.0)]
    assert {r["n_links"] for r in embedding_dedup.link(few).collect()} == {2}
    assert nearest.search(few.limit(0), few).count() == 0 and embedding_dedup.link(few.limit(0)).count() == 0
