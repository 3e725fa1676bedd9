"""Secret spans against Python's own matcher, and held-out accuracy of the Markov models."""

import random
import re
import string

from powerpanel.llm.secret_scan import LETTERS, PATTERNS, RANDOM, labelled_samples, redact, scan, train

rng = random.Random(5)


def key(n, letters=string.ascii_letters + string.digits):
    return "".join(rng.choice(letters) for _ in range(n))


def identifier():
    return "_".join(rng.choice(["customer", "order", "total", "update", "service", "handler", "value", "index"]) for _ in range(4))


NO_WEIGHTS = [0.0] * LETTERS ** 2
# All credentials here are made up for the test.
TEXTS = [None, "", "é password: hunter22 and token=abc, TOKEN = \"" + key(40, "0123456789abcdef") + "\"", "AKIA" + key(16, string.ascii_uppercase)
         + " AKIA12", "api_key='x.y=zz1' apikey==abcdef", key(24, "abcdef012") + "g" + key(23, "abcdef012"), "ñandú " * 50 + "secret: " + key(30),
         " ".join(key(26, "0123456789abcdef") for _ in range(600)), "password = password: abcdefg"]


def expected(text):
    spans = []
    for i, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), i, m.end(), kind) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(spans)


def test_spans_equal_a_plain_matcher(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans int")
    rows = scan(docs, NO_WEIGHTS).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert [tuple(s) for s in r["spans"]] == expected(r["text"] or ""), r["text"]
    clean = {r["doc_id"]: r["text"] for r in redact(scan(docs, NO_WEIGHTS)).collect()}
    assert clean[0] is None and clean[1] == "" and clean[6] == "ñandú " * 50 + "[secret]"


def test_models_tell_keys_from_identifiers(spark):
    samples = spark.createDataFrame([(key(30), True) for _ in range(300)] + [(identifier(), False) for _ in range(300)]
                                    + [(None, True)], "text string, is_random boolean")
    weights = train(samples)
    docs = spark.createDataFrame([(i, f"see {key(32) if i % 2 else identifier()} here") for i in range(200)], "doc_id long, text string")
    hits = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in scan(docs, weights).collect()}
    assert sum((hits[i] == [RANDOM]) == bool(i % 2) for i in range(200)) >= 196


def test_models_learn_from_documents(spark):
    words = ["customer", "delivery", "handlers", "database", "quantity", "internal", "business", "shipping"]
    texts = [" ".join(rng.choice(words) for _ in range(50)) + f" api_key = {key(40)}" for _ in range(100)]
    samples = labelled_samples(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert {r["is_random"]: r["count"] for r in samples.groupBy("is_random").count().collect()} == {True: 100, False: 5000}
    names = [rng.choice("_-/").join(rng.choice(words) for _ in range(4)) for _ in range(100)]
    docs = spark.createDataFrame([(i, name.upper() if i % 2 else name) for i, name in enumerate(names)]
                                 + [(i, key(32)) for i in range(100, 200)], "doc_id long, text string")
    hits = {r["doc_id"]: len(r["spans"]) for r in scan(docs, train(samples)).collect()}
    assert sum(hits[i] for i in range(100)) <= 2 and sum(hits[i] for i in range(100, 200)) >= 98


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan(docs, train(labelled_samples(docs))).count() == 0
