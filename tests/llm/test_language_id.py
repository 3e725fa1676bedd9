"""Held-out accuracy, and code lengths against a direct walk down the contexts."""

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from powerpanel.llm.language_id import Model, predict, train

# Sentences made up for the test.
WORDS = {"en": "the house and this water with which they think through", "de": "das Haus und dieses Wasser mit welchem sie für schön",
         "fr": "la maison et cette eau avec laquelle ils pensent à été"}


def text(lang, i):
    words = WORDS[lang].split()
    return " ".join(words[(i * 7 + k * (i % 5 + 1)) % len(words)] for k in range(12))


def direct_bits(train_texts, sample, symbols):
    """The code length of ``sample`` by the definition, context by context."""
    counts = {}
    for t in train_texts:
        data = b"\n\n" + t.encode()
        for i in range(2, len(data)):
            for k in range(3):
                counts.setdefault(data[i - k:i], Counter())[data[i]] += 1
    data, bits = b"\n\n" + sample.encode(), 0.0

    def chance(context, byte):
        if context is None:
            return 1 / symbols
        shorter = context[1:] if context else None
        seen = counts.get(context, Counter())
        if not seen:
            return chance(shorter, byte)
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        return len(seen) / total * chance(shorter, byte) / (1 - sum(chance(shorter, b) for b in seen))

    for i in range(2, len(data)):
        bits -= math.log2(chance(data[i - 2:i], data[i]))
    return bits


def test_code_lengths_are_exact():
    texts = [text("de", i) for i in range(4)]
    counts = Counter()
    for t in texts:
        data = b"\n\n" + t.encode()
        for i in range(2, len(data)):
            counts[data[i - 2] << 16 | data[i - 1] << 8 | data[i]] += 1
    model = Model(pd.DataFrame([("de", k, n) for k, n in counts.items()], columns=["lang", "triple", "n"]))
    for sample in ("das schöne Haus", "xyz", "d"):
        assert abs(model.code_lengths([b"first", sample.encode()])[1, 0] - direct_bits(texts, sample, model.size)) < 1e-3


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, text(lang, i), lang, 1) for i in range(150) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = train(docs.filter("doc_id % 3 > 0"))
    got = predict(docs.filter("doc_id % 3 = 0"), model)
    assert got.filter("lang = lang_pred and score > 0.5").count() >= 0.98 * got.count() > 0
    odd = spark.createDataFrame([(None,), ("",), ("123 $$",), ("漢字 " * 9000,)], "text string")
    assert [r["lang_pred"] == "und" for r in predict(odd, model).collect()] == [True, True, True, False]
    assert predict(odd, train(odd.withColumn("lang", F.lit(None)))).filter("lang_pred = 'und'").count() == 4
    assert predict(docs.limit(0), model).count() == 0
