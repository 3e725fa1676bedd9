import random
import re
from collections import Counter, defaultdict

from powerpanel.llm import source_divergence

COLUMNS = "doc_id int, lang string, source string, text string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_definition(docs, least_docs, top):
    """The audit of (doc_id, lang, source, text) rows, each value summed over all terms."""
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        counts[lang, source].update(words)
        held[lang].update(set(words))
    rows = set()
    for lang, names in sources.items():
        terms = [t for t, n in held[lang].items() if n >= least_docs]

        def shares(group, terms=terms):
            total = sum(group[t] for t in terms)
            return {t: 1 + 10 ** 9 * (group[t] + 1) // (total + len(terms)) for t in terms}

        own = {s: shares(counts[lang, s]) for s in names}
        overall = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(o, sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in terms)) for o in names if o != s]
            typical = [(t, (own[s][t] - overall[t]) ** 2 // overall[t]) for t in terms
                       if counts[lang, s][t] and own[s][t] > overall[t]]
            for part, values, limit in (("pair", pairs, None), ("term", typical, top)):
                ranked = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:limit]
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return rows


def made_up_documents():
    """Documents of invented words; some sources use few of them, and source "a" has most documents."""
    rng = random.Random(3)
    words = ["Rain", "sun", "été", "wind,", "x1y", "日本", "fog-bank", "_mist", "hail", "q"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = []
    for i in range(300):
        source = rng.choice("aaaaaabcdef")
        own = words[:3 + 4 * "abcdef".index(source)]
        docs.append((i, rng.choice(["en", "fr", None]), source, " ".join(rng.choice(own) for _ in range(rng.choice([0, 1, 5, 60])))))
    docs += [(300, "en", None, "rain RAIN"), (301, "en", "g", None), (302, "xx", "a", "one"), (303, "xx", "b", ""), (303, "xx", "b", "")]
    return docs


def test_values_equal_sums_over_all_terms(spark):
    docs = made_up_documents()
    got = source_divergence.audit(spark.createDataFrame(docs, COLUMNS), least_docs=3, top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_definition(docs, 3, 5)


def test_small_batches_and_flushes_change_nothing(spark, monkeypatch):
    docs = made_up_documents()
    monkeypatch.setattr(source_divergence, "COMBINATIONS", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = {tuple(r) for r in source_divergence.audit(spark.createDataFrame(docs, COLUMNS), top=50).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows == by_definition(docs, 3, 50)


def test_no_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], COLUMNS)).count() == 0
