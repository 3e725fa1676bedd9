"""Secrets in documents, with DataFrame functions only.

Fixed patterns find assigned credentials, access keys and hexadecimal keys.
Two character Markov models, one of random strings and one of ordinary
identifiers, find further keys: a long word is a secret if the first model
explains its letter pairs much better than the second.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.functions.columns import computed

# Kinds in the order in which spans with the same start are listed. A match counts if its group has so many characters.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
RANDOM = "random"
FIRST_LETTER, LETTERS = ord("+"), 80  # the models see the letters from + to z, as keys are made of these
CHUNK = 256


def long_enough(kind: str) -> str:
    """The pattern of a kind so that shorter matches are passed over as a whole, never cut or begun later."""
    pattern, least = PATTERNS[kind]
    if kind == "hex":  # a match takes the whole run, so one with too few characters has no part that counts
        return f"(?<![0-9a-f])([0-9a-f]{{{least},}})"
    return pattern


def running_sums(values: Column) -> Column:
    """For an array of numbers, the sums before each. In chunks, as each step copies the sums so far."""
    def sums(numbers, start):
        return F.aggregate(numbers, F.array(start), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int")),
                         lambda i: F.slice(values, i * CHUNK + 1, CHUNK))
    zero = F.lit(0).cast("long")
    heads = sums(F.transform(chunks, lambda c: F.aggregate(c, zero, lambda a, x: a + x)), zero)
    return F.flatten(F.zip_with(chunks, F.slice(heads, 1, F.greatest(F.size(heads) - 1, F.lit(0))),
                                lambda c, head: F.slice(sums(c, head), 1, F.size(c))))


def with_matches(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds the array ``name`` of (start, match) for the leftmost matches, in code points from 0.

    The texts between the matches give the distances; documents without a match stay cheap.
    """
    found, between = f"{name}_found", f"{name}_between"
    df = computed(df, **{found: F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))})
    df = computed(df, **{between: F.when(F.size(found) > 0, F.transform(F.split("_text", pattern, -1), F.length))})
    # A start is the lengths of all earlier matches and of the texts up to this one.
    starts = F.zip_with(running_sums(F.zip_with(F.slice(between, 1, F.size(found)), found,
                                                lambda gap, m: gap.cast("long") + F.length(m))),
                        F.slice(between, 1, F.size(found)), lambda before, gap: before + gap)
    empty = F.array().cast("array<struct<start:bigint,text:string>>")
    spans = F.zip_with(starts, found, lambda at, m: F.struct(at.alias("start"), m.alias("text")))
    return computed(df, **{name: F.when(F.size(found) > 0, spans).otherwise(empty)}).drop(found, between)


def span(match: Column, kind: str) -> Column:
    number = [*PATTERNS, RANDOM].index(kind)
    return F.struct(match["start"].alias("start"), F.lit(number).alias("kind_no"),
                    (match["start"] + F.length(match["text"])).alias("end"), F.lit(kind).alias("kind"))


def pattern_spans(kind: str) -> Column:
    """The spans of a kind's matches whose group is long enough."""
    pattern, least = PATTERNS[kind]
    return F.transform(F.filter(f"_{kind}", lambda m: F.length(F.regexp_extract(m["text"], pattern, 1)) >= least),
                       lambda m: span(m, kind))


def train(samples: DataFrame) -> list[float]:
    """Weights of letter pairs from ``samples`` (text, is_random): log-likelihood ratios of the two models.

    The result has one weight for each pair of letters. A class without
    samples has a uniform model. Null rows are passed over. Ordinary identifiers
    also stand for their like in capitals and with - or / instead of _.
    """
    pairs = samples.filter("text is not null and is_random is not null and length(text) > 1").select(
        "is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1),
                                           lambda i: F.substring("text", i, 2))).alias("pair"))
    pairs = pairs.select("is_random", (F.ascii(F.substring("pair", 1, 1)) - FIRST_LETTER).alias("first"),
                         (F.ascii(F.substring("pair", 2, 1)) - FIRST_LETTER).alias("second"))
    known = F.col("first").between(0, LETTERS - 1) & F.col("second").between(0, LETTERS - 1)
    counts: Counter[tuple[bool, int, int]] = Counter()
    for kind, first, second, n in pairs.filter(known).groupBy("is_random", "first", "second").count().collect():  # 2 x 80 x 80 at most
        pair = chr(first + FIRST_LETTER) + chr(second + FIRST_LETTER)
        for alike in {pair} if kind else {form.replace("_", sign) for form in (pair, pair.upper()) for sign in "_-/"}:
            counts[kind, ord(alike[0]) - FIRST_LETTER, ord(alike[1]) - FIRST_LETTER] += n
    before: Counter[tuple[bool, int]] = Counter()
    after: Counter[tuple[bool, int]] = Counter()
    for (kind, first, second), n in counts.items():
        before[kind, first] += n
        after[kind, second] += n
    every = {kind: sum(n for (k, _), n in after.items() if k == kind) for kind in (True, False)}
    symbols = 64  # letters that keys are made of

    def chance(kind: bool, first: int, second: int) -> float:
        """How often ``second`` follows ``first``; what a letter's few sightings leave open, all letters tell."""
        overall = (after[kind, second] + 1) / (every[kind] + symbols)
        return (counts[kind, first, second] + symbols * overall) / (before[kind, first] + symbols)

    return [round(math.log(chance(True, a, b) / chance(False, a, b)), 3) for a in range(LETTERS) for b in range(LETTERS)]


def log_ratio(word: Column, weights: list[float]) -> Column:
    """How much better the model of random strings explains ``word`` than that of identifiers."""
    table = F.expr(f"array({', '.join(f'{w}D' for w in weights)})")  # constant, so Spark builds it once

    def number(i: Column) -> Column:
        return F.ascii(F.substr(word, i, F.lit(1))) - FIRST_LETTER

    return F.aggregate(F.sequence(F.lit(1), F.length(word) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, number(i) * LETTERS + number(i + 1)))


def scan(docs: DataFrame, weights: list[float], least_length: int = 20, least_ratio: float = 10.0) -> DataFrame:
    """Adds ``spans`` to ``docs``: an array of (start, kind_no, end, kind) in code points, end exclusive.

    A word of ``least_length`` or more letters, digits, + / _ = - that overlaps
    no span of the patterns is a span of kind "random" if its log-likelihood
    ratio is at least ``least_ratio``. Null text counts as empty and has no
    spans. Rows keep their columns, but for an own column named spans.
    """
    kept = [c for c in docs.columns if c != "spans"]
    df = docs.select(*kept, F.coalesce("text", F.lit("")).alias("_text"))
    for kind in PATTERNS:
        df = with_matches(df, f"_{kind}", long_enough(kind))
    df = computed(df, _base=F.concat(*map(pattern_spans, PATTERNS)))
    df = with_matches(df, "_words", f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{least_length},}}")
    likely = F.filter("_words", lambda m: log_ratio(m["text"], weights) >= least_ratio)
    free = F.filter(F.transform(likely, lambda m: span(m, RANDOM)), lambda s: ~F.exists(
        "_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return computed(df, spans=F.array_sort(F.concat("_base", free))).select(*kept, "spans")


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings from all documents; ``train`` needs only counts of their letter pairs.

    Values that the patterns match are the random strings; other words of 8 or
    more letters and signs are the identifiers, between the signs that join the
    words of longer ones.
    """
    keys = [F.regexp_extract_all("text", F.lit(long_enough(kind)), F.lit(1)) for kind in PATTERNS]
    keys = F.filter(F.concat(*keys), lambda k: F.length(k) >= 16)
    words = F.regexp_extract_all(F.regexp_replace("text", "|".join(p for p, _ in PATTERNS.values() if "0-9a-f" not in p)
                                                  + "|[0-9a-f]{16,}", " "), F.lit("([A-Za-z0-9+/_=-]{8,})"), F.lit(1))

    words = F.transform(words, lambda word: F.concat(F.lit("_"), word, F.lit("_")))

    def labelled(texts: Column, is_random: bool) -> Column:
        return F.transform(texts, lambda t: F.struct(t.alias("text"), F.lit(is_random).alias("is_random")))

    return docs.filter("text is not null").select(F.inline(F.concat(labelled(keys, True), labelled(words, False))))


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The scanned rows with every span of their text replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substr(F.col("text"), (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int"))
        return F.when(s["start"] >= done["end"], F.struct(s["end"].alias("end"), F.concat(done["out"], gap, F.lit(mark)).alias("out"))
                      ).otherwise(F.struct(F.greatest(done["end"], s["end"]).alias("end"), done["out"].alias("out")))

    clean = F.aggregate("spans", start, add, lambda done: F.concat(
        done["out"], F.substr(F.col("text"), (done["end"] + 1).cast("int"))))
    return scanned.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
