"""License notices in documents, with DataFrame functions only.

A notice is a line, a whole document or a stretch of its words that resembles a
template: the Dice coefficient of their sets of word pairs reaches a threshold.
Set sizes bound the coefficient, so lines and documents meet only templates of a
fitting size. Stretches are as long as a template and lie where one of its rare
word pairs occurs, so they find notices wrapped over lines or within a sentence.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from powerpanel.functions.columns import computed

# Notices by their SPDX identifiers: short ones as they stand in texts, and the first paragraph of full licenses.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a text without any gives one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(of: Column) -> Column:
    return F.array_distinct(F.transform(F.slice(of, 2, F.greatest(F.size(of) - 1, F.lit(0))),
                                        lambda w, i: F.concat_ws(" ", F.get(of, i), w)))


def rare_pairs(known: list[Row], least: float) -> list[tuple[str, int, int]]:
    """(pair, template's number, offset in it): so many of each template's pairs that every notice holds one of them.

    A notice that reaches ``least`` lacks at most the part 2 * (1 - least) / (2 - least) of
    a template's pairs. Pairs of few templates and with many letters are the rarest in texts.
    """
    shared = Counter(pair for row in known for pair in row["template"])
    chosen = []
    for number, row in enumerate(known):
        offsets = {" ".join(pair): i for i, pair in reversed(list(enumerate(zip(row["words"], row["words"][1:]))))}
        rarest = sorted(row["template"], key=lambda pair: (shared[pair], -len(pair), pair))
        enough = math.floor(len(rarest) * 2 * (1 - least) / (2 - least) + 1e-9) + 1
        chosen += [(pair, number, offsets[pair]) for pair in rarest[:enough]]
    return chosen


def stretches(docs: DataFrame, known: list[Row], least: float) -> DataFrame:
    """doc_id, license, score and n_notices of the stretches of words that resemble a template and don't overlap."""
    spark, longest = docs.sparkSession, max(len(row["words"]) for row in known)
    rare = rare_pairs(known, least)
    places = spark.createDataFrame([(pair, offset, len(known[n]["words"]), known[n]["license"], known[n]["template"])
                                    for pair, n, offset in rare],
                                   "pair string, offset int, length int, license string, template array<string>")
    texts = docs.filter("text is not null").select("doc_id", F.monotonically_increasing_id().alias("row"),
                                                   words(F.col("text")).alias("words"))
    texts = computed(texts.select("doc_id", "row", F.inline(F.array(F.struct("words")))), pairs=F.transform(
        F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", F.get("words", i), w)))
    hits = computed(texts, hits=F.filter(F.transform("pairs", lambda pair, i: F.when(
        pair.isin(sorted({r[0] for r in rare})), F.struct(pair.alias("pair"), i.alias("at")))), lambda hit: hit.isNotNull()))
    # Each place takes along only the words that a template can reach from it.
    hits = hits.select("doc_id", "row", "words", F.explode("hits").alias("hit")).select(
        "doc_id", "row", "hit.*", F.greatest(F.col("hit.at") - longest, F.lit(0)).alias("first"),
        F.slice("words", F.greatest(F.col("hit.at") - longest, F.lit(0)) + 1, 2 * longest).alias("near"))
    placed = hits.join(F.broadcast(places), "pair").withColumn("start", F.greatest(F.col("at") - F.col("offset"), F.lit(0)))
    placed = placed.withColumn("end", F.col("at") - F.col("offset") + F.col("length"))
    placed = computed(placed, own=word_pairs(F.slice("near", F.col("start") - F.col("first") + 1, F.col("end") - F.col("start"))))
    placed = computed(placed, both=F.size(F.array_intersect("own", "template")), sizes=F.size("own") + F.size("template"))
    placed = placed.withColumn("score", 2 * F.col("both") / F.col("sizes")).filter(F.col("score") >= least)
    # Those first that share most pairs with their template and differ in fewest.
    found = placed.groupBy("doc_id", "row").agg(F.array_sort(F.collect_set(F.struct(
        (F.col("sizes") - 3 * F.col("both")).alias("order"), "license", "start", "end", "score"))).alias("found"))
    apart = F.aggregate("found", F.slice("found", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])), kept)
        .otherwise(F.concat(kept, F.array(new))))
    return found.select("doc_id", F.explode(apart).alias("one")).groupBy("doc_id", "one.license").agg(
        F.max("one.score").alias("score"), F.count("*").alias("n_notices"))


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """License notices of ``docs`` (doc_id, text) that reach the coefficient ``least`` with a template.

    Returns one row for each document and license: doc_id, license, score (the
    best coefficient) and n_notices, the larger of two numbers: that of lines and
    whole texts, and that of stretches that don't overlap. A notice counts for its
    best template only, with ties for the first license by name. Null and empty
    texts have no notices; rows with the same doc_id count together; further
    columns are not kept.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates or TEMPLATES, "license string, text string")
    known = computed(computed(known, words=words(F.col("text"))), template=word_pairs(F.col("words")))
    rows = known.select("license", "words", "template").collect()  # as many as templates
    known = known.select("license", "template", F.size("template").alias("size"))
    sizes = [len(r["template"]) for r in rows]
    # 2 * shared / (a + b) >= least needs sizes whose ratio is at most (2 - least) / least.
    reach = (2 - least) / least
    fitting = known.withColumn("n_pairs", F.explode(F.sequence(
        F.ceil(F.col("size") / reach - 1e-9).cast("int"), F.floor(F.col("size") * reach + 1e-9).cast("int")))).drop("size")
    lowest, highest = math.ceil(min(sizes) / reach - 1e-9), math.floor(max(sizes) * reach + 1e-9)

    # Repeated pairs only lower a set's size, so a unit's words bound it from above; whole texts count if of several lines.
    lines = F.split("text", "\n")
    whole = F.when((F.size(lines) > 1), F.array("text")).otherwise(F.array().cast("array<string>"))
    units = docs.filter("text is not null").select("doc_id", F.posexplode(F.concat(whole, lines)).alias("unit", "line"))
    units = computed(units.filter(F.length("line") > 2 * lowest), words=words(F.col("line")))
    units = computed(units.filter(F.size("words") > lowest), pairs=word_pairs(F.col("words")))
    units = units.select("doc_id", "unit", "pairs", F.size("pairs").alias("n_pairs"))
    units = units.filter(F.col("n_pairs").between(lowest, highest))
    # Templates are a fixed list, so they can go to every task.
    scored = units.join(F.broadcast(fitting), "n_pairs").withColumn(
        "score", 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("n_pairs") + F.size("template")))
    best = (scored.filter(F.col("score") >= least).groupBy("doc_id", "unit")
            .agg(F.min(F.struct((-F.col("score")).alias("score"), "license")).alias("best")))
    found = best.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        F.max(-F.col("best.score")).alias("score"), F.count("*").alias("n_notices"))
    return found.unionByName(stretches(docs, rows, least)).groupBy("doc_id", "license").agg(
        F.max("score").alias("score"), F.max("n_notices").alias("n_notices"))
