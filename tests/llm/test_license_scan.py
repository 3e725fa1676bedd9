"""License notices against a brute-force Dice coefficient over all templates."""

import re
import textwrap

from powerpanel.llm.license_scan import TEMPLATES, scan

# Texts made up for the test around known notices.
TEXTS = [None, "", "\n\n", "some words\nReleased under the MIT License.\nmore words", "Released under the MIT licence!", TEMPLATES[2][1],
         TEMPLATES[2][1].replace(", ", ",\n"), "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0", "é " * 30,
         "This work is licensed under the GNU General Public License, version 2.", "word word word word word", "the MIT license is short"]


def pairs(text):
    w = re.sub(r"[\W_]+", " ", text.lower()).strip().split(" ")
    return set(zip(w, w[1:]))


def expected():
    found = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        for unit in ([text] if len(lines) > 1 else []) + lines:
            a = pairs(unit)
            score, name = min((-2 * len(a & pairs(t)) / max(1, len(a) + len(pairs(t))), n) for n, t in TEMPLATES)
            if -score >= 0.8:
                best, n = found.get((i, name), (0, 0))
                found[i, name] = max(best, round(-score, 9)), n + 1
    return found


def test_notices_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, license string")
    got = {(r["doc_id"], r["license"]): (round(r["score"], 9), r["n_notices"]) for r in scan(docs).collect()}
    assert got == expected() and len(got) >= 6


def test_notices_within_longer_texts(spark):
    def wrapped(text):
        return "import os\n# " + "\n# ".join(textwrap.wrap(text, 30)) + "\n" + "".join(f"\nvalue_{i} = {i}" for i in range(99))

    texts = [wrapped(text) for _, text in TEMPLATES] + [
        "We wrote this tool for our own maps, it is released under the MIT license, and the photos in it are "
        "licensed under CC BY-SA 4.0, so please name us when you show them to others."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["license"]): (r["score"], r["n_notices"]) for r in scan(docs).collect()}
    last = len(TEMPLATES)
    assert got == {(i, name): (1.0, 1) for i, (name, _) in enumerate(TEMPLATES)} | {
        (last, "MIT"): (1.0, 1), (last, "CC-BY-SA-4.0"): (1.0, 1)}


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
