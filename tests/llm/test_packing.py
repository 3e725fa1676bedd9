"""Packing: every id in one piece, gapless sequences and the target mixture in each window."""

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from powerpanel.llm.packing import Schedule, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test, with odd white space and a special token's spelling.
TEXTS = ["plain words here", "", None, "two  spaces   three", " leading", "trailing ", "tab\t and\n new  \n line", "é à ñ",
         "x<|endoftext|> y", "word " * 700, "longwithoutspaces" * 90, "   ", "same text", "same text"]


def test_pieces_rebuild_every_document(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "kept out") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string")
    got = pack(docs, TOKENIZER, length=64).collect()
    whole, full = defaultdict(bytes), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(whole[r["doc_id"]]) // 4 and len(r["ids"]) == 4 * r["length"]
        whole[r["doc_id"]] += bytes(r["ids"])
        full[r["sequence_id"]].append((r["offset"], r["length"]))
    own = Tokenizer.from_file(TOKENIZER)
    for i, t in enumerate(TEXTS):
        assert np.frombuffer(whole[i], "<u4").tolist() == own.encode(t or "", add_special_tokens=False).ids + [0]
    for n, parts in full.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or n == max(full)
    assert sorted(full) == list(range(len(full)))


def test_windows_hold_the_target_mixture():
    for totals, shares in ([70_001, 20_000, 9_999, 3], None), ([50_000, 50_000, 4_000], [0.6, 0.3, 0.1]):
        schedule = Schedule(totals, shares or totals, 100)
        mix = defaultdict(Counter)
        seen = np.zeros(sum(totals), dtype=int)
        for s, n in enumerate(totals):
            for low in range(0, n, 777):
                for _, size, rank in schedule.places(s, low, min(777, n - low)):
                    for m, r in zip(size.tolist(), rank.tolist()):
                        seen[r:r + m] += 1
                        mix[r // 100][s] += m
        assert (seen == 1).all()
        goal = np.array(shares or totals) / sum(shares or totals) * 100
        for window in range(300):
            assert all(abs(mix[window][s] - goal[s]) < 3 for s in range(len(totals)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(docs, TOKENIZER).count() == 0
