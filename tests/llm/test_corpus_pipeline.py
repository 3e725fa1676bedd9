"""Each stage's decisions, followed through to the packed sequences."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

rng = random.Random(2)


def sentence(n):
    return " ".join(rng.choice(["water", "thought", "house", "which", "under", "seven", "light", "stone"]) + str(rng.randrange(900))
                    for _ in range(n))


def test_decisions_take_effect(spark, tmp_path):
    # Made-up documents, among them a made-up credential.
    passage, copy, own = sentence(60), sentence(80), [sentence(40), sentence(40)]
    texts = [sentence(50), copy, copy + " more", "123 456 $$$", None, own[0] + " | " + passage, own[1] + " | " + passage,
             "see token = \"0123456789abcdef0123456789abcdef\" there", sentence(30)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    ids = {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    kept = {i: tokenizer.decode([int.from_bytes(x[k:k + 4], "little") for k in range(0, len(x) - 4, 4)]) for i, x in ids.items()}
    assert kept == {0: texts[0], 1: copy, 5: own[0], 6: own[1], 7: "see [secret]\" there", 8: texts[8]}


def test_languages_are_named_and_encoded_files_go(spark):
    # Made-up texts; the last one stands for an encoded file.
    encoded = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(3000))
    texts = ["the water under the house", "das Wasser unter dem Haus", "the light in the house", "das Licht in dem Haus", "1 + 1 = 2", "", None, encoded]
    rows = [(i, text, lang, "s") for i, (text, lang) in enumerate(zip(texts, ["en", "de"] + [None] * 6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {0: "en", 1: "de", 2: "en", 3: "de"}
    unlabelled = corpus_pipeline.keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r["doc_id"]: r["lang"] for r in unlabelled.collect()} == dict.fromkeys([0, 1, 2, 3, 7])
