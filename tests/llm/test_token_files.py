"""Simple-8b round trips and token-id files in document order."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from powerpanel.llm.token_files import pack_values, read_token_files, unpack_values, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Texts made up for the test.
TEXTS = ["Plain WORDS here", "", None, "two  spaces ́x", "é à ñ", "x<|endoftext|> y", "word " * 900, "x BİLGİ.",
         "x \u0917\u095c. x \u09b8\u09ae\u09df.", "it's 1234", "it's 1234"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300),
       st.integers(1, 9))
def test_values_come_back(values, times):
    values = np.array(values * times, dtype=np.uint64)
    assert (unpack_values(*pack_values(values), len(values)) == values).all()


def test_long_runs_take_few_words():
    assert len(pack_values(np.zeros(60_000))[0]) < 1100


def test_files_hold_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(100 * (len(TEXTS) - i), t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, end_id=1)
    rows, own, start = read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), Tokenizer.from_file(TOKENIZER), 0
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = own.encode(TEXTS[len(TEXTS) - r["doc_id"] // 100] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER, end_id=1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
