"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) and works on what the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerpanel.llm import jaccard_join, language_id, packing, secret_scan, suffix_dedup
from powerpanel.llm.queries import tokenizer_file
from powerpanel.llm.storage import saved
from powerpanel.llm.wide_rows import without
from powerpanel.sources.tables import read_table


# Prose takes 2 to 4 bits for each byte in its own language, and random letters and digits about 6.
MOST_BITS = 5.0


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones teach, and name the language of the others.

    These are texts without a letter, null ones among them, and texts that cost over MOST_BITS for each byte in every
    language, such as encoded files. If no document is labelled, all texts with a letter stay.
    """
    rated = language_id.predict(docs, language_id.train(docs))
    known = rated.filter(F.col("text").rlike(r"\p{L}") & (F.col("bits").isNull() | (F.col("bits") <= MOST_BITS)))
    found = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document by doc_id of each group that shares 80 % of its five-word shingles."""
    more = jaccard_join.similar(docs, words=5, percent=80).filter("doc_id != component_id").select("doc_id")
    return without(docs, more, "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 200-byte strings that occur more than once, and drop documents that consist of them alone.

    A letter that a cut has split goes as a whole.
    """
    cleaned = suffix_dedup.remove_repeats(docs, 200).filter("n_removed = 0 or n_removed < n_bytes")
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    return with_text(cleaned, text).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and keys by a mark."""
    clean = secret_scan.redact(secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_samples(docs))))
    return with_text(clean, F.col("text")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens, with each source's share in every one."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text and its length in ``n_chars``."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
