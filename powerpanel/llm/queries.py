"""Corpus jobs over a folder of input tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerpanel.llm import (bpe, decontaminate, embedding_dedup, jaccard_join, language_id, license_scan, nearest, packing,
                            secret_scan, source_divergence, suffix_dedup, token_files)
from powerpanel.session import new_run_folder
from powerpanel.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, with digests of the ids and of the decoded text."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back, with a checksum of each document's ids."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), 1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts and a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_samples(docs)))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents, one row for each document and license."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def held_out_fold() -> Column:
    """True for a fixed quarter of the documents, which language models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents by their whole text, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(held_out_fold(), F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the component of those that share 90 % of their three-word shingles."""
    return jaccard_join.similar(read_table(spark, folder, "documents"), words=3, percent=90)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links and component at a cosine of 0.9."""
    return embedding_dedup.link(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.filter("vec_id % 20 = 0"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 200-byte strings that occur more than once, as counts and a digest of the rest."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with how many of their words stand in runs of ten that also stand in a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find(docs, read_table(spark, folder, "benchmark"), least=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and the terms most typical of each source."""
    return source_divergence.audit(read_table(spark, folder, "documents"))
