"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language_id, line_templates, merkle, minhash, mixing, secret_scan
from shoplens.llm import repeated_text as repeated_text_
from shoplens.llm.byte_bpe import Tokenizer
from shoplens.llm.repetition import repetition
from shoplens.llm.source_divergence import source_divergence
from shoplens.llm.text_likelihood import text_likelihood
from shoplens.llm.token_alignment import align_tokens
from shoplens.llm.words import n_words


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprint of every document and of an edited copy, and how near each is to its neighbour."""
    return merkle.compare_with_next(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        F.array_join("edited_at", ",").alias("edited_at"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes from every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("n_words"))
    return mixing.mix_sources(docs, F.col("n_words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode the ids again; digests of both."""
    tokens = Tokenizer(spark, rank_file()).round_trip(F.col("text"))
    docs = read(spark, tables_dir, "documents").select("doc_id", tokens.alias("found"))
    return docs.select(
        "doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed."""
    spans = secret_scan.find_secrets(spark, F.col("text"), rank_file())
    docs = read(spark, tables_dir, "documents").select("doc_id", spans.alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return docs.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.joined(base), 256).alias("base_sha256"),
        secret_scan.joined(F.col("found")).alias("spans"), count("random").alias("n_random"),
    )


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of repetition in every document and whether to keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", repetition(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept", "found.in_dup_lines", "found.in_dup_runs",
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from models that never saw a fifth of them."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    identifier = language_id.train(docs.where(~held_out))
    found = language_id.identify(spark, identifier, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.accepted"
    )


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    found = line_templates.drop_recurring_lines(read(spark, tables_dir, "documents").select("doc_id", "text", "source"), source="source")
    return found.select("doc.doc_id", F.col("kept").alias("text"), "n_dropped")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    found = repeated_text_.remove_repeated(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ, and in which terms."""
    return source_divergence(read(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read(spark, tables_dir, "documents"), *files).withColumnRenamed("groups", "groups_sha256")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models that never saw a fifth of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    found = text_likelihood(read(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
