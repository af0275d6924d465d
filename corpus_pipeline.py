"""Prepare a corpus of documents for language-model training, stage by stage.

Documents in no known language go, lines that recur across documents go, one
document of each group of near copies stays, sources are mixed to target
weights, and the texts are encoded.  ``run`` writes each stage's result as
Parquet in the session's checkpoint folder, where every executor can read it,
and the next stage starts from those files.

Texts go to Python in small batches.  With Spark's usual 10,000 rows, a batch of
long texts takes much of an executor's memory, in the JVM and again in every
Python process.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language_id, line_templates, minhash, mixing
from shoplens.llm.byte_bpe import Tokenizer
from shoplens.llm.queries import rank_file
from shoplens.llm.words import n_words

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Spark's setting for the rows in a batch, and the most that a stage hands to Python together.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def in_small_batches(stage: Stage) -> Stage:
    """The stage with at most ``BATCH_ROWS`` rows in a batch.

    Its result is computed only when it is written, so the session keeps the setting.
    """

    @wraps(stage)
    def with_setting(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:  # 0 and less mean no limit
            spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)

    return with_setting


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text fits the model of a language; the models learn from the documents' own labels."""
    identifier = language_id.train(docs)
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(spark, identifier, F.col("text")).alias("found"))
    return found.where("found.accepted").select("doc.*")


@in_small_batches
def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that had nothing else go, others keep an up-to-date ``n_chars``."""
    found = line_templates.drop_recurring_lines(docs, source="source").where((F.col("n_dropped") == 0) | F.col("kept").rlike(r"\S"))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


@in_small_batches
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest ``doc_id``; of equal rows one."""
    name = F.struct(F.col("doc_id"), F.xxhash64("text").alias("version"))
    groups = minhash.near_duplicates(docs.select(name.alias("name"), "text"), key="name")
    kept = groups.where("kept").select("name").distinct()
    rows = docs.select(F.struct("*").alias("doc"), name.alias("name"))
    return rows.join(kept, "name", "left_semi").dropDuplicates(["name"]).select("doc.*")


@in_small_batches
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to twice."""
    mix = mixing.mix_sources(docs, n_words(F.col("text")))
    turns = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix.where("copies > 0").select("doc", turns.alias("turn")).select("doc.*")


@in_small_batches
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text again."""
    found = docs.select("doc_id", "lang", "source", "text", Tokenizer(spark, rank_file()).round_trip(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "lang", "source", F.col("found.ids").alias("ids"), F.size("found.ids").alias("n_tokens"),
        (F.col("found.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"),
    )


STAGES = [
    ("language", known_languages),
    ("lines", without_recurring_lines),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the encoded texts."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = f"{folder}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    usual = spark.conf.get(BATCH_SETTING)
    try:
        for place, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
            docs = spark.read.parquet(f"{folder}/{place}")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
