"""Drop lines that recur across documents, found as templates of a fixed-depth tree.

Boilerplate is rarely repeated letter for letter: dates, counts and names
change.  As in a log parser, each line goes down a tree of fixed depth: first
by its number of tokens, then by its leading tokens, with numbers, addresses
and the like already written as ``*``.  A template's fixed tokens are about as
common in their leaf as the template itself, and the values of its fields are
rarer, however large the corpus.  So of each line, the most common tokens are
fixed, as many as a template needs, and so are those as common as the rarest
of them; the others become ``*`` too.  What remains is the line's template.

Any short sentence recurs if a corpus is large enough, so a template is judged by
the share of a source's documents that have it, and a fixed number of documents is
only the least.  Where it is boilerplate, its first document keeps it and all
others lose it.

Lines that are equal letter for letter need no template, so they are counted
as they are, however short.  A long passage is no coincidence, so its second
document already loses it.  Lines without a letter, such as brackets and
numbers, always stay.

Only lines in leaves that enough documents reach are looked at further, and
equal lines are counted together before anything is gathered by leaf.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import text_rows
from shoplens.operators.ranking import require_checkpoint_dir

#: Leading tokens that, with the number of tokens, lead to a leaf.
DEPTH = 3
#: Share of a source's documents, and least number of them, in which a template is boilerplate.
LEAST_SHARE = 0.005
LEAST_DOCS = 5
#: Tokens from which an equal line is dropped from its second document on.
LONG_TOKENS = 50
#: Shorter lines have no template.
LEAST_TOKENS = 5
#: Least share of a template's tokens that are fixed or masked, and least number of fixed ones.
LEAST_FIXED = 0.7
LEAST_WORDS = 2
#: Seed of Spark's ``xxhash64``.
SPARK_SEED = 42
VARIABLE = re.compile(r"[0-9@]")


def masked(line: str) -> list[str]:
    """Tokens of a line, with ``*`` for each that holds a digit or an @."""
    tokens = line.split()
    return [("*" if VARIABLE.search(t) else t) for t in tokens] if VARIABLE.search(line) else tokens


def document_key(docs: DataFrame, key: str, source: str | None) -> Column:
    """A document's key together with its source, as a number that is never 0."""
    of = F.abs(F.xxhash64(F.col(source))) if source else F.lit(1).cast("long")
    return F.struct(F.col(key).alias("key"), F.when(of == 0, 1).otherwise(of).alias("source"))


def recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = DEPTH, least_docs: int = LEAST_DOCS,
    least_tokens: int = LEAST_TOKENS, least_fixed: float = LEAST_FIXED, least_share: float = LEAST_SHARE,
    source: str | None = None,
) -> DataFrame:
    """Lines that each document should lose: (key, lost), their hashes, a row per document with any.

    ``key`` is that of ``document_key``.

    A line of fewer than ``least_tokens`` tokens is dropped only where it is equal letter for letter.
    ``source`` names the column with each document's source; without it all count as one.
    """
    require_checkpoint_dir(docs)
    docs = docs.select(document_key(docs, key, source).alias("key"), F.col(text).alias("text"))

    def parse(value: str) -> tuple[list[str], list[str], list[str]]:
        raw = [line for line in dict.fromkeys(value.split("\n")) if len(line) >= 2 * least_tokens - 1]
        found = [(line, tokens) for line in raw if len(tokens := masked(line)) >= least_tokens]
        leaves = [" ".join([str(len(tokens)), *tokens[:depth]]) for _, tokens in found]
        return leaves, [" ".join(tokens) for _, tokens in found], [line for line, _ in found]

    lines = text_rows(docs, "key", "text", {"leaf": "string", "line": "string", "raw": "string"}, parse).select(
        "key", F.xxhash64("leaf").alias("leaf"), "line", F.xxhash64("line").alias("hash"), F.xxhash64("raw").alias("raw")
    )
    leaves = lines.groupBy("leaf").count().where(F.col("count") >= least_docs).select("leaf")
    shared = lines.join(leaves, "leaf", "left_semi").checkpoint()
    tokens = shared.groupBy("leaf", "hash", "line").count().select(
        "leaf", "hash", "count", F.posexplode(F.split("line", " ")).alias("at", "token")
    )
    common = (
        tokens.where(F.col("token") != "*").groupBy("leaf", "at", "token").agg(F.sum("count").alias("docs"))
        .where(F.col("docs") >= least_docs)
    )
    templates = (
        tokens.join(common, ["leaf", "at", "token"], "left")
        .groupBy("leaf", "hash")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("docs").isNotNull(), F.struct("docs", "at", "token"))), asc=False).alias("parts"),
            F.greatest(
                F.ceil(least_fixed * F.count(F.lit(1))) - F.count_if(F.col("token") == "*"), F.lit(LEAST_WORDS)
            ).cast("int").alias("needed"),
        )
        .where(F.size("parts") >= F.col("needed"))
        .withColumn("least", F.element_at("parts", F.col("needed"))["docs"])
        .withColumn("fixed", F.filter("parts", lambda part: part["docs"] >= F.col("least")))
        .select("hash", F.xxhash64("leaf", F.array_sort(F.transform("fixed", lambda part: F.struct(part["at"], part["token"])))).alias("template"))
    )
    equal = (
        docs.select("key", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
        .where(F.col("line").rlike(r"\p{L}"))
        .select("key", F.xxhash64("line").alias("raw"), (F.regexp_count("line", F.lit(r"\S++")) >= LONG_TOKENS).alias("long"))
    )
    found = shared.select("key", "hash", "raw").join(templates, "hash").select("key", "raw", "template", F.lit(False).alias("long")).union(
        equal.select("key", "raw", F.col("raw").alias("template"), "long")
    )
    found = found.withColumn("source", F.when(F.col("long"), F.lit(0)).otherwise(F.col("key.source"))).drop("long")
    sizes = docs.groupBy("key.source").agg(F.ceil(F.count(F.lit(1)) * F.lit(least_share)).alias("share"))
    counts = (
        found.select("template", "source", "key").distinct()
        .groupBy("template", "source").agg(F.count(F.lit(1)).alias("docs"), F.min("key").alias("first"))
        .where(F.col("docs") >= F.when(F.col("source") == 0, 2).otherwise(least_docs))
        .join(sizes, "source", "left").where((F.col("source") == 0) | (F.col("docs") >= F.col("share")))
        .select("template", "source", F.min("first").over(Window.partitionBy("template")).alias("first"))
    )
    return (
        found.join(counts, ["template", "source"])
        .where(~F.col("key").eqNullSafe(F.col("first")))
        .groupBy("key").agg(F.collect_set("raw").alias("lost"))
    )


def _without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
    """Texts without the lines whose hashes are listed."""
    out = []
    for text, hashes in zip(texts, lost):
        if text is None or hashes is None:
            out.append((None, 0))
            continue
        gone, lines = set(np.asarray(hashes).view(np.uint64).tolist()), text.split("\n")
        kept = [line for line in lines if xxhash.xxh64_intdigest(line.encode(), SPARK_SEED) not in gone]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["kept", "n_dropped"])


def drop_recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str | None = None, **tree
) -> DataFrame:
    """Documents without the lines that recur across documents.

    Returns one row per row of ``docs``: ``doc`` (the row itself as a struct),
    ``kept`` (its text without these lines) and ``n_dropped``.  The document
    with the smallest key keeps its copy of a template.  A null text stays
    null; rows with equal keys and sources are treated as one document.
    """
    lost = recurring_lines(docs, key, text, source=source, **tree).select(F.col("key").alias("of"), "lost")
    rows = docs.select(F.struct("*").alias("doc"), document_key(docs, key, source).alias("key"), F.col(text).alias("text"))
    rows = rows.join(lost, F.col("key").eqNullSafe(F.col("of")), "left")
    without = F.pandas_udf(_without, "kept string, n_dropped long")
    found = rows.select("doc", "text", "lost", without(F.when(F.col("lost").isNotNull(), F.col("text")), "lost").alias("found"))
    return found.select(
        "doc", F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.col("found.kept")).alias("kept"), F.col("found.n_dropped").alias("n_dropped")
    )
