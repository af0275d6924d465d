"""Text operators: tokens, ASCII words, stop-word removal and word counts.

Each operator maps a DataFrame to a DataFrame and keeps the caller's other
columns (for example ``path`` and ``line_no``) so that results can be traced
back to their line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import DEFAULT_STOP_WORDS, ascii_word, ascii_words, split_tokens


def _others(df: DataFrame, *drop: str) -> list[str]:
    return [c for c in df.columns if c not in drop]


def tokenize(df: DataFrame, col: str = "text", out: str = "token") -> DataFrame:
    """One row per whitespace-separated token of ``col``.

    Separators are space, tab, LF, CR and form feed; tokens are never empty
    and a null or blank line gives no rows.  Other columns are carried along.
    """
    return df.select(*_others(df, col), F.explode(split_tokens(col)).alias(out))


def normalize_words(df: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Turn tokens into lower-case ASCII words; tokens without an ASCII letter drop."""
    word = ascii_word(col)
    return df.select(*_others(df, col), word.alias(out)).where(F.col(out) != "")


def remove_stop_words(
    df: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS, col: str = "word"
) -> DataFrame:
    """Drop rows whose ``col`` is one of ``stop_words`` (exact match).

    The list is folded into one hash-set predicate evaluated next to the
    scan, so no join or shuffle is involved.
    """
    words = sorted({w for w in stop_words if w is not None})
    return df.where(~F.col(col).isin(words))


def remove_listed_stop_words(
    df: DataFrame, stop_list: DataFrame, col: str = "word", stop_col: str = "word"
) -> DataFrame:
    """Drop rows whose ``col`` equals a non-null entry of the ``stop_list`` table.

    Entries are used as written: no trimming or case folding.  This is a left
    anti join on the distinct entries; Spark broadcasts the list only when its
    measured size is under the broadcast threshold and falls back to a
    shuffled join otherwise.
    """
    entries = (
        stop_list.select(F.col(stop_col).alias("_stop"))
        .where(F.col("_stop").isNotNull())
        .distinct()
    )
    return df.join(entries, F.col(col) == F.col("_stop"), "left_anti")


def words_of(lines: DataFrame, col: str = "text", stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``word``: the tokens of ``col`` as ASCII words, stop words removed.

    The same rows as ``remove_stop_words(normalize_words(tokenize(lines)))``
    with one regex pass per line instead of one per token; the stop-word
    test runs on the exploded column, so nothing is computed twice.
    """
    words = lines.select(*_others(lines, col), F.explode(ascii_words(col)).alias("word"))
    return remove_stop_words(words.where(F.col("word") != ""), stop_words)


def word_counts(words: DataFrame, col: str = "word") -> DataFrame:
    """``(word, n)``: occurrences of each distinct word.

    Counting is a partial aggregate before the shuffle and a final one after,
    so a very common word costs no more than a rare one.
    """
    return words.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
