"""Quality rules on repetition: how much of a text lies in repeated lines and repeated runs of words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.words import WORD

WORDS = re.compile(WORD)
SYMBOLS = "#*$%&|<>"

#: Least number of words, and most hundredths of them in repeated runs of three words.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Most of a text's word characters that may lie in repeated runs of n words, and in repeated lines.
MOST_IN_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_IN_LINES = 0.20

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "in_dup_lines double, in_dup_runs array<double>, base_failed boolean, kept boolean"
)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``n`` words that begins at one of ``starts``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + n, -1)
    return np.cumsum(edge)[:-1] > 0


def measure(text: str) -> tuple:
    """The measures and verdicts of one text, in the order of ``FIELDS``.

    Runs of words are compared by rolling hashes: the hash of n + 1 words
    comes from that of n words and the next word.  A longer run can only
    repeat where its beginning does, so each length looks at the places left
    by the one before it.
    """
    words = WORDS.findall(text)
    n, ids = len(words), {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, n)
    lengths = np.fromiter(map(len, words), np.int64, n)
    chars = int(lengths.sum())

    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, WORDS.findall(line)))
        elif WORDS.search(line):
            seen.add(line)

    starts, hashes, repeat_words = np.arange(n), codes * MIX, 0
    in_runs = []
    for length in range(2, max(MOST_IN_RUNS) + 1):
        inside = starts + length <= n
        starts, hashes = starts[inside], hashes[inside]
        mixed = (hashes ^ (hashes >> np.uint64(29))) * MIX
        hashes = mixed + codes[starts + length - 1] + np.uint64(1)
        again = _repeated(hashes)
        starts, hashes = starts[again], hashes[again]
        if length == 3:
            repeat_words = int(_covered(starts, 3, n).sum())
        if length in MOST_IN_RUNS:
            in_runs.append(float(lengths[_covered(starts, length, n)].sum() / max(chars, 1)) if len(starts) else 0.0)

    in_lines = dup_chars / max(chars, 1)
    failed = n < LEAST_WORDS or 100 * repeat_words > MOST_REPEATED * n
    good = in_lines <= MOST_IN_LINES and all(x <= most for x, most in zip(in_runs, MOST_IN_RUNS.values()))
    symbols = sum(map(text.count, SYMBOLS))
    return n, chars, symbols, dup_lines, repeat_words, in_lines, in_runs, failed, good and not failed


def repetition(text: Column) -> Column:
    """Struct of a text's measures of repetition and whether it should be kept.

    ``n_repeat_words`` counts the words in three-word runs found twice or
    more, ``in_dup_lines`` and ``in_dup_runs`` are shares of the characters in
    words.  A null text counts as empty, and an empty text is not kept.
    """
    names = [field.split()[0] for field in FIELDS.split(", ")]

    @F.pandas_udf(FIELDS)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text or "") for text in texts], columns=names)

    return measures(text)
