"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its words' letters: the probability of a
character given up to three before it, with a word's start and end as
characters of their own.  A text belongs to the language whose model needs
the fewest bits per character for it.  If even that model needs clearly more
than it does for texts of its own language, the text is rejected.  Labelled
documents that the models did not learn from say how much is clearly more.

A model is a sorted array of n-gram hashes with a value for each.  Texts are
scored by their distinct words, so common words cost one look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of letters; combining marks stay with them, but make no word alone.
LETTERS = r"\p{M}*+\p{L}[\p{L}\p{M}]*+"
WORD = regex.compile(LETTERS)
START, END = "\x02", "\x03"
ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Expected number of documents per language that a model learns from.
TRAINING_DOCS = 4000
#: Standard errors that a text's bits per character may lie above what is usual for its language and length.
USUAL_ERRORS = 6.0
#: Share of a language's training documents that its model does not learn from; they set the limit for rejection.
KEPT_OUT = 0.1
#: Part of these documents that need fewer bits than a language's limit, and bits per character added to it.
ACCEPTED = 0.99
SPARE_BITS = 1.0
#: Distinct words whose scores a task keeps.
KEPT_WORDS = 200_000
#: New words that are scored together.
WORDS_TOGETHER = 10_000


def _hashes(grams: np.ndarray) -> np.ndarray:
    """64-bit hashes of rows of code points."""
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _rows(grams: list[str]) -> np.ndarray:
    return np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(len(grams), -1)


@dataclass
class Table:
    """Values by hash, in a sorted array."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(grams: np.ndarray, values: np.ndarray) -> Table:
        keys, first = np.unique(_hashes(grams), return_index=True)
        return Table(keys, values[first])

    def get(self, grams: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(grams), missing)
        hashes = _hashes(grams)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.values[at], missing)


class KneserNey:
    """Character model of one language, from the counts of its n-grams of length ``ORDER``."""

    def __init__(self, grams: list[str], counts: np.ndarray) -> None:
        rows, counts = _rows(grams), counts.astype(float)
        self.discounted: list[Table] = []  # per length: what is left of an n-gram's share after the discount
        self.spare: list[Table] = []  # per length: the share that its context leaves to shorter ones
        for length in range(ORDER, 0, -1):
            contexts, place = np.unique(rows[:, :-1], axis=0, return_inverse=True)
            place = place.ravel()
            total = np.bincount(place, counts)
            left = np.maximum(counts - DISCOUNT, 0) / total[place]
            self.discounted.insert(0, Table.of(rows, left))
            self.spare.insert(0, Table.of(contexts, 1 - np.bincount(place, left)))
            if length > 1:  # shorter n-grams count the different characters seen before them
                rows, counts = np.unique(rows[:, 1:], axis=0, return_counts=True)
                counts = counts.astype(float)
        self.uniform = 1 / (2 * len(rows) + 1)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each n-gram's last character takes after the others."""
        p = np.full(len(grams), self.uniform)
        for length in range(1, ORDER + 1):
            part = grams[:, ORDER - length :]
            p = self.discounted[length - 1].get(part, 0.0) + self.spare[length - 1].get(part[:, :-1], 1.0) * p
        return -np.log2(p)


def padded(word: str) -> str:
    return START * (ORDER - 1) + word + END


class Identifier:
    """Scores texts with the models of all languages."""

    def __init__(self, counts: dict[str, tuple[list[str], np.ndarray]]) -> None:
        self.languages = sorted(counts)
        self.models = [KneserNey(*counts[language]) for language in self.languages]
        self.usual = np.zeros((len(self.models), 2))  # mean and deviation of a language's bits per character
        for i, (language, model) in enumerate(zip(self.languages, self.models)):
            grams, n = counts[language]
            bits = model.bits(_rows(grams))
            mean = np.average(bits, weights=n)
            self.usual[i] = mean, np.sqrt(np.average((bits - mean) ** 2, weights=n))
        self.limits = np.full(len(self.models), SPARE_BITS)  # bits beyond the usual at which a text is rejected
        self.forget()

    def forget(self) -> None:
        """Start with no scored words."""
        self.place_of: dict[str, int] = {}
        self.bits = np.zeros((0, len(self.models)))

    def _learn(self, words: list[str]) -> None:
        texts = [padded(word) for word in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        inside = np.ones(len(points), bool)
        for back in range(1, ORDER):
            inside[ends - back] = False  # n-grams that would run into the next word
        windows = np.lib.stride_tricks.sliding_window_view(np.append(points, [0] * (ORDER - 1)), ORDER)[inside]
        _, first, place = np.unique(_hashes(windows), return_index=True, return_inverse=True)
        grams = windows[first]
        word_of = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        bits = np.stack(
            [np.bincount(word_of, model.bits(grams)[place], len(words)) for model in self.models], axis=1
        )
        self.place_of.update(zip(words, range(len(self.place_of), len(self.place_of) + len(words))))
        self.bits = np.concatenate([self.bits, bits])

    def identify(self, texts: list[str]) -> list[tuple[str, float, float, bool]]:
        """Language, score, bits per character and acceptance of each text."""
        return [found[:4] for found in self.measure(texts)]

    def measure(self, texts: list[str]) -> list[tuple[str, float, float, bool, float]]:
        """As ``identify``, with the bits per character beyond what is usual."""
        split = [WORD.findall(text.lower()) for text in texts]
        if len(self.place_of) > KEPT_WORDS:
            self.forget()
        new = list({w for words in split for w in words if w not in self.place_of})
        if self.languages:
            for start in range(0, len(new), WORDS_TOGETHER):
                self._learn(new[start : start + WORDS_TOGETHER])
        out = []
        for words in split:
            if not words or not self.languages:
                out.append((UNKNOWN, 0.0, None, False, None))
                continue
            n = sum(map(len, words)) + len(words)
            bits = self.bits[[self.place_of[w] for w in words]].sum(axis=0) / n
            best = int(bits.argmin())
            mean, deviation = self.usual[best]
            # Odds against the other languages, by the difference over a few words.
            score = 1 / np.exp2(-20 * (bits - bits[best])).sum()
            beyond = bits[best] - mean - USUAL_ERRORS * deviation / np.sqrt(n)
            out.append((self.languages[best], float(score), float(bits[best]), bool(beyond <= self.limits[best]), float(beyond)))
        return out


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = TRAINING_DOCS) -> Identifier:
    """Learn from the whole texts of about ``per_language`` documents of each language, or of all if there are fewer.

    Hashes of their keys decide which documents these are.  Words
    and then n-grams are counted across the cluster; only the n-gram counts,
    whose number the sample bounds, come to the driver.  Rows without a text
    or a language are left out, and the few languages' sizes are sent to all tasks; without any row nothing is learnt, and every
    text is then rejected as ``und``.

    A tenth of these documents is kept out of the models.  How unusual they are
    to the model of their own language sets the limit at which it rejects texts.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("order"))
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = docs.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    place = F.pmod("order", F.lit(1 << 30)) / F.lit(float(1 << 30)) / F.least("share", F.lit(1.0))
    chosen = docs.join(F.broadcast(sizes), "lang").withColumn("place", place)
    sample = chosen.where((F.col("place") >= KEPT_OUT) & (F.col("place") < 1))
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
        .groupBy("lang", "word").count()
    )
    whole = F.concat(F.lit(START * (ORDER - 1)), F.col("word"), F.lit(END))
    starts = F.sequence(F.lit(1), F.length("word") + 1)
    grams = (
        words.select("lang", "count", F.explode(F.transform(starts, lambda i: whole.substr(i, F.lit(ORDER)))).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        .toPandas().sort_values(["lang", "gram"])
    )
    identifier = Identifier({
        name: (list(part["gram"]), part["count"].to_numpy()) for name, part in grams.groupby("lang")
    })
    kept_out = chosen.where(F.col("place") < KEPT_OUT).select("lang", identify(docs.sparkSession, identifier, F.col("text")).alias("found"))
    # A filter on what was found would make Spark identify each text twice.
    beyond = F.when(F.col("found.lang") == F.col("lang"), F.col("found.beyond"))
    for row in kept_out.groupBy("lang").agg(F.percentile_approx(beyond, ACCEPTED).alias("beyond")).collect():  # one row per language
        if row.lang in identifier.languages:
            identifier.limits[identifier.languages.index(row.lang)] += max(row.beyond or 0.0, 0.0)
    return identifier


def identify(spark: SparkSession, identifier: Identifier, text: Column) -> Column:
    """Struct (lang, score, bits, accepted, beyond) of the language of a text.

    ``score`` is near 1 when no other language comes close, and ``beyond`` says
    how many bits per character a text takes above what is usual.  A text that is
    null or has no letter has the language ``und``, score 0, and is rejected.
    """
    shared = spark.sparkContext.broadcast(identifier)

    @F.pandas_udf("lang string, score double, bits double, accepted boolean, beyond double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = shared.value
        try:
            for texts in batches:
                for start in range(0, len(texts), 500):
                    part = [text or "" for text in texts[start : start + 500]]
                    yield pd.DataFrame(identifier.measure(part), columns=["lang", "score", "bits", "accepted", "beyond"])
        finally:
            identifier.forget()  # Spark keeps the process for other work

    return languages(text)
