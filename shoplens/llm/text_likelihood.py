"""How likely every text is under a language model learnt from part of the corpus.

Two things are learnt.  The counts of all words of all training documents say
how common each word is; this table has no limit and stays distributed.  A gated
recurrent model (``gated_model``) says how likely each of the frequent words,
and each kind of rare word, is after what came before.  A rare word then has the
part of its kind that its count gives it.

The recurrent model learns from every training document once.  A small round
comes first: its documents are dealt to learners that each read their part, and
their weights are averaged.  The round with all other documents starts from the
average.  Sums of weights are made in two steps and in small pieces, so no
task gathers the weights of all learners.

Every task gets the counts of the most frequent words.  Only words beyond those
are joined with the table of counts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm import gated_model
from shoplens.llm.gated_model import ENDINGS, TOKENS, WORDS, GatedModel
from shoplens.llm.rows import saved

#: Most frequent words whose counts every task gets.
KNOWN_WORDS = 200_000
#: The recurrent model learns from all parts of the training documents, in these rounds.
PARTS = 16
ROUNDS = ((0, 1), (1, PARTS))
#: Words that a learner reads in a round, on average.
LEARNER_WORDS = 1_000_000
#: Added to the count of every word, and of one unknown word.
SMOOTHING = 0.5
#: The end of a text, counted as a word.
END = b""
#: Bytes of text that a task handles together, and bytes at the end of a word by which rare ones share a token.
BLOCK_BYTES = 1 << 22
ENDING_BYTES = 3
#: Weights in one piece, and learners whose weights are added up together.
PIECE = 1 << 14
ADDED_TOGETHER = 500


def words_of(text: bytes) -> list[bytes]:
    """Words of a text in UTF-8, with A to Z in lower case, and its end."""
    return [*text.lower().split(), END]


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with their texts, about ``BLOCK_BYTES`` each."""
    for batch in batches:
        texts, size, start = [], 0, 0
        for i, text in enumerate(batch.column(column)):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > BLOCK_BYTES or i + 1 == len(batch):
                yield batch.slice(start, len(texts)), texts
                texts, size, start = [], 0, i + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _blocks(batches, 0):
        counts: Counter = Counter()
        for text in texts:
            counts.update(words_of(text))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


@dataclass
class Vocabulary:
    """Counts of the frequent words, in order, and what all words of each ending add up to."""

    words: list[bytes]
    counts: np.ndarray
    n: int
    different: int
    ending_counts: np.ndarray  # for each ending, occurrences and different words, own tokens included

    @cached_property
    def below(self) -> float:
        return self.n + SMOOTHING * (self.different + 1)

    @cached_property
    def place_of(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words)}

    @cached_property
    def tokens(self) -> np.ndarray:
        """Token of each frequent word: the first ones have their own."""
        return np.append(np.arange(min(WORDS, len(self.words))), [ending(word) for word in self.words[WORDS:]]).astype(np.int32)

    @cached_property
    def logs(self) -> np.ndarray:
        return np.log10((self.counts + SMOOTHING) / self.below)

    @cached_property
    def shares(self) -> np.ndarray:
        """Share of each token; the words of each ending include an unknown one."""
        own = self.counts[:WORDS]
        totals = self.ending_counts.astype(float)
        np.subtract.at(totals, [ending(word) - WORDS for word in self.words[:WORDS]], np.stack([own, np.ones_like(own)], axis=1))
        endings = totals[:, 0] + SMOOTHING * (totals[:, 1] + 1)
        return np.concatenate([own + SMOOTHING, np.zeros(WORDS - len(own)), endings]) / self.below

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token of each word, and its place among the frequent ones, -1 for others."""
        places = np.fromiter(map(self.place_of.get, words, repeat(-1)), np.int32, len(words))
        others = np.flatnonzero(places < 0)
        tokens = np.append(self.tokens, np.int32(0))[places]
        tokens[others] = [ending(words[i]) for i in others]
        return tokens, places


def ending(word: bytes) -> int:
    """Token that a rare word shares with others that end alike."""
    return WORDS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def count_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all words of ``texts.text`` (UTF-8): as a saved table (word, n), and the frequent ones as an object."""
    counts = saved(texts.select("text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    kind = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    by_ending = np.zeros((ENDINGS, 2), np.int64)
    for row in counts.groupBy(kind.alias("kind")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        by_ending[row.kind] = row.n, row.words
    frequent = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    n, different = map(int, by_ending.sum(axis=0))
    return counts, Vocabulary(frequent["word"].to_pylist(), frequent["n"].to_numpy(), n, different, by_ending)


def _add(pieces: pa.Table) -> pa.Table:
    """Average of the same piece of several learners, each weighted by the words that it read."""
    pieces = pieces.sort_by("learner")
    words = pieces["words"].to_numpy()
    total = sum(n * np.frombuffer(value.as_py(), np.float32).astype(float) for n, value in zip(words, pieces["weights"]))
    average = (total / words.sum()).astype(np.float32).tobytes()
    return pa.Table.from_pydict(
        {"piece": pieces["piece"][:1], "learner": pieces["learner"][:1], "words": [words.sum()], "weights": [average]},
        schema=pieces.schema,
    )


def in_rounds(texts: DataFrame) -> list[tuple[DataFrame, float]]:
    """The rows of ``texts`` (key, text) that each round learns from, and their expected share."""
    turn = F.pmod(F.xxhash64("key"), F.lit(PARTS))
    return [(texts.where((turn >= first) & (turn < end)), (end - first) / PARTS) for first, end in ROUNDS]


def learn(texts: DataFrame, vocabulary: Vocabulary) -> gated_model.Weights:
    """Weights of a recurrent model that has read all of ``texts`` (key, text)."""
    context = texts.sparkSession.sparkContext
    weights = gated_model.start(vocabulary.shares)
    order, shapes = list(weights), [value.shape for value in weights.values()]
    cuts = np.cumsum([value.size for value in weights.values()])
    schema = "piece int, learner int, words long, weights binary"
    for part, share in in_rounds(texts):
        shared = context.broadcast((vocabulary, weights))

        def read(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, weights = shared.value
            model, n = GatedModel(weights), 0
            for _, texts in _blocks(batches, 0):
                words = [words_of(text) for text in texts]
                tokens, _ = vocabulary.read([word for text in words for word in text])
                starts = np.zeros(len(tokens), bool)
                starts[np.cumsum([0, *map(len, words[:-1])])] = True
                model.learn(tokens, starts)
                n += len(tokens)
            if n:
                flat = np.concatenate([model.weights[name].ravel() for name in order])
                pieces = [flat[i : i + PIECE].tobytes() for i in range(0, len(flat), PIECE)]
                learner = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([learner] * len(pieces), pa.int32()),
                     pa.array([n] * len(pieces), pa.int64()), pa.array(pieces, pa.binary())],
                    ["piece", "learner", "words", "weights"],
                )

        learners = math.ceil(vocabulary.n * share / LEARNER_WORDS) or 1
        pieces = part.select("text").repartition(learners).mapInArrow(read, schema)
        together = F.call_function("div", F.col("learner"), F.lit(ADDED_TOGETHER))
        added = pieces.groupBy("piece", together).applyInArrow(_add, schema).groupBy("piece").applyInArrow(_add, schema)
        found = sorted(added.select("piece", "weights").collect())
        if found:
            flat = np.frombuffer(b"".join(bytes(row.weights) for row in found), np.float32)
            weights = {name: part.reshape(shape) for name, part, shape in zip(order, np.split(flat, cuts[:-1]), shapes)}
    return weights


def _scored(docs: DataFrame, vocabulary: Vocabulary, weights: gated_model.Weights) -> DataFrame:
    """``docs`` with sums over each text's words; those outside the frequent ones are listed in ``others``."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        model = GatedModel(weights)
        in_token = np.log10(vocabulary.shares[WORDS:])
        for part, texts in _blocks(batches, place):
            words = [words_of(text) for text in texts]
            sizes = np.array(list(map(len, words)))
            words = [word for text in words for word in text]
            tokens, places = vocabulary.read(words)
            first = np.cumsum(sizes) - sizes
            known = places >= 0
            logs = np.where(known, np.append(vocabulary.logs, 0)[places], 0)
            shared_token = tokens >= WORDS
            of_word = np.where(shared_token, logs - in_token[np.maximum(tokens - WORDS, 0)], 0)
            others = np.flatnonzero(~known)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(others, np.append(first, len(words))), pa.int32()), pa.array([words[i] for i in others], pa.binary())
            )
            values = [
                sizes, np.add.reduceat(known.astype(np.int64), first), np.add.reduceat(logs, first),
                model.score(tokens, sizes) / np.log(10) + np.add.reduceat(of_word, first),
            ]
            columns = [column for i, column in enumerate(part.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values), lists], names)

    schema = StructType([
        *docs.drop("text").schema,
        *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, others array<binary>"),
    ])
    names = schema.names
    return docs.mapInArrow(run, schema)


def text_likelihood(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probability (base 10) of every text: (key, n_tokens, n_known, train_tokens, base_score, score).

    ``training`` tells from which documents to learn.  Words are runs of
    characters other than ASCII white space, with A to Z in lower case, and a
    text's end counts as one more.  ``base_score`` goes by the counts of the
    words alone, ``score`` by the recurrent model too; ``n_known`` is the number
    of words that occur in the training documents.  A null text counts as an
    empty one, whose only word is its end.  Without training documents all words
    are equally unknown.  Rows with equal or null keys stay separate documents.
    """
    docs = docs.select(
        F.col(key).alias("key"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    learnt = docs.where("training").drop("training")
    counts, vocabulary = count_words(learnt)
    weights = learn(learnt, vocabulary)
    scored = saved(_scored(docs.drop("training"), vocabulary, weights).withColumn("id", F.monotonically_increasing_id()))
    others = (
        scored.select("id", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("id").agg(
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / F.lit(vocabulary.below))).alias("logs"), F.count("n").alias("known")
        )
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(others, "id", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n).cast("long").alias("train_tokens"), (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
