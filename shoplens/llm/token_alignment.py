"""Align the tokens of two tokenizers, and count which tokens stand for each other.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, a group ends; tokens in one group are linked.  How many documents link a
pair of ids shows which token of one vocabulary is the usual counterpart of a
token of the other, for instance to carry embeddings over.

Tokenizing is the expensive part, so documents are first brought together by
their whole text.  Each distinct text is tokenized and aligned once, and its
links count as often as the text occurs.  What was measured is then joined back
to the documents; a text with very many copies is spread over several tasks.

To look up the counts of a text's own links, the most frequent pairs, which make
up most links, are sent to all tasks as one table of bounded size.  The others
are joined, and by then no pair is left that a large part of all texts has.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.byte_bpe import SPLIT
from shoplens.llm.rows import saved

#: Most frequent pairs whose counts every task gets.
FREQUENT_PAIRS = 1 << 19
#: Tasks over which the copies of one text are spread.
SPREAD = 64
#: Characters that are tokenized together.
BLOCK_CHARS = 1 << 20
#: Groups with more links are reduced to their different ids first.
LARGE_GROUP = 4096

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_letters() -> dict[str, int]:
    """Bytes by the letters that stand for them in a byte-level vocabulary: printable ones are themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """The byte-level BPE vocabulary in the text of a ``tokenizers`` file; ids are merge ranks."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        special = {token["id"] for token in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if rank not in special
        }
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, file: bytes) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Alignment:
    """Alignment of some texts: an entry per text, and the different pairs of each with their number of links."""

    measures: dict[str, np.ndarray]
    groups: list[str]
    pairs: np.ndarray
    times: np.ndarray
    first: np.ndarray  # place of each text's first pair, and the end


def _by_token(tokens: list[bytes], after: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, their lengths, and their ids as text, followed by a comma or by ``after``."""
    values = np.empty(len(tokens), object)
    values[:] = tokens
    names = np.array([f"{i}{end}" for i in range(len(tokens)) for end in (",", after)], object)
    return values, np.array(list(map(len, tokens)), np.int64), names


class Aligner:
    """Two tokenizers, A and B.  The pair of ids (a, b) is the number ``a * size + b``."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        self.tokenizers = ByteLevel(byte_level), Pieces(pieces)
        self.a, self.b = (_by_token(t.tokens, end) for t, end in zip(self.tokenizers, "|;"))
        self.size = len(self.tokenizers[1].tokens)

    def _ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both for each text; none where either does not give back a space and the text."""
        both = [[np.array(ids, np.int64) for ids in tokenizer.encode(texts)] for tokenizer in self.tokenizers]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join(table[0][ids[i]]) != whole for table, ids in zip((self.a, self.b), both)):
                both[0][i] = both[1][i] = none
        return both[0], both[1]

    def align(self, texts: list[str]) -> Alignment:
        lists_a, lists_b = self._ids(texts)
        n_a, n_b = (np.array(list(map(len, lists)), np.int64) for lists in (lists_a, lists_b))
        a, b = np.concatenate([*lists_a, []]).astype(np.int64), np.concatenate([*lists_b, []]).astype(np.int64)
        ends_a, ends_b = np.cumsum(self.a[1][a]), np.cumsum(self.b[1][b])

        # A group ends where tokens of both end.
        ended = np.zeros((2, 1 + (int(ends_a[-1]) if len(a) else 0)), bool)
        ended[0, ends_a] = ended[1, ends_b] = True
        last_a, last_b = ended[1, ends_a], ended[0, ends_b]
        of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(of_a), np.bincount(of_b)
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        text_of = text_of_a[last_a]
        links = size_a * size_b
        measures = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of, minlength=len(texts)),
            "n_links": np.bincount(text_of, links, len(texts)).astype(np.int64),
        }

        # Written out, a group has its tokens of A, then those of B.
        names = np.empty(len(a) + len(b), object)
        start_b, end_a = np.cumsum(size_b) - size_b, np.cumsum(size_a)
        names[np.arange(len(a)) + start_b[of_a]] = self.a[2][2 * a + last_a]
        names[np.arange(len(b)) + end_a[of_b]] = self.b[2][2 * b + last_b]
        cuts = np.append(0, np.cumsum(n_a + n_b))
        names = names.tolist()
        groups = ["".join(names[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:])]

        # Links of the small groups, one by one; keys are ordered by text and then by pair.
        per_text = len(self.a[1]) * self.size
        small = np.where(links <= LARGE_GROUP, size_b, 0)[of_a]
        at_a = np.repeat(np.arange(len(a)), small)
        at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(small) - small, small) + start_b[of_a[at_a]]
        keys, times = np.unique(text_of_a[at_a] * per_text + a[at_a] * self.size + b[at_b], return_counts=True)
        large = np.flatnonzero(links > LARGE_GROUP)
        if len(large):
            found = [(keys, times)]
            for g in large:
                ids_a, times_a = np.unique(a[end_a[g] - size_a[g] : end_a[g]], return_counts=True)
                ids_b, times_b = np.unique(b[start_b[g] : start_b[g] + size_b[g]], return_counts=True)
                found.append((
                    np.add.outer(text_of[g] * per_text + ids_a * self.size, ids_b).ravel(), np.outer(times_a, times_b).ravel()
                ))
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            times = np.bincount(place, np.concatenate([t for _, t in found])).astype(np.int64)
        first = np.searchsorted(keys, np.arange(len(texts) + 1) * per_text)
        return Alignment(measures, groups, keys % per_text, times, first)


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def digest(groups: str) -> str:
    """SHA-256 of a text's written groups; empty for a text without tokens."""
    return sha256(groups.encode()).hexdigest() if groups else ""


def _lists(first: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def align_texts(
    texts: DataFrame, byte_level_file: str, piece_file: str, written: Callable[[str], str] = digest
) -> DataFrame:
    """Tokenize and align each row's ``text``.

    Instead of ``text`` the result has the numbers of tokens, groups and links,
    ``groups`` (what ``written`` makes of ``a1,a2|b1;a3|b2,b3``: the ids of A
    and B in each group), ``pairs`` (the different linked pairs) and ``times``
    (the links of each).  Other columns stay.
    """
    context = texts.sparkSession.sparkContext
    files = context.broadcast((Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()))
    others = [name for name in texts.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            values = batch.column(0)
            sizes = np.append(0, np.cumsum(pc.utf8_length(values).to_numpy()))
            blocks = sizes[:-1] // BLOCK_CHARS
            starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
            for start, end in zip(starts, [*starts[1:], len(values)]):
                found = aligner.align(values[int(start) : int(end)].to_pylist())
                part = batch.slice(int(start), int(end - start))
                columns = [
                    *part.columns[1:], *(pa.array(found.measures[name], pa.int64()) for name in MEASURES),
                    pa.array(map(written, found.groups), pa.string()),
                    _lists(found.first, found.pairs, pa.int64()), _lists(found.first, found.times, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*others, *MEASURES, "groups", "pairs", "times"])

    kinds = ", ".join([*(f"{name} long" for name in MEASURES), "groups string, pairs array<long>, times array<int>"])
    schema = StructType([*texts.select(others).schema, *StructType.fromDDL(kinds)])
    return texts.select("text", *others).mapInArrow(run, schema)


def linked_pairs(aligned: DataFrame, size: int) -> DataFrame:
    """Pairs linked anywhere: (pair, docs, best), with ``best`` true for the most frequent ones of their A id.

    ``aligned`` has the number of ``copies`` of each text, and ``size`` is the number of ids of B.
    """
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("docs"))
    same_a = Window.partitionBy(F.call_function("div", F.col("pair"), F.lit(size)))
    return counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(same_a)).alias("best"))


def _frequent(aligned: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """For each text (id), the sums over its links with one of the ``most`` most frequent pairs, and its other pairs."""
    top = pairs.orderBy(F.desc("docs")).limit(most).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast([top[name].to_numpy() for name in ("pair", "docs", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = table.value
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            of = np.repeat(np.arange(len(batch)), sizes)
            pairs, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            at = np.searchsorted(known, pairs)
            hit = np.append(known, -1)[at] == pairs
            of_hit, at_hit, times_hit = of[hit], at[hit], times[hit].astype(np.int64)
            first = np.append(0, np.cumsum(np.bincount(of[~hit], minlength=len(batch))))
            sums = []
            for values in (docs[at_hit] * times_hit, best[at_hit] * times_hit):
                before = np.append(0, np.cumsum(values))
                ends = np.searchsorted(of_hit, np.arange(len(batch) + 1))
                sums.append(pa.array(np.diff(before[ends]), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *sums, _lists(first, pairs[~hit], pa.int64()), _lists(first, times[~hit], pa.int32())],
                ["id", "count_sum", "n_best", "pairs", "times"],
            )

    return aligned.select("id", "pairs", "times").mapInArrow(
        run, "id long, count_sum long, n_best long, pairs array<long>, times array<int>"
    )


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
    written: Callable[[str], str] = digest, frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Measures of the alignment of each document's tokens, one row per row of ``docs``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and
    links.  ``count_sum`` adds up, over its links, how many documents link the
    same pair of ids, and ``n_best`` is the number of links whose pair is the
    most frequent one of its A id, ties included.  ``groups`` is what
    ``written`` makes of the groups, by default a digest: written out they take
    several times the room of the texts.

    A null or empty text, and one that a tokenizer changes, has no tokens: all
    numbers are 0 and ``groups`` is empty.  Rows with equal or null keys stay
    separate documents.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64("key"), F.lit(SPREAD)).cast("int")
    texts = docs.where(F.col("text") != "").groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part)).alias("parts")
    )
    size = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    texts = texts.select("*", F.unhex(F.sha2("text", 256)).alias("sha"))
    aligned = saved(
        align_texts(texts, byte_level_file, piece_file, written).withColumn("id", F.monotonically_increasing_id())
    )
    pairs = saved(linked_pairs(aligned, size))

    sums = saved(_frequent(aligned, pairs, frequent_pairs))
    others = (
        sums.select("id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("id", "link.*")
        .join(pairs, F.col("pairs") == F.col("pair"))
        .groupBy("id").agg(
            F.sum(F.col("docs") * F.col("times")).alias("more_sum"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        )
    )
    more = {"count_sum": "more_sum", "n_best": "more_best"}
    measured = (
        aligned.select("id", "sha", "parts", *MEASURES, "groups")
        .join(sums.select("id", *more), "id").join(others, "id", "left")
        .select("sha", *MEASURES, "groups", *[(F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a) for a, b in more.items()],
                F.explode(F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda i: F.getbit("parts", i) == 1)).alias("part"))
    )
    found = docs.select("key", F.unhex(F.sha2("text", 256)).alias("sha"), part.alias("part")).join(measured, ["sha", "part"], "left")
    return found.select(
        F.col("key").alias(key), *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in (*MEASURES, *more)],
        F.coalesce("groups", F.lit("")).alias("groups"),
    )
