"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern, and every distinct piece that is not itself in
the vocabulary is merged on its own: again and again its leftmost pair of
tokens with the lowest rank becomes one token.  The pieces of a batch are
merged together.  They lie as rows of padded numpy matrices, one matrix per
range of lengths, and each round merges one pair in every row, looks up the
ranks of the two pairs that this has made, closes the gaps and takes out
finished rows.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of more bytes are merged with a heap; a matrix would need one round per byte.
MATRIX_BYTES = 256
#: Distinct pieces whose ids are kept between batches.
KEPT_PIECES = 200_000
NONE = np.int32(2**31 - 1)


class PairTable:
    """Ranks of token pairs in an open-addressed hash table."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        self.probes = 0
        while len(pairs):
            slots = self._slots(pairs, self.probes)
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]] = pairs[placed]
            self.ranks[slots[placed]] = ranks[placed]
            pairs, ranks = np.delete(pairs, placed), np.delete(ranks, placed)
            self.probes += 1

    def _slots(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it is not in the table or a side is padding (-1)."""
        pairs = (left.astype(np.int64) << 32) | right.astype(np.int64)
        out = np.full(pairs.shape, NONE, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        for probe in range(self.probes):
            slots = self._slots(pairs[todo], probe)
            keys = self.keys[slots]
            hit = keys == pairs[todo]
            out[todo[hit]] = self.ranks[slots[hit]]
            todo = todo[~hit & (keys != -1)]
            if not len(todo):
                break
        return out


class ByteBPE:
    """A vocabulary of byte strings with ranks, given as the text of a rank file (base64 and rank per line)."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = np.empty(max(self.rank_of.values()) + 1, object)
        self.tokens[:] = b""
        for token, rank in self.rank_of.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int32)
        pairs, ranks = [], []
        for token, rank in self.rank_of.items():
            for cut in range(1, len(token)):
                left, right = self.rank_of.get(token[:cut]), self.rank_of.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    ranks.append(rank)
        self.pairs = PairTable(np.array(pairs, np.int64), np.array(ranks, np.int32))
        self.split = regex.compile(SPLIT)
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces: their places, and the ids of all of them in one array with each one's start."""
        self.place_of: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces of similar length."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full_like(ids, NONE)
        ranks[:, :-1] = self.pairs.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        out: list[np.ndarray] = [ids[0]] * len(pieces)
        row_of = np.arange(len(pieces))
        while len(row_of):
            at = ranks.argmin(axis=1)  # the first of equal ranks
            rows = np.arange(len(at))
            rank = ranks[rows, at]
            done = rank == NONE
            if done.any():
                for r, row in zip(row_of[done], ids[done]):
                    out[r] = row[row >= 0]
                ids, ranks, row_of, at, rank = (x[~done] for x in (ids, ranks, row_of, at, rank))
                rows = np.arange(len(at))
                if not len(row_of):
                    break
            ids[rows, at] = rank
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep].reshape(len(ids), -1)
            ids, ranks = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), ranks
            ranks[rows, at] = self.pairs.lookup(ids[rows, at], ids[rows, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.lookup(ids[before, at[before] - 1], ids[before, at[before]])
            ids = ids[:, :-1]
            if ids.shape[1] == 1:
                ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
                ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NONE)
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of (rank, place) and linked places."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of, end = self.rank_of, len(parts)
        heap = [(rank, i) for i in range(end - 1) if (rank := rank_of.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= end or rank_of.get(parts[i] + parts[j]) != rank:
                continue  # one of the two has been merged since
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of.get(parts[i] + parts[k])) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := rank_of.get(parts[h] + parts[i])) is not None:
                heapq.heappush(heap, (rank, h))
        return np.array([rank_of[p] for p in parts if p is not None], np.int32)

    def encode_pieces(self, pieces: list[str]) -> dict[str, np.ndarray]:
        """Token ids of distinct pieces."""
        found, by_width = {}, {}
        for piece in pieces:
            data = piece.encode()
            rank = self.rank_of.get(data)
            if rank is not None:
                found[piece] = np.array([rank], np.int32)
            elif len(data) > MATRIX_BYTES:
                found[piece] = self._merge_long(data)
            else:
                by_width.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for rows in by_width.values():
            for start in range(0, len(rows), 1 << 15):
                part = rows[start : start + (1 << 15)]
                found.update(zip((p for p, _ in part), self._merge_rows([d for _, d in part])))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split.findall(text) for text in texts]
        if len(self.place_of) > KEPT_PIECES:
            self.forget()
        place_of = self.place_of
        new = self.encode_pieces(list({p for pieces in split for p in pieces if p not in place_of}))
        place_of.update(zip(new, range(len(place_of), len(place_of) + len(new))))
        self.ids = np.concatenate([self.ids, *new.values()])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in new.values()], dtype=np.int64))

        out = []
        for pieces in split:
            places = np.fromiter(map(place_of.__getitem__, pieces), np.int64, len(pieces))
            starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
            before = np.cumsum(sizes) - sizes
            out.append(self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(self.tokens[ids])


@lru_cache(maxsize=2)
def load(rank_file: bytes) -> ByteBPE:
    """The vocabulary of a rank file, built once per process."""
    return ByteBPE(rank_file)


def _blocks(texts: pd.Series, most: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in blocks of about ``most`` characters, so that memory follows the block and not the batch."""
    block, size = [], 0
    for text in texts:
        text = text or ""
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _blocks_for(bpe: ByteBPE, batches: Iterator[pd.Series]) -> Iterator[list[str]]:
    """A task's texts in blocks.  At its end the pieces go, since Spark keeps the process for other work."""
    try:
        for texts in batches:
            yield from _blocks(texts)
    finally:
        bpe.forget()


class Tokenizer:
    """Columns of token ids and of decoded bytes for the vocabulary in a rank file.

    The file is read where the session was started and sent to the tasks.
    Results leave a task block by block, not a whole Arrow batch at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ranks = spark.sparkContext.broadcast(Path(path).read_bytes())

    def encode(self, text: Column) -> Column:
        """Token ids of a text; none for a null or empty one."""
        ranks = self.ranks

        @F.pandas_udf("array<int>")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = load(ranks.value)
            for block in _blocks_for(bpe, batches):
                yield pd.Series(bpe.encode(block), dtype=object)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """Bytes of a list of token ids; null for null.  An unknown id fails the job."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bpe = load(ranks.value)
            for lists in batches:
                yield pd.Series([None if ids is None else bpe.decode(ids) for ids in lists], dtype=object)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of a text's token ids and of the bytes that they decode to, from one pass over the text."""
        ranks = self.ranks

        @F.pandas_udf("ids array<int>, decoded binary")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            bpe = load(ranks.value)
            for block in _blocks_for(bpe, batches):
                ids = bpe.encode(block)
                yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})

        return both(text)
