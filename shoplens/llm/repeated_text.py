"""Remove text that repeats earlier text, down to the byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller key, or further up in the same one.  The strings that
start at every place are far too many to bring together, so:

1. Each string is named by an anchor, the piece of 32 bytes in it with the
   smallest hash.  Equal strings have equal anchors, and neighbouring strings
   mostly share theirs, so a run of about 35 strings needs one row.
2. Of runs with the same bytes all but the first go as a whole, which settles
   most copies without moving any text.
3. Only runs that share an anchor but differ are cut out of the texts.  They
   meet in one task, which sorts their suffixes (``suffix_sort``) and so finds
   all but the first of equal strings.

An anchor inside a very common passage has too many different runs for one
task.  The strings of those runs are brought together by their own digests
instead, and counted down to the first before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shoplens.llm.rows import saved, text_rows
from shoplens.llm.suffix_sort import Hashes, repeated

LENGTH = 100
ANCHOR = 32
#: A run has fewer strings than this: all of them hold its anchor.
RUN = 128
#: Different runs per anchor above which strings are compared by their digests.
COMMON = 5_000
#: Bytes of runs that a task sorts at once, and groups of anchors per shuffle partition.
BLOCK = 1 << 21
GROUPS = 4

BASE = 0xD1342543DE82EF95
MIX = np.uint64(0x9E3779B97F4A7C15)


def runs(text: str, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a text's strings: anchor, hash of all bytes, and first start times ``RUN`` plus size."""
    text = text.encode()
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    hashes = Hashes(data, BASE)
    least = (hashes.sums[anchor:] - hashes.sums[:-anchor]) * hashes.inverse[:-anchor]
    least = (least ^ (least >> np.uint64(32))) * MIX
    least ^= least >> np.uint64(29)
    # 48 bits tell anchors apart, and a chance match only adds a run to compare.  The others hold the
    # place: of equal pieces the first counts, so equal strings of one text are never in one run.
    places = np.arange(len(least), dtype=np.uint64)
    least = (least & ~np.uint64(0xFFFF)) | (places & np.uint64(0xFFFF))
    size, whole = 1, length - anchor + 1
    while size < whole:  # smallest of the next 1, 2, 4, ... pieces
        step = min(size, whole - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # Where the 16 bits start again, the first piece is not the smallest, so strings there stand alone.
    alone = np.arange(1, len(least)) & 0xFFFF >= 0x10000 - length
    changes = np.append(0, np.flatnonzero((least[1:] != least[:-1]) | alone) + 1)
    sizes = np.diff(np.append(changes, len(least)))
    ends = changes + sizes + length - 1
    contents = [xxhash.xxh3_64_intdigest(text[i:j]) for i, j in zip(changes.tolist(), ends.tolist())]
    return (least[changes] >> np.uint64(16)).astype(np.int64), np.array(contents, np.uint64).view(np.int64), changes * RUN + sizes


def _sorted_runs(table: pa.Table, length: int) -> pa.Table:
    """Repeated strings among runs that came together: (key, version, run) of each stretch of starts."""
    table = table.sort_by([("key", "ascending"), ("version", "ascending"), ("start", "ascending")])
    by_anchor = np.argsort(table["anchor"].to_numpy(), kind="stable")
    sizes = table["size"].to_numpy()
    anchors = table["anchor"].to_numpy()[by_anchor]
    ends = np.cumsum(sizes[by_anchor] + length - 1)
    edges = np.flatnonzero(np.append(anchors[1:] != anchors[:-1], True)) + 1
    rows, starts, counts = [], [], []
    begin = 0
    while begin < len(by_anchor):  # whole anchors, about BLOCK bytes at a time
        limit = np.searchsorted(ends, (ends[begin - 1] if begin else 0) + BLOCK)
        end = int(edges[min(np.searchsorted(edges, max(limit, begin + 1)), len(edges) - 1)])
        part = np.sort(by_anchor[begin:end])
        begin = end
        data = np.frombuffer(b"".join(table["data"].take(pa.array(part)).to_pylist()), np.uint8)
        n = sizes[part]
        at = np.cumsum(n + length - 1) - (n + length - 1)
        row = np.repeat(np.arange(len(part)), n)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        found = repeated(data, at[row] + inside, table["anchor"].to_numpy()[part][row], length)
        row, inside = row[found], inside[found]
        if len(row):
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (inside[1:] != inside[:-1] + 1)))
            rows.append(part[row[new]])
            starts.append(inside[new])
            counts.append(np.diff(np.append(new, len(row))))
    rows, starts, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, starts, counts))
    found = table.take(pa.array(rows))
    first = found["start"].to_numpy() + starts
    return pa.table([found["key"], found["version"], pa.array(first * RUN + counts)], ["key", "version", "run"])


def _cut(data: bytes, runs: np.ndarray, length: int) -> tuple[bytes, int]:
    """What is left of ``data`` without the strings of the given runs, and the number of stretches removed."""
    start, size = runs // RUN, runs % RUN
    edge = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size + length - 1, minlength=len(data) + 1)
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int((gone & ~np.append(False, gone[:-1])).sum())


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Documents without the bytes that repeat earlier text in ``length`` or more bytes.

    Returns one row per row of ``docs``: the key, ``n_bytes``, ``kept`` (the
    remaining bytes, which may end inside a character) and ``n_spans`` (the
    number of stretches removed).  What is removed depends on the texts as
    given, not on what is left of them.  A null text counts as empty.  Null
    keys come after all others.  Rows with equal keys are ordered by a hash of
    their texts; rows equal in both count as one document.
    """
    ids = ["key", "version"]
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    named = docs.select(F.struct("key", "version").alias("id"), "text")
    fields = {"anchor": "long", "content": "long", "run": "long"}
    anchors = text_rows(named, "id", "text", fields, lambda t: runs(t, length)).select("key.*", *fields)
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    members = saved(anchors.join(shared, "anchor"))

    place = F.struct(F.col("key").isNull().alias("last"), "key", "version", "run")
    firsts = saved(members.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")))
    copied = firsts.where("copies > 1").select("anchor", "content", "first")
    copies = members.join(copied, ["anchor", "content"]).where(~place.eqNullSafe(F.col("first"))).select(*ids, "run")

    different = firsts.groupBy("anchor").count().where("count > 1")
    wanted = saved(
        firsts.join(different, "anchor").select("first.*", "anchor", (F.col("count") > COMMON).alias("common"))
        .groupBy(*ids).agg(F.collect_list(F.struct("anchor", "run", "common")).alias("runs"))
    )

    def joined(table: DataFrame, how: str = "inner") -> DataFrame:
        table = table.select(F.col("key").alias("of_key"), F.col("version").alias("of_version"), *table.columns[2:])
        same = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("version") == F.col("of_version"))
        return docs.join(table, same, how)

    def runs_of(common: bool) -> DataFrame:
        """Runs with their bytes: (key, version, anchor, start, size, data)."""
        some = wanted.withColumn("runs", F.filter("runs", lambda r: r["common"] == F.lit(common))).where(F.size("runs") > 0)
        data = F.col("text").cast("binary")

        def piece(r: Column) -> Column:
            start, size = F.floor(r["run"] / RUN), r["run"] % RUN
            return F.struct(
                r["anchor"].alias("anchor"), start.alias("start"), size.alias("size"),
                F.substring(data, (start + 1).cast("int"), (size + length - 1).cast("int")).alias("data"),
            )

        return joined(some).dropDuplicates(ids).select(*ids, F.inline(F.transform("runs", piece)))

    n_groups = GROUPS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rare = (
        runs_of(False).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_groups)).alias("group"))
        .applyInArrow(lambda table: _sorted_runs(table, length), copies.schema)
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (first, n, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("start", "size", "data")))):
                places = pa.array(np.full(n, i))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(places), batch.column("version").take(places),
                        pa.array(np.arange(first, first + n) * RUN + 1),
                        pa.array([blake2b(data[j : j + length], digest_size=16).digest() for j in range(n)], pa.binary()),
                    ],
                    [*ids, "run", "string"],
                )

    strings = runs_of(True).mapInArrow(digests, StructType([*copies.schema, StructField("string", BinaryType())]))
    earliest = strings.groupBy("string").agg(F.min(place).alias("first"))
    common = strings.join(earliest, "string").where(~place.eqNullSafe(F.col("first"))).select(*ids, "run")

    found = copies.union(rare).union(common).groupBy(*ids).agg(F.collect_list("run").alias("runs"))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            yield pd.DataFrame(
                [(t.encode(), 0) if r is None else _cut(t.encode(), r, length) for t, r in zip(texts, found)],
                columns=["kept", "n_spans"],
            )

    return joined(found, "left").select("key", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "runs").alias("cut")).select(
        F.col("key").alias(key), "n_bytes", "cut.kept", "cut.n_spans"
    )
