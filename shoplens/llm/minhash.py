"""Near-duplicate documents by b-bit MinHash.

Two documents are linked if their sets of five-word shingles are similar
enough.  Each distinct set is one node, however many documents have it.

1. A set's minima under many hash functions are cut into bands.  Sets that
   agree in a whole band are candidates.
2. Of each minimum a few low bits are kept and packed into words.  Counting
   equal ones, less those equal by chance, estimates the similarity; clearly
   different candidates go no further.
3. The rest are compared on their full sets.

A band may be shared by a large family of copies, so its members are not
paired with each other.  In some bands each is first compared with one of them,
a different one in every band, which joins nearly all that belong together.
Where members of a band are still apart, each of those outside the band's largest
component is compared with that component's members at once, the likeliest ones
first, so no pair of sets becomes a row.  The few others are compared with each
other in pairs.  Two sets that share a band thus end up in
one component if they are similar.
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

from shoplens.llm.components import connected_components
from shoplens.llm.rows import saved, text_rows
from shoplens.operators.ranking import require_checkpoint_dir

SHINGLE_WORDS = 5
#: Least similarity of linked sets, in hundredths.
SIMILARITY = 75

#: 48 bands of 5 minima: of pairs at the least similarity, about two in a million share none.
HASHES, BANDS, BAND_ROWS = 512, 48, 5
#: Low bits kept of each minimum, and the share of minima equal in them by chance.
LOW_BITS = 4
CHANCE = 2.0**-LOW_BITS
#: Standard errors by which an estimate may miss the least similarity.
ESTIMATE_ERRORS = 4
#: Sets of fewer shingles are compared without an estimate: their minima are few, so chance matches come together.
SMALL_SET = 16
#: Bytes of shingles on each side of a block in which sets are compared with a component.
BLOCK_BYTES = 1 << 24

_random = np.random.default_rng(20240229)
FACTORS = (_random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
TERMS = _random.integers(0, 2**32, HASHES, np.uint32)[:, None]
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; A to Z count as lower case.

    A text of fewer words is one shingle, and one without words has none.
    """
    words = text.encode().lower().split()  # bytes know only ASCII letters and white space
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for first in range(size):
        total = _mixed(total) + hashes[first : first + len(total)]
    total = np.sort(_mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def minima(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of a set under each hash function."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(out, (short[start : start + 256] * FACTORS + TERMS).min(axis=1), out=out)
    return out


def bands(least: np.ndarray) -> np.ndarray:
    """One hash per band of minima; bands never share a hash."""
    rows = least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        total = _mixed(total) + column
    return _mixed(total).view(np.int64)


def low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima: words with their first bits, then words with their second bits, and so on."""
    least = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)  # low bits alone follow those of the shingles
    planes = ((least ^ (least >> np.uint32(12)))[None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8)).view(np.int64)


def estimate(a: str, b: str) -> Column:
    """Similarity of two sets from their low bits, corrected for minima that are equal by chance."""
    words = HASHES // 64
    differ = sum(
        F.bit_count(F.expr(" | ".join(f"({a}[{p * words + w}] ^ {b}[{p * words + w}])" for p in range(LOW_BITS))))
        for w in range(words)
    )
    return (1 - differ / F.lit(float(HASHES)) - CHANCE) / (1 - CHANCE)


def least_estimate(similarity: int) -> float:
    share = similarity / 100
    return share - ESTIMATE_ERRORS * (share * (1 - share) / HASHES) ** 0.5 / (1 - CHANCE)


def _likely(a: str, b: str, similarity: int) -> Column:
    """Whether the estimate, or the sets' small size, leaves two sets in question: ``n`` and ``bits`` with these endings."""
    small = F.least(f"n{a}", f"n{b}") < SMALL_SET
    return small | (estimate(f"bits{a}", f"bits{b}") >= least_estimate(similarity))


def _confirmed(pairs: DataFrame, sets: DataFrame, bits: DataFrame, similarity: int) -> DataFrame:
    """Of the pairs (a, b) of sets, those that are similar enough by estimate and then by comparison."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right):
                out.append(alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), similarity))
            yield pd.Series(out, dtype=bool)

    def of(table: DataFrame, name: str, *values: str) -> DataFrame:
        return table.select(F.col("set").alias(name), *[F.col(value).alias(f"{value}_{name}") for value in values])

    likely = (
        pairs.join(of(bits, "a", "n", "bits"), "a").join(of(bits, "b", "n", "bits"), "b")
        .where(_likely("_a", "_b", similarity)).select("a", "b")
    )
    full = likely.join(of(sets, "a", "hashes"), "a").join(of(sets, "b", "hashes"), "b")
    return full.where(similar("hashes_a", "hashes_b")).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per row of ``docs``: the key, ``n_shingles``,
    ``component_id`` (the smallest key of the group) and ``kept``, true for
    the document with that key.  Documents without words, or with a null
    text, are linked with nothing.  Rows with equal keys are separate
    documents with one name.  A null key is larger than all others: such a
    row is kept only if no row of its group has a key.
    """
    require_checkpoint_dir(docs)

    def sketch(value: str) -> tuple:
        found = shingles(value)
        least = minima(found)
        return [len(found)], [blake2b(found.tobytes(), digest_size=16).digest()], [bands(least)], [low_bits(least)]

    fields = {"n": "long", "set": "binary", "bands": "array<long>", "bits": "array<long>"}
    sketches = text_rows(docs, key, text, fields, sketch).checkpoint()
    sets = sketches.where("n > 0").groupBy("set").agg(
        F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.first("n").alias("n")
    )

    # Members of bands that more than one set has.
    members = sets.select("set", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1").select("band")
    members = members.join(shared, "band", "left_semi").checkpoint()
    nodes = members.select("set").distinct()
    bits = saved(sets.join(nodes, "set"))

    # Full sets of the members only, from the text of one document for each.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = sketches.join(nodes, "set").groupBy("set").agg(F.min("key").alias("chosen")).select("chosen").distinct()
    texts = texts.join(chosen, F.col("key").eqNullSafe(F.col("chosen"))).select("key", "text")

    def full(value: str) -> tuple:
        found = shingles(value).tobytes()
        return [blake2b(found, digest_size=16).digest()], [found]

    full_sets = (
        text_rows(texts, "key", "text", {"set": "binary", "hashes": "binary"}, full)
        .select("set", "hashes").dropDuplicates(["set"]).checkpoint()
    )

    # A quarter of the bands joins nearly all sets that belong together; all bands show which are still apart.
    some = members.where(F.pmod(F.col("band"), F.lit(4)) == 0)
    links = _confirmed(_with_hubs(_placed(some, None)), full_sets, bits, similarity).checkpoint()
    roots = connected_components(links)
    placed = _placed(members, roots).checkpoint()
    more = _linked_to_components(placed, full_sets, bits, similarity).union(
        _confirmed(_outside(placed, bits, similarity), full_sets, bits, similarity)
    ).checkpoint()
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = sketches.select("key", "n", "set").join(roots.withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "set")))
    smallest = grouped.where("n > 0").groupBy("root").agg(F.min("key").alias("smallest"))
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key"))
    return grouped.join(smallest, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )


def _placed(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of bands that hold more than one component: (band, set, root, main, hub).

    ``main`` is the band's largest component, and ``hub`` one of its members
    there.  Without ``roots`` every set is a component of its own.
    """
    placed = members.withColumn("root", F.col("set")) if roots is None else (
        members.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    )
    parts = placed.groupBy("band", "root").agg(
        F.count(F.lit(1)).alias("size"), F.min_by("set", F.xxhash64("set", "band")).alias("hub")
    )
    most = F.max(F.struct("size", F.xxhash64("root", "band").alias("order"), "root", "hub"))
    largest = parts.groupBy("band").agg(F.count(F.lit(1)).alias("parts"), most.alias("most")).where("parts > 1")
    return placed.select("band", "set", "root").join(
        largest.select("band", F.col("most.root").alias("main"), F.col("most.hub").alias("hub")), "band"
    )


def _with_hubs(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set outside a band's largest component and that component's hub."""
    return placed.where(F.col("root") != F.col("main")).select(
        F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")
    ).distinct()


def alike(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two sets, given as sorted hashes, are similar enough."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= similarity * (len(a) + len(b) - both)


def similar_members(members: list[tuple], others: list[tuple], similarity: int) -> Iterator[tuple[int, int]]:
    """Places (other, member) of a similar member for each of ``others`` that has one.  A set is (hashes, low bits).

    The likeliest members by estimate are compared first, so most sets that have a similar member find it at once.
    """
    sizes = np.array([len(hashes) for hashes, _ in members])
    bits = np.stack([bits for _, bits in members]).reshape(len(members), LOW_BITS, -1)
    for i, (hashes, own) in enumerate(others):
        differ = np.bitwise_count(np.bitwise_or.reduce(bits ^ own.reshape(LOW_BITS, -1), axis=1)).sum(axis=1, dtype=np.int64)
        share = (1 - differ / HASHES - CHANCE) / (1 - CHANCE)
        smaller, larger = np.minimum(sizes, len(hashes)), np.maximum(sizes, len(hashes))
        likely = ((share >= least_estimate(similarity)) | (smaller < SMALL_SET)) & (100 * smaller >= similarity * larger)
        likely = np.flatnonzero(likely)
        for member in likely[np.argsort(-share[likely], kind="stable")]:
            if alike(members[member][0], hashes, similarity):
                yield i, int(member)
                break


def _linked_to_components(placed: DataFrame, sets: DataFrame, bits: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) of sets outside a band's largest component with it, at most one for each block of members.

    Both sides are dealt into blocks by their bytes, and each two blocks meet in a group of their own.
    """
    def blocks(inside: bool) -> tuple[DataFrame, DataFrame]:
        some = placed.where((F.col("root") == F.col("main")) == inside).select("main", "set").distinct()
        some = saved(some.join(sets, "set").join(bits.select("set", "bits"), "set"))
        of = some.groupBy("main").agg(F.ceil(F.sum(F.octet_length("hashes")) / BLOCK_BYTES).cast("int").alias("blocks"))
        return some, of.withColumnRenamed("blocks", "inside_blocks" if inside else "outside_blocks")

    (inside, n_inside), (outside, n_outside) = blocks(True), blocks(False)
    numbers = n_inside.join(n_outside, "main")

    def dealt(some: DataFrame, own: str, other: str) -> DataFrame:
        return some.join(numbers, "main").select(
            "main", F.pmod(F.xxhash64("set"), f"{own}_blocks").cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other), "set", "hashes", "bits",
        )

    def read(table: pa.Table) -> list[tuple]:
        hashes, bits = table.columns[-2:]
        return [(np.frombuffer(h.as_py(), np.uint64), np.array(b.as_py(), np.int64).view(np.uint64)) for h, b in zip(hashes, bits)]

    def compare(members: pa.Table, others: pa.Table) -> pa.Table:
        found = list(similar_members(read(members), read(others), similarity)) if len(members) and len(others) else []
        a, b = [i for i, _ in found], [member for _, member in found]
        return pa.table({"a": others["set_"].take(pa.array(a, pa.int64())), "b": members["set"].take(pa.array(b, pa.int64()))})

    members = dealt(inside, "inside", "outside")
    others = dealt(outside, "outside", "inside").select(*members.columns).toDF(*[f"{name}_" for name in members.columns])
    keys = ["main", "inside", "outside"]
    return members.groupBy(*keys).cogroup(others.groupBy(*[f"{key}_" for key in keys])).applyInArrow(compare, "a binary, b binary")


def _outside(placed: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) outside a band's largest component that are not in one component, and may be similar; each pair once."""
    apart = saved(placed.where(F.col("root") != F.col("main")).select("band", "set", "root").join(sketches.select("set", "n", "bits"), "set"))
    others = apart.select("band", *[F.col(name).alias(f"{name}_b") for name in ("set", "root", "n", "bits")])
    # Sets of very different sizes cannot be similar.
    sizes = 100 * F.least("n", "n_b") >= similarity * F.greatest("n", "n_b")
    pairs = apart.join(others, "band").where(
        sizes & (F.col("set") < F.col("set_b")) & (F.col("root") != F.col("root_b")) & _likely("", "_b", similarity)
    )
    return pairs.select(F.col("set").alias("a"), F.col("set_b").alias("b")).distinct()
