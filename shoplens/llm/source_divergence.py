"""How far the sources of a language differ in the words they use.

Each source of a language is a distribution over the language's common terms.
Two sources are compared by the sum, over all terms, of the squared difference
of their shares over the sum of the shares.  In a large vocabulary most terms
have one of few small counts, so terms are not compared one by one:

1. Terms with the same counts in all sources become one entry with a length.
2. Entries are ordered so that equal counts lie side by side, and each source
   becomes a run-length column over that order.
3. For a pair of sources, the run boundaries of both cut the vocabulary into
   pieces within which neither count changes; each piece is computed once and
   multiplied by its length.

The entries are dealt over segments of bounded size, so a language with a huge
vocabulary is compared in many tasks, and the sums of its segments are added.
All arithmetic is in whole numbers, exact up to 9 * 10**15 words per language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import saved

#: Documents of a language that must have a term.
LEAST_DOCS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Added to every count, and what all shares of a source add up to.
SMOOTHING = 2
SCALE = 1_000_000_000
#: Entries times sources that a segment holds.
SEGMENT_CELLS = 1 << 21
#: Bytes of text after which a task hands on its counts.
BLOCK_BYTES = 1 << 23

#: Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are lower-cased.
AS_TERMS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, in order."""
    return text.translate(AS_TERMS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up over blocks of text."""
    def rows() -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), counts in n.items():
            for column, values in zip(columns, (
                [lang] * len(counts), [source] * len(counts), counts, counts.values(), map(docs[lang, source].get, counts)
            )):
                column.extend(values)
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    n, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            group, text = (lang.as_py(), source.as_py()), text.as_py()
            found = terms_of(text)
            n[group].update(found)
            docs[group].update(set(found))
            size += len(text)
            if size > BLOCK_BYTES:
                yield rows()
                n, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    yield rows()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    whole, rest = np.zeros_like(counts), counts + SMOOTHING
    below = total + SMOOTHING * terms
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // below, rest % below
    return 1 + whole


def run_starts(column: np.ndarray) -> np.ndarray:
    """Places at which a column takes another value than before, the first one included."""
    return np.flatnonzero(np.append(True, column[1:] != column[:-1])) if len(column) else np.zeros(0, np.int64)


def distances(counts: np.ndarray, lengths: np.ndarray, totals: list[int], terms: int) -> dict[tuple[int, int], int]:
    """Distance of each pair of sources over some entries.

    ``counts`` has a row per source and a column per entry, ``lengths`` the
    number of terms of each entry, and ``terms`` is the size of the language's
    whole vocabulary.
    """
    order = np.lexsort(counts[np.argsort(-np.count_nonzero(counts, axis=1), kind="stable")]) if counts.size else []
    places = np.append(0, np.cumsum(lengths[order]))
    runs = []
    for column, total in zip(counts[:, order], totals):
        starts = run_starts(column)
        runs.append((places[starts], shares(column[starts], total, terms)))
    out = {}
    for i, (starts, p) in enumerate(runs):
        for j in range(i):
            other_starts, q = runs[j]
            cuts = np.union1d(starts, other_starts)
            a = p[np.searchsorted(starts, cuts, "right") - 1]
            b = q[np.searchsorted(other_starts, cuts, "right") - 1]
            out[i, j] = int(((a - b) ** 2 // (a + b) * np.diff(np.append(cuts, places[-1]))).sum())
    return out


def _compared(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of a language's sources over the entries of one segment."""
    names = sources["source"].combine_chunks()
    counts = np.zeros((len(names), len(entries)), np.int64)
    if len(entries):
        parts = entries["parts"].combine_chunks()
        at = np.repeat(np.arange(len(entries)), pc.list_value_length(parts).to_numpy())
        parts = parts.flatten()
        counts[pc.index_in(parts.field("source"), names).to_numpy(), at] = parts.field("n").to_numpy()
    terms = sources["terms"][0].as_py()
    found = distances(counts, entries["length"].to_numpy(), sources["n"].to_pylist(), terms) if len(names) > 1 else {}
    pairs = [(i, j, value) for (a, b), value in found.items() for i, j in ((a, b), (b, a))]
    first, second, values = zip(*pairs) if pairs else ((), (), ())
    lang = pa.array([sources["lang"][0].as_py()] * len(pairs), pa.string())
    return pa.Table.from_arrays(
        [lang, names.take(pa.array(first, pa.int64())), names.take(pa.array(second, pa.int64())), pa.array(values, pa.int64())],
        ["lang", "source", "item", "value"],
    )


def _share(n: str, total: str) -> Column:
    """The same share as ``shares``, as a column."""
    scaled = (F.col(n).cast("decimal(19,0)") + SMOOTHING) * F.lit(SCALE)
    below = F.col(total).cast("decimal(19,0)") + SMOOTHING * F.col("terms")
    return 1 + F.call_function("div", scaled, below)


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    ``part`` is ``pair`` for a row about another source of the language, with
    all its sources ranked from the most different, and ``term`` for a row
    about a term that the source uses more than its language does, with only
    the first ``top_terms``.  A null text, language or source counts as an
    empty string.  A source without any common term still is compared with the
    others; a language without any has distances of 0.  Equal values are
    ranked by ``item``.  An empty table gives no rows.
    """
    docs = docs.select(*[
        F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in (("lang", lang), ("source", source), ("text", text))
    ])
    terms = saved(
        docs.select("lang", "source", F.encode("text", "UTF-8")).mapInArrow(_counted, COUNTS)
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("total"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("parts"),
        )
        .where(F.col("docs") >= least_docs).drop("docs")
    )
    uses = terms.select("lang", "term", "total", F.explode("parts").alias("part")).select("lang", "term", "total", "part.*")
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_n"))
    used = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = saved(
        docs.select("lang", "source").distinct().join(languages, "lang", "left").join(used, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_n", "n"])
    )

    most = groups.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    segments = 1 + terms.count() * most // SEGMENT_CELLS
    entries = terms.groupBy("lang", "parts").agg(F.count(F.lit(1)).alias("length")).withColumn(
        "segment", F.pmod(F.xxhash64("parts"), F.lit(segments)).cast("int")
    )
    compared = groups.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    pairs = (
        entries.groupBy("lang", "segment").cogroup(compared.groupBy("lang", "segment"))
        .applyInArrow(_compared, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    totals = groups.withColumnRenamed("n", "group_n")
    p, q = F.col("p"), F.col("q")
    typical = (
        uses.join(totals, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                _share("n", "group_n").alias("p"), _share("total", "lang_n").alias("q"))
        .where(p > q)
        .select("lang", "source", "part", "item", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(typical.withColumn("rank", place).where(F.col("rank") <= top_terms))
