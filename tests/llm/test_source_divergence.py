"""Differences between the sources of a language, against a plain computation term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import source_divergence as sd
from shoplens.llm.queries import read

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int, parts string, total int"


def plain(rows, least_docs=sd.LEAST_DOCS, top=10):
    """All rows of the result, from (text, lang, source)."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in {group[0] for group in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least_docs]
        here = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = {source: shares(c) for source, c in here.items()}
        q = shares(sum(here.values(), Counter()))
        for source in here:
            def f(t, other):
                return (p[source][t] - other[t]) ** 2 // (p[source][t] + other[t])

            pairs = [(-sum(f(t, p[other]) for t in kept), other.encode()) for other in here if other != source]
            terms = [(-f(t, q), t.encode()) for t in kept if here[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_plain_computation_on_the_tables(spark, small_tables):
    docs = read(spark, small_tables, "documents")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert result(sd.source_divergence(docs)) == plain(rows)


@pytest.mark.parametrize("cells", [sd.SEGMENT_CELLS, 20])
def test_odd_rows_and_many_segments(spark, monkeypatch, cells):
    monkeypatch.setattr(sd, "SEGMENT_CELLS", cells)
    r = random.Random(7)
    words = ["Red", "RED", "éa", "Éa", "字", "x_y", "don't", "a1b", " ", "z\x7fq", "tie", "eit"]
    rows = [
        (" ".join(r.choices(words, k=r.randrange(30))), r.choice(["en", "fr", None, ""]), r.choice(["web", "books", "é", None]))
        for _ in range(120)
    ]
    rows += [(None, "en", "silent"), ("", "rare", "one"), ("only once", "rare", "two"), ("word " * 30_000, "en", "web")]
    rows += [("same text", "en", "copies")] * 40
    df = spark.createDataFrame([(1, *row, "x", 5, "y", 6) for row in rows], SCHEMA)
    assert result(sd.source_divergence(df, least_docs=4)) == plain(rows, 4)
    assert result(sd.source_divergence(df.limit(0))) == set()


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 1, 10**12, 4 * 10**15])
    total, terms = 8 * 10**15 + 3, 12_345_678
    exact = [1 + 1_000_000_000 * (int(c) + 2) // (total + 2 * terms) for c in counts]
    assert sd.shares(counts, total, terms).tolist() == exact
