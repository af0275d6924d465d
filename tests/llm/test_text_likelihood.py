"""Text likelihoods: counts against a plain computation, and a model that predicts held-out texts better than counts do."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import gated_model, text_likelihood as tl
from shoplens.llm.queries import read, text_scores

SCHEMA = "doc_id bigint, text string, n int, word string, id string, training int"


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def plain(rows, learns):
    """(key, n_tokens, n_known, train_tokens, base_score) of each (key, text)."""
    counts = Counter(word for row in rows if learns(row[0]) for word in words(row[1]))
    n, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    return [
        (key, len(words(text)), sum(w in counts for w in words(text)), n,
         sum(math.log10((counts[w] + 0.5) / below) for w in words(text)))
        for key, text in rows
    ]


def assert_same(found, expected):
    order = lambda row: (str(row[0]), row[1:3], round(row[4], 6))
    found, expected = sorted(found, key=order), sorted(expected, key=order)
    assert [row[:4] for row in found] == [row[:4] for row in expected]
    assert [row[4] for row in found] == pytest.approx([row[4] for row in expected])


@pytest.mark.parametrize("known", [tl.KNOWN_WORDS, 3])
def test_odd_rows(spark, monkeypatch, known):
    monkeypatch.setattr(tl, "KNOWN_WORDS", known)
    r = random.Random(3)
    rows = [(i, " ".join(r.choice("ab Cde É\n字 x.y z ab ab".split(" ")) for _ in range(r.randrange(40)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \t "), (62, "new words only"), (62, "new words only"), (None, "ab ab"), (63, "long " * 50_000)]
    df = spark.createDataFrame([(*row, 1, "x", "y", 2) for row in rows], SCHEMA)
    found = tl.text_likelihood(df, F.col("doc_id") % 5 != 1).collect()
    assert_same([tuple(row[:5]) for row in found], plain(rows, lambda key: key is not None and key % 5 != 1))
    assert all(row.score < 0 for row in found)
    none = tl.text_likelihood(df, F.lit(False)).collect()
    assert_same([tuple(row[:5]) for row in none], plain(rows, lambda key: False))
    assert tl.text_likelihood(df.limit(0), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_by_counts_alone(spark, data_root):
    tables = str(data_root / "sf0.1")
    rows = [tuple(r) for r in read(spark, tables, "documents").select("doc_id", "text").collect()]
    found = text_scores(spark, tables).collect()
    held_out = lambda key: zlib.crc32(str(key).encode()) % 5 == 1
    assert_same([(row.doc_id, *row[2:6]) for row in found], plain(rows, lambda key: not held_out(key)))
    assert all(row.held_out == held_out(row.doc_id) for row in found)
    tokens, base, score = (sum(row[i] for row in found if row.held_out) for i in (2, 5, 6))
    assert score / tokens > base / tokens + 0.1


def test_the_recurrent_model_learns_from_every_text_once(spark):
    texts = spark.range(500).select(F.expr("nullif(id % 300, 7)").alias("key"), F.col("id").cast("string").cast("binary").alias("text"))
    read = [row.text for part, _ in tl.in_rounds(texts) for row in part.collect()]
    assert sorted(read) == sorted(row.text for row in texts.collect())
    assert sum(share for _, share in tl.in_rounds(texts)) == 1


def small_model(seed=1):
    shares = np.random.default_rng(seed).random(gated_model.TOKENS)
    return gated_model.GatedModel(gated_model.start(shares / shares.sum()))


def test_probabilities_of_all_next_tokens_add_up_to_one():
    model, before = small_model(), np.array([5, gated_model.WORDS + 1, 7])
    tokens = np.array([[*before, token] for token in range(gated_model.TOKENS)]).ravel()
    both = model.score(tokens, np.full(gated_model.TOKENS, 4))
    assert np.exp(both - model.score(before, np.array([3]))).sum() == pytest.approx(1, abs=1e-4)


def test_score_does_not_depend_on_the_other_texts():
    model, random_ = small_model(), np.random.default_rng(2)
    sizes = random_.integers(1, 200, 700)
    tokens = random_.integers(0, gated_model.TOKENS, sizes.sum())
    ends = np.cumsum(sizes)
    alone = [model.score(tokens[end - n : end], np.array([n]))[0] for n, end in zip(sizes[:40], ends)]
    assert model.score(tokens, sizes)[:40] == pytest.approx(alone, rel=1e-4)


def test_gradient_equals_a_finite_difference(monkeypatch):
    """One window, with texts that begin inside it."""
    random_ = np.random.default_rng(4)
    tokens, starts = random_.integers(0, gated_model.TOKENS, 20), np.zeros(20, bool)
    starts[[0, 8]] = True
    found = {}
    monkeypatch.setattr(gated_model.GatedModel, "_step", lambda self, name, gradient, rows=slice(None): found.setdefault(name, gradient))
    model = small_model()
    model.learn(tokens, starts)
    name, at, change = "gates_of_state", (3, 70), 0.02
    losses = []
    for sign in (1, -1):
        moved = small_model()
        moved.weights[name][at] += sign * change
        losses.append(-moved.score(tokens, np.array([8, 12])).sum())
    assert found[name][at] == pytest.approx((losses[0] - losses[1]) / (2 * change), rel=0.05, abs=1e-4)


def test_outputs_of_a_long_text_are_worked_out_together(monkeypatch):
    model, sizes, calls = small_model(), np.array([40 * gated_model.STEPS, 5, 7]), []
    predict = model._predict
    monkeypatch.setattr(model, "_predict", lambda states, tokens: calls.append(len(tokens)) or predict(states, tokens))
    tokens = np.random.default_rng(4).integers(0, gated_model.TOKENS, sizes.sum())
    found = model.score(tokens, sizes)
    assert len(calls) == 1
    assert found[0] == pytest.approx(model.score(tokens[: sizes[0]], sizes[:1])[0], rel=1e-5)


def test_sums_by_group_equal_plain_sums():
    random = np.random.default_rng(6)
    groups = np.append(random.integers(0, 40, 300), [50] * 100)  # one group is far larger than the others
    rows = random.normal(size=(len(groups), 3))
    order = np.argsort(groups, kind="stable")
    names, first = np.unique(groups[order], return_index=True)
    expected = np.stack([rows[groups == name].sum(axis=0) for name in names])
    np.testing.assert_allclose(gated_model.sums_by_group(rows, order, first), expected)
