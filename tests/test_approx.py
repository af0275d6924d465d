"""Approximate top-k reports checked against exact counts and their error bounds."""

from __future__ import annotations

import datetime as dt

from shoplens.operators import text
from shoplens.plans import reports, tables


def check_bounds(approx_rows, exact, k, total, keep_k=None):
    """Counts within 0.001 of the total; clear winners kept, clear losers dropped."""
    got = {key: n for key, n, _ in approx_rows}
    counts = sorted(exact.values(), reverse=True)
    cutoff = counts[k - 1] if len(counts) >= k else 0
    for key, n in got.items():
        assert abs(n - exact.get(key, 0)) <= 0.001 * total
    for key, c in exact.items():
        if c > cutoff + 0.002 * total:
            assert key in got
        if c < cutoff - 0.002 * total:
            assert key not in got
    assert [p for _, _, p in approx_rows] == list(range(1, len(approx_rows) + 1))
    if keep_k is not None:
        assert len(approx_rows) <= keep_k


def test_approx_top_words_on_the_corpus(spark, small_tables):
    exact = {r.word: r.n for r in tables.word_counts(spark, small_tables).collect()}
    rows = [tuple(r) for r in tables.approx_top_words(spark, small_tables).collect()]
    check_bounds(rows, exact, 2000, sum(exact.values()), keep_k=2000)


def test_approx_top_items_with_a_hot_item(spark):
    # Made-up clicks: one item holds a third of all rows, then a long tail.
    rows = [(1, dt.datetime(2014, 4, 1, 1), "hot", None)] * 3000
    rows += [(2, dt.datetime(2015, 4, 2, 2), f"i{j % 15000}", None) for j in range(30000)]
    rows += [(3, dt.datetime(2014, 5, 2, 2), "may", None)] * 5000
    clicks = spark.createDataFrame(rows, "session_id long, ts timestamp_ntz, item_id string, category string")
    clicks = clicks.repartition(16)
    exact = {r.item_id: r.clicks for r in reports.month_click_counts(clicks).collect()}
    got = [tuple(r) for r in reports.approx_top_items_in_month(clicks).collect()]
    check_bounds(got, exact, 9, sum(exact.values()))
    assert got[0][0] == "hot"


def test_approx_word_estimates_on_skewed_text(spark):
    def letters(n):
        return "".join(chr(97 + int(d)) for d in str(n))

    lines = ["apple " * 50 + " ".join(f"w{letters(i)}x{letters(j)}" for i in range(300)) for j in range(40)]
    df = spark.createDataFrame([(t,) for t in lines], "text string").repartition(8)
    exact = {r.word: r.n for r in text.word_counts(text.words_of(df)).collect()}
    got = [tuple(r) for r in reports.approx_top_words(df, k=50, max_items=4000).collect()]
    check_bounds(got, exact, 50, sum(exact.values()), keep_k=50)
    assert got[0][0] == "apple"
