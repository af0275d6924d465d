"""Tie handling of the ranking operators, and their plans."""

from __future__ import annotations

import pytest

from shoplens.operators import ranking


def counts_df(spark, clicks):
    return spark.createDataFrame([(f"i{j:03d}", c) for j, c in enumerate(clicks)], "item_id string, clicks long")


@pytest.mark.parametrize(
    "clicks, expected",
    [
        ([12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1], 9),
        ([20, 19, 18, 17, 16, 15, 14, 13, 5, 5, 5, 4], 11),
        ([5, 5, 5, 5, 5, 5, 5, 5, 5, 4], 9),
        ([1] * 12, 12),
        ([3, 2], 2),
    ],
)
def test_top_k_with_ties_keeps_whole_groups(spark, clicks, expected):
    rows = ranking.top_k_with_ties(counts_df(spark, clicks), "clicks", "item_id", 9).collect()
    assert len(rows) == expected
    assert [r.pos for r in rows] == list(range(1, expected + 1))
    ordered = sorted(rows, key=lambda r: (-r.clicks, r.item_id))
    assert [r.item_id for r in rows] == [r.item_id for r in ordered]


def test_top_k_with_ties_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    clicks = [rng.randint(1, 6) for _ in range(200)]
    df = counts_df(spark, clicks)
    got = {(r.item_id, r.clicks) for r in ranking.top_k_with_ties(df, "clicks", "item_id", 25).collect()}
    rank = {j: 1 + sum(c > clicks[j] for c in clicks) for j in range(len(clicks))}
    want = {(f"i{j:03d}", clicks[j]) for j in range(len(clicks)) if rank[j] <= 25}
    assert got == want


def test_top_k_cuts_inside_a_tie_and_orders_by_upper_key(spark):
    df = spark.createDataFrame([("b", 2), ("B", 2), ("a", 2), ("c", 9)], "item_id string, clicks long")
    rows = [tuple(r) for r in ranking.top_k(df, "clicks", "item_id", 3).collect()]
    assert rows == [("c", 9, 1), ("a", 2, 2), ("B", 2, 3)]


def test_sort_by_measure_numbers_every_row_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("cast(id as string) as item_id", "id % 13 as clicks")
    rows = ranking.sort_by_measure(df, "clicks", "item_id").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [(r.clicks, r.item_id) for r in rows] == sorted(
        ((r.clicks, r.item_id) for r in rows), key=lambda x: (-x[0], x[1])
    )


def test_sort_by_rate_limit_cuts_inside_ties(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(20, 0, -1)], "item_id long, success_rate float")
    rows = [tuple(r) for r in ranking.sort_by_rate(df, limit=10).collect()]
    assert [r[0] for r in rows] == list(range(1, 11))


def test_plans_stay_in_the_jvm_and_bound_the_top_k(spark):
    df = counts_df(spark, list(range(100)))
    top = ranking.top_k(df, "clicks", "item_id", 10)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_monthly_top_items_with_a_huge_tie(spark):
    import datetime as dt

    from shoplens.plans import reports

    # Made-up clicks: in April every item is clicked once; in May a clear leader and ties.
    rows = [(i, dt.datetime(2014, 4, 1), f"a{i}", None) for i in range(300)]
    rows += [(1, dt.datetime(2015, 5, 1), "lead", None)] * 5
    rows += [(2, dt.datetime(2015, 5, 2), f"m{i % 12}", None) for i in range(24)]
    clicks = spark.createDataFrame(rows, "session_id long, ts timestamp_ntz, item_id string, category string")
    got = sorted(tuple(r) for r in reports.monthly_top_items(clicks.repartition(7)).collect())
    april = [r for r in got if r[0] == 4]
    may = [r for r in got if r[0] == 5]
    assert len(april) == 300 and {r[3] for r in april} == {1}
    assert ("lead" in {r[1] for r in may}) and len(may) == 13
    assert {(r[1], r[3]) for r in may if r[1] == "lead"} == {("lead", 1)}
    assert {r[3] for r in may if r[1] != "lead"} == {2}
