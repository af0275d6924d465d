"""Sessions, times and finer cuts on hand-made rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens import streaming
from shoplens.functions.records import wall_clock
from shoplens.operators import parts, together
from shoplens.operators.sessions import click_paths, match_buys_to_clicks, session_summary
from shoplens.operators.together import items_clicked_together
from shoplens.plans import reports
from shoplens.sources.keyed_table import read_keyed_table


@pytest.mark.parametrize("text", [
    "2014-04-01T10:00:00Z", "2014-04-01T10:00:00.123-05:00", "2014-04-01T10:00", "20140401T100000Z", "20140401T1000+02",
])
def test_accepted_times(spark, text):
    found = spark.range(1).select(wall_clock(F.lit(text)).alias("t")).first().t
    assert found.replace(microsecond=0) == datetime(2014, 4, 1, 10)


@pytest.mark.parametrize("text", [
    "2014", "2014-04-01", "2014-4-1T1:2:3", "2014-04-01T10:00:00UTC", "2014-02-30T10:00:00Z", "20140401", "",
])
def test_rejected_times(spark, text):
    assert spark.range(1).select(wall_clock(F.lit(text)).alias("t")).first().t is None


def test_purchase_takes_the_last_click_not_after_it(spark):
    at = "session_id bigint, ts timestamp_ntz, item_id string"
    day = lambda h: datetime(2014, 4, 1, h)
    clicks = spark.createDataFrame([(1, day(1), "a"), (1, day(3), "a"), (1, day(3), "a"), (1, day(9), "a"), (1, day(2), "00a")], at)
    buys = spark.createDataFrame([(1, day(3), "a"), (1, day(3), "a"), (1, day(0), "a"), (2, day(5), "a")], at)
    found = sorted((r.session_id, r.ts.hour, r.clicked_at and r.clicked_at.hour) for r in match_buys_to_clicks(buys, clicks).collect())
    assert found == [(1, 0, None), (1, 3, 3), (1, 3, 3), (2, 5, None)]


def test_estimates_keep_all_tied_items(spark):
    clicks = spark.range(1500).select(
        F.lit(datetime(2014, 4, 1)).cast("timestamp_ntz").alias("ts"), F.col("id").cast("string").alias("item_id")
    )
    assert reports.approx_top_items_in_month(clicks).count() == 1500


def test_streams_go_on_after_a_stop_and_refuse_a_new_checkpoint(spark, scratch):
    schema = "ts timestamp_ntz, price bigint, quantity bigint, item_id string, text string"

    def add(hour, price, item):
        spark.createDataFrame([(datetime(2014, 4, 1, hour), price, 2, item, f"the {item} fox")], schema).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")

    def run(checkpoint):
        now = {"trigger": {"availableNow": True}}
        rows = lambda: streaming.parquet_stream(spark, f"{scratch}/in")
        at = lambda name: (f"{scratch}/{name}", f"{scratch}/{checkpoint}/{name}")
        for query in (
            streaming.start_revenue_by_hour(rows(), *at("hours"), **now),
            streaming.start_word_counts(rows(), *at("words"), **now),
            streaming.start_success_rates(rows(), rows(), *at("rates"), **now),
            streaming.start_top_items_in_month(
                rows(), f"{scratch}/items", f"{scratch}/report", f"{scratch}/{checkpoint}/items", **now),
        ):
            query.awaitTermination()

    add(10, 5, "red")
    run("first")
    add(10, 7, "red")
    add(11, 1, "blue")
    run("first")
    read = lambda name: sorted(tuple(r) for r in read_keyed_table(spark, f"{scratch}/{name}").collect())
    assert read("hours") == [("10", 24), ("11", 2)]
    assert read("words") == [("blue", 1), ("fox", 3), ("red", 2)]
    assert read("rates") == [("blue", 1, 1, 1.0), ("red", 2, 2, 1.0)]
    assert read("items") == [("blue", 1), ("red", 2)]
    with pytest.raises(ValueError, match="holds totals"):
        run("second")


@pytest.mark.parametrize("block_items", [1, 3, 500])
def test_items_clicked_together_equal_brute_force(spark, block_items):
    r = random.Random(5)
    rows = [(r.randrange(12), r.choice(["a", "b", "00b", "c", "d", "é", "f", "g"])) for _ in range(60)] + [(99, "alone")]
    sessions = {s: {i for t, i in rows if t == s} for s, _ in rows}
    expected = []
    for item in {i for _, i in rows}:
        others = Counter(o for items in sessions.values() if item in items for o in items if o != item)
        ranked = sorted(others.items(), key=lambda pair: (-pair[1], pair[0].encode()))[:3]
        expected += [(item, other, n, i + 1) for i, (other, n) in enumerate(ranked)]
    clicks = spark.createDataFrame(rows + [(None, "a"), (3, None)], "session_id bigint, item_id string")
    found = items_clicked_together(clicks, 3, block_items)
    assert sorted(tuple(row) for row in found.collect()) == sorted(expected)


def test_pairs_of_a_large_session_are_made_in_many_tasks(spark):
    clicks = spark.range(3000).select(F.lit(1).cast("bigint").alias("session_id"), F.col("id").cast("string").alias("item_id"))
    assert together.pair_counts(clicks, 300).count() == 3000 * 2999 // 2
    for side in together.in_blocks(clicks, 300):
        groups = [r["count"] for r in side.groupBy("session_id", "block", "other_block").count().collect()]
        assert len(groups) == 100 and max(groups) < 400


def many_sessions(spark, n):
    """``n`` sessions that each click the items a, b, c and one of their own."""
    at = F.timestamp_seconds("place").cast("timestamp_ntz").alias("ts")
    item = F.when(F.col("place") < 3, F.substring(F.lit("abc"), F.col("place") + 1, F.lit(1))).otherwise(F.col("id").cast("string"))
    places = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("place")
    return spark.range(n).select("id", places).select(F.col("id").alias("session_id"), at, item.alias("item_id"))


def test_paths_are_counted_in_more_tasks_as_clicks_grow(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 20)
    for n in (50, 100):
        found = click_paths(many_sessions(spark, n))
        assert found.rdd.getNumPartitions() == 4 * n // 20
        expected = [("a", "b", "c", n)] + [("b", "c", str(i), 1) for i in range(n)]
        assert sorted(tuple(row) for row in found.collect()) == sorted(expected)


def test_pairs_are_counted_in_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 20)
    for n in (50, 100):
        found = together.pair_counts(many_sessions(spark, n))
        assert found.rdd.getNumPartitions() == 6 * n // 20
        counts = {(row.first_item, row.second_item): row.sessions for row in found.collect()}
        assert len(counts) == 3 + 3 * n
        assert [counts[pair] for pair in (("a", "b"), ("a", "c"), ("b", "c"), ("7", "a"))] == [n, n, n, 1]


def test_matching_makes_no_more_rows_than_it_is_given(spark):
    """Ten thousand clicks and as many purchases of one item in one session."""
    at = F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts")
    rows = spark.range(10_000).select(F.lit(1).alias("session_id"), at, F.lit("a").alias("item_id"))
    found = match_buys_to_clicks(rows, rows)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("clicked_at = ts").count() == 10_000


def test_sums_fail_on_overflow_in_any_mode(spark):
    buys = spark.createDataFrame([(1, datetime(2014, 4, 1), "a", 2**62, 1)] * 2, "session_id bigint, ts timestamp_ntz, item_id string, price bigint, quantity bigint")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for report in (reports.hours_by_revenue_per_weekday(buys), session_summary(buys, buys)):
            with pytest.raises(Exception, match="overflow"):
                report.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
