"""Laws the reports obey on the test tables, whatever the partitioning or time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import commerce
from shoplens.plans import reports, tables
from shoplens.sources.lake import read_table


def test_hourly_revenue_adds_up_to_total_revenue(spark, small_tables):
    buys = read_table(spark, small_tables, "buy_log")
    total = commerce.with_revenue(buys).agg(F.sum("revenue")).first()[0]
    assert sum(r.revenue or 0 for r in tables.hours_by_revenue(spark, small_tables).collect()) == total


def test_buys_plus_clicks_is_the_row_count(spark, small_tables):
    counts = tables.item_event_counts(spark, small_tables).agg(F.sum("buys"), F.sum("clicks")).first()
    assert counts[0] == read_table(spark, small_tables, "buy_log").count()
    assert counts[1] == read_table(spark, small_tables, "click_log").count()


def test_word_counts_add_up_to_the_kept_words(spark, small_tables):
    total = tables.word_counts(spark, small_tables).agg(F.sum("n")).first()[0]
    assert total == tables.remove_stop_words(spark, small_tables).count()


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, small_tables, parts):
    clicks = read_table(spark, small_tables, "click_log")
    buys = read_table(spark, small_tables, "buy_log")
    base = [tuple(r) for r in reports.items_by_success_rate(buys, clicks).collect()]
    again = [tuple(r) for r in reports.items_by_success_rate(buys.repartition(parts), clicks.repartition(parts)).collect()]
    assert again == base
    base = [tuple(r) for r in reports.top_items_in_month(clicks).collect()]
    assert [tuple(r) for r in reports.top_items_in_month(clicks.repartition(parts)).collect()] == base


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_the_session_zone(spark, small_tables, zone):
    base = [tuple(r) for r in tables.hours_by_revenue(spark, small_tables).collect()]
    april = [tuple(r) for r in tables.top_items_in_month(spark, small_tables).collect()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [tuple(r) for r in tables.hours_by_revenue(spark, small_tables).collect()] == base
        assert [tuple(r) for r in tables.top_items_in_month(spark, small_tables).collect()] == april
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
