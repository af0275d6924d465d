"""Physical plans: JVM-only expressions, partial aggregates, bounded top-k, pruned scans."""

from __future__ import annotations

import pytest

from shoplens.plans import reports, tables

REPORTS = [
    "top_words", "hours_by_revenue", "top_items_in_month", "items_by_success_rate",
    "word_counts", "item_event_counts", "monthly_top_items", "top_words_with_stop_list",
    "legacy_hours_by_revenue", "validate_log_lines", "classify_events", "approx_top_words",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, small_tables, name):
    plan = plan_text(getattr(tables, name)(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["word_counts", "item_click_counts", "item_event_counts", "revenue_by_hour"])
def test_partial_aggregate_before_the_shuffle(spark, small_tables, name):
    plan = plan_text(getattr(tables, name)(spark, small_tables))
    assert "partial_" in plan


def test_month_ranks_are_trimmed_before_the_shuffle(spark, small_tables):
    plan = plan_text(tables.monthly_top_items(spark, small_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan


def test_month_thresholds_are_broadcast_whatever_their_estimate(spark, small_tables):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = plan_text(tables.monthly_top_items(spark, small_tables))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_words_is_a_bounded_top_k(spark, small_tables):
    assert "TakeOrderedAndProject" in plan_text(tables.top_words(spark, small_tables))


def test_scans_read_only_the_needed_columns(spark, small_tables):
    hours = plan_text(tables.hours_by_revenue(spark, small_tables))
    assert "ReadSchema: struct<ts:timestamp_ntz,price:bigint,quantity:bigint>" in hours
    clicks = spark.read.parquet(f"{small_tables}/click_log.parquet")
    april = plan_text(reports.month_click_counts(clicks, 4))
    assert "ReadSchema: struct<ts:timestamp_ntz,item_id:string>" in april
