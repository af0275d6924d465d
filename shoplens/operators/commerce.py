"""Operators on typed click and buy tables.

Buys carry ``(session_id, ts, item_id, price, quantity)`` and clicks
``(session_id, ts, item_id, category)``; ``ts`` is a wall-clock
``timestamp_ntz``.  Item ids are grouped as exact text, so ``009`` and ``9``
are two items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import checked_product, checked_sum, hour_label, rate_as_float


def filter_month(df: DataFrame, month: int = 4, col: str = "ts") -> DataFrame:
    """Rows whose wall-clock month is ``month``, in any year; null times drop."""
    return df.where(F.month(col) == F.lit(month))


def with_hour_of_day(df: DataFrame, col: str = "ts", out: str = "hour") -> DataFrame:
    """Add the two-digit hour of day, ``00`` to ``23``; null time gives null."""
    return df.withColumn(out, hour_label(col))


def with_revenue(df: DataFrame, out: str = "revenue") -> DataFrame:
    """Add ``price * quantity`` in 64 bits; null if either is null; overflow raises."""
    return df.withColumn(out, checked_product("price", "quantity"))


def revenue_by_hour(buys: DataFrame) -> DataFrame:
    """``(hour, revenue)``: summed revenue per hour-of-day label over all dates.

    Takes buys with or without ``hour`` and ``revenue`` columns.  The sum is
    64-bit, skips nulls, is null when every revenue of the hour is null and
    raises on overflow.
    """
    if "hour" not in buys.columns:
        buys = with_hour_of_day(buys)
    if "revenue" not in buys.columns:
        buys = with_revenue(buys)
    return buys.groupBy("hour").agg(checked_sum("revenue").alias("revenue"))


def item_click_counts(clicks: DataFrame, col: str = "item_id") -> DataFrame:
    """``(item_id, clicks)``: number of click rows per item, repeats included."""
    return clicks.groupBy(col).agg(F.count(F.lit(1)).alias("clicks"))


def combine_events(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Tagged union ``(item_id, kind)``: one ``buy`` row per buy, one ``click`` per click."""
    return buys.select("item_id", F.lit("buy").alias("kind")).unionByName(
        clicks.select("item_id", F.lit("click").alias("kind"))
    )


def item_event_counts(events: DataFrame) -> DataFrame:
    """``(item_id, buys, clicks)`` from tagged events in one grouping pass.

    This is a full outer join of per-item buy and click counts done without a
    join: one shuffle, with partial counts before it.  An item seen on one
    side only gets 0 on the other.
    """
    return events.groupBy("item_id").agg(
        F.count_if(F.col("kind") == "buy").alias("buys"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
    )


def with_success_rate(counts: DataFrame, out: str = "success_rate") -> DataFrame:
    """Add buys / clicks as a 32-bit float, or 1.0 for an item never clicked."""
    return counts.withColumn(out, rate_as_float("buys", "clicks"))


def numeric_item_ids(df: DataFrame, col: str = "item_id") -> DataFrame:
    """Read ``col`` as a 64-bit integer; text that is not one raises.

    Ids are grouped as text first, so ``009`` and ``9`` stay two rows that
    both show 9 afterwards.
    """
    parsed = F.col(col).try_cast("bigint")
    checked = F.when(
        parsed.isNull() & F.col(col).isNotNull(),
        F.raise_error(F.concat(F.lit("item id is not a 64-bit integer: "), F.col(col))),
    ).otherwise(parsed)
    return df.withColumn(col, checked)
