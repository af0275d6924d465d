"""Operators on shop visits: what happened in a session, and which clicks led to its purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import checked_sum
from shoplens.operators.commerce import with_revenue
from shoplens.operators.parts import dealt, parts_for


def session_summary(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """One row per session found in either table, with its span, clicks, buys and revenue.

    Clicks are counted per session and item before sessions are put
    together, so the number of different items needs no distinct count.
    """
    bought = with_revenue(buys.select("session_id", "ts", "price", "quantity")).groupBy("session_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.lit(0).cast("bigint").alias("clicks"),
        F.lit(0).cast("bigint").alias("items_clicked"), F.count(F.lit(1)).alias("buys"), checked_sum("revenue").alias("revenue"),
    )
    clicked = clicks.groupBy("session_id", "item_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("clicks"),
        F.lit(1).cast("bigint").alias("items_clicked"), F.lit(0).cast("bigint").alias("buys"),
        F.lit(None).cast("bigint").alias("revenue"),
    ).drop("item_id")
    return clicked.unionByName(bought).groupBy("session_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("clicks").alias("clicks"),
        F.sum("items_clicked").alias("items_clicked"), F.sum("buys").alias("buys"), checked_sum("revenue").alias("revenue"),
    )


def match_buys_to_clicks(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """Purchases with ``clicked_at``: the last click on the item in the session, not after the purchase.

    Clicks and purchases of a session and item are put in order of time, clicks
    first where times are equal, and each purchase takes the last click so far.
    So the work grows with the rows and not with their pairs.
    """
    keys = ["session_id", "item_id"]
    rows = buys.select(*keys, F.struct(*buys.columns).alias("_buy"), F.col("ts").alias("_at"), F.lit(None).cast("timestamp_ntz").alias("_click"))
    seen = clicks.select(*keys, "ts").distinct().select(
        *keys, F.lit(None).cast(rows.schema["_buy"].dataType).alias("_buy"), F.col("ts").alias("_at"), F.col("ts").alias("_click")
    )
    so_far = Window.partitionBy(*keys).orderBy("_at", F.col("_buy").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = F.when(F.col("session_id").isNotNull() & F.col("item_id").isNotNull() & F.col("_at").isNotNull(), F.max("_click").over(so_far))
    return rows.unionByName(seen).withColumn("clicked_at", last).where("_buy IS NOT NULL").select("_buy.*", "clicked_at")


def click_paths(clicks: DataFrame) -> DataFrame:
    """``(first_item, second_item, third_item, sessions)``: in how many sessions three items were clicked one after another.

    Clicks at the same time go by item id, and clicks on one item in a row count
    as one.  Paths overlap.  Rows without a session, an item or a time are left out.
    A session is sorted once, and its paths are made and counted where it lies.
    There are as many tasks as the number of clicks asks for.
    """
    parts = parts_for(clicks.count())
    visit = Window.partitionBy("part", "session_id").orderBy("ts", "item_id")
    path = ["first_item", "second_item", "third_item"]
    moves = (
        dealt(clicks.select("session_id", "ts", "item_id").dropna(), parts, "session_id")
        .withColumn("_before", F.lag("item_id").over(visit)).where("_before IS NULL OR _before <> item_id")
    )
    paths = moves.select(
        "part", "session_id", F.lag("item_id", 2).over(visit).alias("first_item"), F.lag("item_id").over(visit).alias("second_item"),
        F.col("item_id").alias("third_item"),
    ).where("first_item IS NOT NULL")
    counts = paths.distinct().groupBy("part", *path).agg(F.count(F.lit(1)).alias("sessions"))
    return counts.repartition(parts, *path).groupBy(*path).agg(F.sum("sessions").alias("sessions"))
