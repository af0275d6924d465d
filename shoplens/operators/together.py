"""Which items shoppers look at in the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.parts import dealt, parts_for

#: Items of one session that a task compares with each other.
BLOCK_ITEMS = 500


def session_items(clicks: DataFrame) -> DataFrame:
    """Each item of each session once, with the ``part`` in which the session's items are together."""
    rows = clicks.select("session_id", "item_id").where("session_id IS NOT NULL AND item_id IS NOT NULL")
    return dealt(rows, parts_for(clicks.count()), "session_id").distinct()


def in_blocks(clicks: DataFrame, block_items: int = BLOCK_ITEMS) -> tuple[DataFrame, DataFrame]:
    """The items of each session twice, so that each two meet in one group of (session_id, block, other_block).

    The items of a large session are dealt into blocks, and each two blocks meet
    in a group of their own.  A session with few items is a single block.
    """
    items = session_items(clicks)
    n = F.count(F.lit(1)).over(Window.partitionBy("part", "session_id"))
    items = items.withColumn("n", n).where("n > 1").select(
        "session_id", "item_id", F.ceil(F.col("n") / block_items).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        items.select("session_id", F.col("item_id").alias("first_item"), own.alias("block"), every.alias("other_block")),
        items.select("session_id", F.col("item_id").alias("second_item"), every.alias("block"), own.alias("other_block")),
    )


def pair_counts(clicks: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(first_item, second_item, sessions)``: in how many sessions two items were both clicked.

    Each pair is counted once, with the smaller item first, and already where it is made.
    There are as many tasks as the number of pairs asks for, so those are counted first.
    """
    group, pair = ["session_id", "block", "other_block"], ["first_item", "second_item"]
    sizes = session_items(clicks).groupBy("part", "session_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    parts = parts_for(sizes.agg(F.sum(F.expr("n * (n - 1) / 2"))).first()[0] or 0)
    first, second = (dealt(side, parts, *group) for side in in_blocks(clicks, block_items))
    counts = (
        first.join(second, ["part", *group]).where("first_item < second_item")
        .groupBy("part", *pair).agg(F.count(F.lit(1)).alias("sessions"))
    )
    return counts.repartition(parts, *pair).groupBy(*pair).agg(F.sum("sessions").alias("sessions"))


def items_clicked_together(clicks: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item_id, other_item_id, sessions, pos)``: for each item the ``k`` others most often clicked in its sessions.

    Ties go by the other item's id, and the list is cut even inside a tie.
    Repeated clicks change nothing.  Rows without a session or an item are left out.
    """
    pairs = pair_counts(clicks, block_items)
    both = pairs.select("sessions", F.explode(F.array(
        F.struct(F.col("first_item").alias("item_id"), F.col("second_item").alias("other_item_id")),
        F.struct(F.col("second_item").alias("item_id"), F.col("first_item").alias("other_item_id")),
    )).alias("pair")).select("pair.*", "sessions")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("sessions"), "other_item_id"))
    return both.withColumn("pos", place).where(F.col("pos") <= k).select(
        "item_id", "other_item_id", "sessions", F.col("pos").cast("bigint").alias("pos")
    )
