"""Small saved summaries of each day, from which reports on any range of days are made without the logs.

A summary is a sketch of bounded size, however many rows it covers, and sketches
of several days can be put together.  Each day is a partition of its own: saving
days replaces just these, so new days are added without touching earlier ones
and a run that was stopped can be repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.folders import refuse_own_input
from shoplens.operators.commerce import with_revenue

VISITORS = "item_id string, visitors binary, day date"
VALUES = "purchases bigint, purchase_values binary, day date"
#: Base-2 logarithm of the registers of a visitor sketch: a standard error of 0.6 %.
VISITOR_REGISTERS = 15
#: Accuracy of a value sketch: ranks are within 0.4 %.
VALUE_ACCURACY = 1000


def _save(summaries: DataFrame, path: str) -> None:
    refuse_own_input(summaries, path)
    (
        summaries.hint("rebalance", F.col("day")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    )


def save_visitors(clicks: DataFrame, path: str) -> None:
    """Save who looked at each item, for each day of ``clicks``, which must hold these days whole.

    Rows without a time, an item or a session are left out.
    """
    rows = clicks.select(F.to_date("ts").alias("day"), "item_id", "session_id").dropna()
    _save(rows.groupBy("day", "item_id").agg(F.hll_sketch_agg("session_id", VISITOR_REGISTERS).alias("visitors")), path)


def visitors_per_item(spark: SparkSession, path: str, first_day: str | date, last_day: str | date) -> DataFrame:
    """``(item_id, visitors)``: about how many sessions clicked each item from ``first_day`` to ``last_day``.

    A session counts once however many days it clicked the item on.  Only the
    summaries of these days are read.
    """
    days = spark.read.schema(VISITORS).parquet(path).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("item_id").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))


def save_purchase_values(buys: DataFrame, path: str) -> None:
    """Save how purchase values are spread, for each day of ``buys``, which must hold these days whole.

    A value is price times quantity.  Unknown values, 0 and corrections below 0 are left out.
    """
    rows = with_revenue(buys.select("ts", "price", "quantity")).where("revenue > 0 AND ts IS NOT NULL")
    _save(rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.kll_sketch_agg_bigint("revenue", VALUE_ACCURACY).alias("purchase_values")
    ), path)


def purchase_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """``(weekday, purchases, median, p95)`` of the purchase values of all saved days; weekday 1 is Monday.

    ``purchases`` is exact.  The others are values that occurred, with a rank within 1 % of the one asked for.
    """
    days = spark.read.schema(VALUES).parquet(path)
    weekdays = days.groupBy((F.weekday("day") + 1).cast("int").alias("weekday")).agg(
        F.sum("purchases").alias("purchases"), F.kll_merge_agg_bigint("purchase_values", VALUE_ACCURACY).alias("all")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("all", F.lit(q))
    return weekdays.select("weekday", "purchases", quantile(0.5).alias("median"), quantile(0.95).alias("p95"))
