"""Approximate heavy hitters with bounded count error.

Built on Spark's frequent-items sketch aggregates (``approx_top_k_*``).
Every task folds its rows into a sketch of at most ``max_items`` counters,
so memory per task and the data shuffled are bounded whatever the input
size or skew.  Sketches are merged in two levels: first into ``fanout``
groups in parallel, then once more, so no single task merges a sketch from
every input partition.

With ``max_items`` counters the estimate of any item's count is within
about ``3.5 / max_items`` of the total count (the sketch's a-priori bound);
the default of 10,000 keeps the error under 0.001 of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_item_counts(
    df: DataFrame, col: str, k: int, out: str = "n", max_items: int = 10000, fanout: int = 64
) -> DataFrame:
    """``(col, out)``: the ``k`` items of ``col`` with the largest estimated counts."""
    if k > max_items:
        raise ValueError("k must not exceed max_items")
    bucket = F.pmod(F.spark_partition_id(), F.lit(fanout)).alias("_bucket")
    partial = df.select(bucket, F.col(col).alias("_item")).where(F.col("_item").isNotNull())
    sketches = partial.groupBy("_bucket").agg(
        F.call_function("approx_top_k_accumulate", F.col("_item"), F.lit(max_items)).alias("_sketch")
    )
    merged = sketches.agg(
        F.call_function("approx_top_k_combine", F.col("_sketch"), F.lit(max_items)).alias("_sketch")
    )
    top = merged.select(
        F.explode(F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(k))).alias("_e")
    )
    return top.select(F.col("_e.item").alias(col), F.col("_e.count").cast("bigint").alias(out))
