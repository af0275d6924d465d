"""Mix documents of several sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of tokens its queue has served up to and
including it, divided by the source's target.  Serving all queues in order of
finish time and stopping at the total budget gives each source its target.

A running total over a whole source, or over all documents, would need one
task for all of its rows.  Both totals are taken in two steps instead: sums
per range of the sort key, then a running total inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of a sort key per running total.
RANGE_BITS = 12


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take ``weights`` in turn, and divide ``share``
    times the total size by them.  A target stops at ``max_repeats`` times
    its source's size; the excess goes to the other sources by weight until
    no target is above its limit.

    Source i reaches its limit exactly when giving every source the same
    amount per unit of weight as i's limit would not exceed the budget.
    """
    if not 0 < share <= max_repeats:
        raise ValueError("share must be above 0 and at most max_repeats")
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = sizes.select(
        "source", "source_size", weight.alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        (F.sum("source_size").over(every) * F.lit(float(share))).alias("budget"),
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    upto = by_level.rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("weight").over(every) - F.sum("weight").over(upto)
    full = F.sum("most").over(upto) + F.col("most") / F.col("weight") * after <= F.col("budget")
    table = table.withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(
        F.least("most", F.col("weight") * left / open_weight)
    )
    return table.select("source", "source_size", target.alias("target"))


def _queued(docs: DataFrame, source: Column, size: Column, key: Column, seed: int, **mix) -> DataFrame:
    """Documents with their source's target and the tokens their queue has served before and with them."""
    order = F.xxhash64(F.lit(seed), key)
    rows = docs.select(
        F.struct("*").alias("doc"), source.cast("string").alias("source"),
        size.cast("bigint").alias("size"), order.alias("order"),
        F.shiftright(order, 64 - RANGE_BITS).alias("range"),
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("served", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **mix)
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("source_of"), F.col("r.range").alias("range_of"),
        "served", "source_size", "target",
    )
    within = Window.partitionBy("source", "range").orderBy("order", "size")
    return (
        rows.withColumn("inside", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(ranges, F.col("source").eqNullSafe(F.col("source_of")) & (F.col("range") == F.col("range_of")))
        .select("doc", "size", "source_size", "target", (F.col("served") + F.col("inside")).alias("served"))
    )


def _finish_times(max_repeats: int) -> list[Column]:
    """Finish times of a document's first, second, ... turn; a source without a target is never served."""
    return [
        F.when(F.col("target") > 0, (F.col("served") + turn * F.col("source_size")) / F.col("target"))
        for turn in range(max_repeats)
    ]


def _last_served(queued: DataFrame, share: float, max_repeats: int) -> Column:
    """Scalar subquery: the largest finish time up to which everything served fits the budget."""
    turns = queued.select("size", F.explode(F.array(*_finish_times(max_repeats))).alias("finish")).where(
        F.col("finish").isNotNull()
    ).withColumn("range", F.floor(F.col("finish") * F.lit(1 << RANGE_BITS)))
    budget = F.lit(share / max_repeats) * F.sum("range_size").over(Window.partitionBy())
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = turns.groupBy("range").agg(F.sum("size").alias("range_size")).select(
        "range", (F.sum("range_size").over(upto) - F.col("range_size")).alias("before"),
        F.sum("range_size").over(upto).alias("after"), budget.alias("budget"),
    )
    cut = ranges.where(F.col("after") > F.col("budget")).agg(
        F.min(F.struct("range", "before", "budget")).alias("cut")
    ).select("cut.*")
    # Only the range in which the budget ends is sorted; rows with equal finish times stand together.
    ties = turns.join(F.broadcast(cut), "range").groupBy("finish").agg(
        F.sum("size").alias("size"), F.first("before").alias("before"), F.first("budget").alias("budget")
    )
    total = F.col("before") + F.sum("size").over(Window.orderBy("finish"))
    last = ties.withColumn("total", total).where(F.col("total") <= F.col("budget")).agg(F.max("finish")).scalar()
    start = cut.select(F.col("range") / F.lit(float(1 << RANGE_BITS))).scalar()
    # No cut: the budget holds every turn.  No row of the cut range fits: everything before it does.
    return F.coalesce(last, start - F.lit(1e-12), F.lit(float("inf")))


def mix_sources(
    docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17,
) -> DataFrame:
    """Say how often each document is taken into a mix of ``share`` times all tokens.

    Returns one row per row of ``docs``: ``doc`` (the row itself as a struct,
    so that no column name can clash), ``size``, ``source_size``, ``target``
    and ``copies`` (0 to ``max_repeats``).  The same rows give the same mix.

    A null source is a source of its own; a null size counts as 0.  Rows
    with equal keys keep their places in the queue by size.  Empty documents
    have no effect on any total.  An empty table gives an empty mix.
    """
    mix = {"weights": weights, "share": share, "max_repeats": max_repeats}
    size = F.coalesce(size, F.lit(0))
    queued = _queued(docs, F.col(source), size, F.col(key), seed, **mix)
    light = _queued(
        docs.select(F.col(source), F.col(key), size.alias("size_")), F.col(source), F.col("size_"), F.col(key), seed, **mix
    )
    last = _last_served(light, share, max_repeats)
    taken = [F.when(finish <= F.col("last"), 1).otherwise(0) for finish in _finish_times(max_repeats)]
    return queued.withColumn("last", last).select(
        "doc", "size", "source_size", "target", sum(taken[1:], taken[0]).alias("copies")
    )
