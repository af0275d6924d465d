"""Ranking operators: full sorts, top-k with a hard cut and top-k with whole ties.

Every report carries ``pos``, the 1-based place of a row in report order.

Two ways of numbering rows are used.  When a result is small by
construction (at most ``k`` rows, or one row per hour of day) a single
``row_number`` window is cheapest.  When it can be as large as the input,
rows are sorted across the cluster, materialised once with ``checkpoint()``
in the session's checkpoint folder, and numbered from per-partition row
counts, so no step ever gathers the data into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.folders import checkpointed

ColumnLike = Column | str


def _cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_small(df: DataFrame, order: Sequence[ColumnLike], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based place in ``order`` for a result known to be small.

    Uses one global window, so it must only see bounded inputs such as the
    output of ``limit(k)``.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("bigint"))


def number_in_file_order(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based place of each row in the order ``df`` produces them.

    ``df`` must produce the same partitions with the same rows on every
    evaluation: a file scan or a checkpointed table.  Row counts per
    partition (one small row each) are broadcast and turned into offsets.
    """
    tagged = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def require_checkpoint_dir(df: DataFrame) -> None:
    """Fail early with advice when the session has no checkpoint folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before building reports that may be as large as their input"
        )


def number_in_order(df: DataFrame, order: Sequence[ColumnLike], name: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` across the cluster and add ``name`` = 1-based place.

    The sorted rows are checkpointed, so the numbering reads a fixed table
    and lineage is cut; the result is returned in report order.
    """
    require_checkpoint_dir(df)
    ordered = checkpointed(df.orderBy(*_cols(order)))
    return number_in_file_order(ordered, name)


def sort_by_measure(df: DataFrame, measure: str, key: str, name: str = "pos") -> DataFrame:
    """Every row, by ``measure`` descending and then ``key`` ascending, with ``pos``."""
    return number_in_order(df, [F.desc(measure), F.asc(key)], name)


def sort_by_rate(
    df: DataFrame, measure: str = "success_rate", key: str = "item_id", limit: int | None = None,
    name: str = "pos",
) -> DataFrame:
    """Sort by a float ``measure`` descending, ties by ``key`` ascending as a number.

    ``key`` must already be numeric (see ``numeric_item_ids``).  With
    ``limit`` the first ``limit`` rows are kept, cut even inside a tie.
    """
    order = [F.desc(measure), F.asc(key)]
    if limit is None:
        return number_in_order(df, order, name)
    return number_small(df.orderBy(*order).limit(limit), order, name)


def top_k_order(measure: str, key: str) -> list[Column]:
    """Report order of ``top_k``: measure descending, upper-cased key, then key."""
    return [F.desc(measure), F.asc(F.upper(F.col(key))), F.asc(key)]


def top_k_rows(df: DataFrame, measure: str, key: str, k: int = 2000) -> DataFrame:
    """The first ``k`` rows in ``top_k_order``, without numbering.

    A hard cut at ``k``, even inside a tie.  Spark plans this as a
    per-partition top-k followed by a merge of at most ``k`` rows per
    partition, never a full sort.
    """
    return df.orderBy(*top_k_order(measure, key)).limit(k)


def top_k(df: DataFrame, measure: str, key: str, k: int = 2000, name: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, then upper-cased ``key``, then ``key``, with ``pos``."""
    return number_small(top_k_rows(df, measure, key, k), top_k_order(measure, key), name)


def kth_largest(df: DataFrame, measure: str, k: int) -> Column:
    """Scalar subquery: the ``k``-th largest value of ``measure``, counting repeats.

    Null when ``df`` has fewer than ``k`` non-null values.  Computed with a
    bounded top-k, so it costs one pass and a merge of ``k`` values per
    partition.
    """
    values = df.select(measure).where(F.col(measure).isNotNull())
    top = values.orderBy(F.desc(measure)).limit(k)
    return top.agg(F.when(F.count(F.lit(1)) >= k, F.min(measure))).scalar()


def top_k_with_ties(
    df: DataFrame, measure: str, key: str, k: int = 9, name: str = "pos"
) -> DataFrame:
    """Rows ranked ``k`` or better, where rank = 1 + rows with a strictly larger measure.

    A tie group is kept whole when fewer than ``k`` rows come before it, so
    more than ``k`` rows may return and no group is capped.  A row's rank is
    at most ``k`` exactly when its measure is at least the ``k``-th largest
    measure, so the operator filters on that one scalar instead of ranking
    every row in a single global window.  Output order: ``measure``
    descending, then ``key`` ascending.
    """
    return number_in_order(keep_top_ranks(df, measure, k), [F.desc(measure), F.asc(key)], name)


def keep_top_ranks(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose rank by ``measure`` (1 + rows strictly larger) is at most ``k``, unordered."""
    threshold = kth_largest(df, measure, k)
    return df.where(threshold.isNull() | (F.col(measure) >= threshold))
