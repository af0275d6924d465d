"""The ranked reports, composed from operators over DataFrames.

Each function takes typed DataFrames and returns a lazy DataFrame; nothing
here reads or writes files.  Reports carry ``pos``, the 1-based place of a
row in report order, and are returned in that order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import checked_sum, wrap_to_int32
from shoplens.functions.text import DEFAULT_STOP_WORDS
from shoplens.operators import approx, commerce, ranking, sessions, text


def top_words(
    lines: DataFrame, k: int = 2000, col: str = "text", stop_words: Iterable[str] = DEFAULT_STOP_WORDS
) -> DataFrame:
    """``(word, n, pos)``: the ``k`` most frequent non-stop words of a table of text lines.

    Order: ``n`` descending, then ``word``; cut at ``k`` rows even inside a
    tie.  Counting is partial before the shuffle; the cut is a bounded top-k.
    """
    counts = text.word_counts(text.words_of(lines, col, stop_words))
    return ranking.top_k(counts, "n", "word", k)


def top_words_with_stop_list(
    lines: DataFrame, stop_list: DataFrame, k: int = 2000, col: str = "text"
) -> DataFrame:
    """As ``top_words``, also dropping words equal to an entry of ``stop_list.word``.

    The extra list is applied to the distinct words after counting, so the
    join sees the vocabulary rather than every occurrence.
    """
    counts = text.word_counts(text.words_of(lines, col))
    kept = text.remove_listed_stop_words(counts, stop_list)
    return ranking.top_k(kept, "n", "word", k)


def hours_by_revenue(buys: DataFrame) -> DataFrame:
    """``(hour, revenue, pos)``: revenue per hour of day over all dates, largest first.

    Ties go by hour.  There are at most 24 hours (and a null hour for null
    times), so numbering the result is a small single-partition step.
    """
    hours = commerce.revenue_by_hour(buys.select("ts", "price", "quantity"))
    return ranking.number_small(hours, [F.desc_nulls_last("revenue"), F.asc("hour")])


def legacy_hours_by_revenue(buys: DataFrame) -> DataFrame:
    """``(hour, revenue, pos)`` with each hour's 64-bit total wrapped to signed 32 bits.

    Matches reports printed by a 32-bit accumulator, for reconciling with
    them; the order follows the wrapped value.
    """
    hours = commerce.revenue_by_hour(buys.select("ts", "price", "quantity"))
    wrapped = hours.select("hour", wrap_to_int32("revenue").alias("revenue"))
    return ranking.number_small(wrapped, [F.desc_nulls_last("revenue"), F.asc("hour")])


def month_click_counts(clicks: DataFrame, month: int = 4) -> DataFrame:
    """``(item_id, clicks)`` over the rows of one calendar month, all years folded."""
    in_month = commerce.filter_month(clicks.select("ts", "item_id"), month)
    return commerce.item_click_counts(in_month)


def top_items_in_month(clicks: DataFrame, month: int = 4, k: int = 9) -> DataFrame:
    """``(item_id, clicks, pos)``: items of one month ranked ``k`` or better, ties kept whole."""
    return ranking.top_k_with_ties(month_click_counts(clicks, month), "clicks", "item_id", k)


def top_items_within(per_item: DataFrame, group: str, k: int = 9, few_groups: bool = False) -> DataFrame:
    """``(group, item_id, clicks, rank)``: the items of each group ranked ``k`` or better.

    rank = 1 + items of the same group with strictly more clicks, so whole
    tie groups are kept; a null group is a group of its own.  No step ranks
    a group's items in one window:

    1. each group's ``k``-th largest count comes from ``row_number() <= k``,
       which Spark trims per partition before the shuffle;
    2. items are kept when their count reaches their group's threshold;
    3. a rank is 1 + the kept items of the group with more clicks, read from
       a histogram of kept counts (at most ``k`` values per group).

    With ``few_groups`` (months, say) the thresholds and ranks are sent to all
    tasks whatever their estimated size; otherwise Spark decides by their size.
    """
    small = F.broadcast if few_groups else lambda table: table
    by_count = Window.partitionBy(group).orderBy(F.desc("clicks"))
    leaders = per_item.withColumn("_i", F.row_number().over(by_count)).where(F.col("_i") <= k)
    thresholds = leaders.groupBy(F.col(group).alias("_group")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("clicks")).otherwise(F.lit(0)).alias("_least")
    )
    kept = per_item.join(small(thresholds), F.col(group).eqNullSafe(F.col("_group"))).where(F.col("clicks") >= F.col("_least"))
    kept = kept.select(group, "item_id", "clicks")
    histogram = kept.groupBy(group, "clicks").agg(F.count(F.lit(1)).alias("_n"))
    above = by_count.rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        F.col(group).alias("_group"), F.col("clicks").alias("_clicks"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("bigint").alias("rank"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("clicks") == F.col("_clicks"))
    return kept.join(small(ranks), same).select(group, "item_id", "clicks", "rank")


def monthly_top_items(clicks: DataFrame, k: int = 9) -> DataFrame:
    """``(month, item_id, clicks, rank)`` for every month, all years folded, ranks ``k`` or better."""
    per_item = (
        clicks.select(F.month("ts").cast("int").alias("month"), "item_id")
        .where(F.col("month").isNotNull())
        .groupBy("month", "item_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_items_within(per_item, "month", k, few_groups=True)


def top_items_in_month_by_category(clicks: DataFrame, month: int = 4, k: int = 9) -> DataFrame:
    """``(category, item_id, clicks, rank)`` within each category for one calendar month of any year."""
    per_item = (
        commerce.filter_month(clicks.select("ts", "category", "item_id"), month)
        .groupBy("category", "item_id").agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_items_within(per_item, "category", k)


def hours_by_revenue_per_weekday(buys: DataFrame) -> DataFrame:
    """``(weekday, hour, revenue, pos)`` over all dates, largest first; weekday 1 is Monday.

    There are at most 168 rows, so numbering them is a small step.
    """
    rows = commerce.with_revenue(commerce.with_hour_of_day(buys.select("ts", "price", "quantity")))
    hours = rows.groupBy((F.weekday("ts") + 1).cast("int").alias("weekday"), "hour").agg(checked_sum("revenue").alias("revenue"))
    return ranking.number_small(hours, [F.desc_nulls_last("revenue"), F.asc("weekday"), F.asc("hour")])


def rising_items(clicks: DataFrame, least_clicks: int = 10, times: int = 2, weeks: int = 8) -> DataFrame:
    """``(item_id, week, clicks, past_clicks)``: items clicked far more often in a week than in the weeks before it.

    ``week`` is a Monday.  An item rises when it has at least ``least_clicks``
    clicks and at least ``times`` the mean of its past ``weeks`` calendar weeks;
    weeks without clicks count as 0, so a new item can rise.  The log's own first
    ``weeks`` weeks are not judged.  Clicks are counted per item and week before
    anything is compared, so a hot item has one row for each week.
    """
    weekly = (
        clicks.select("item_id", F.trunc(F.to_date("ts"), "week").alias("week")).dropna()
        .groupBy("item_id", "week").agg(F.count(F.lit(1)).alias("clicks"))
    )
    first = weekly.agg(F.min("week")).scalar()
    past = Window.partitionBy("item_id").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    return weekly.withColumn("past_clicks", F.coalesce(F.sum("clicks").over(past), F.lit(0).cast("bigint"))).where(
        (F.col("clicks") >= least_clicks) & (weeks * F.col("clicks") >= times * F.col("past_clicks"))
        & (F.col("week") >= F.date_add(first, 7 * weeks))
    )


def common_click_paths(clicks: DataFrame, k: int = 100) -> DataFrame:
    """``(first_item, second_item, third_item, sessions, pos)``: the ``k`` paths of three items that most sessions hold.

    Ties go by the items' ids, and the list is cut even inside a tie.
    """
    order = [F.desc("sessions"), F.asc("first_item"), F.asc("second_item"), F.asc("third_item")]
    return ranking.number_small(sessions.click_paths(clicks).orderBy(*order).limit(k), order)


def success_rates(buys: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(item_id, buys, clicks, success_rate)`` per item text, over items in either table."""
    events = commerce.combine_events(buys.select("item_id"), clicks.select("item_id"))
    return commerce.with_success_rate(commerce.item_event_counts(events))


def rank_success_rates(rates: DataFrame, limit: int | None = None) -> DataFrame:
    """``(item_id bigint, success_rate, pos)`` from per-item rates keyed by item text."""
    numeric = commerce.numeric_item_ids(rates.select("item_id", "success_rate"))
    return ranking.sort_by_rate(numeric, "success_rate", "item_id", limit)


def items_by_success_rate(buys: DataFrame, clicks: DataFrame, limit: int | None = None) -> DataFrame:
    """Every item ranked by buy rows ÷ click rows; ties by numeric item id.

    Items are grouped as text and read as numbers only afterwards, so
    ``009`` and ``9`` are two rows that both show 9.
    """
    return rank_success_rates(success_rates(buys, clicks), limit)


def approx_top_words(lines: DataFrame, k: int = 2000, col: str = "text", max_items: int = 10000) -> DataFrame:
    """``(word, n, pos)``: approximately the ``k`` most frequent non-stop words.

    ``n`` is a sketch estimate within 0.001 of the total word count; words
    clearly above the ``k``-th count are always returned and words clearly
    below it never are.  For corpora too large to count every word exactly.
    """
    estimates = approx.approx_item_counts(text.words_of(lines, col), "word", k, "n", max_items)
    return ranking.top_k(estimates, "n", "word", k)


def approx_top_items_in_month(
    clicks: DataFrame, month: int = 4, k: int = 9, max_items: int = 10000
) -> DataFrame:
    """``(item_id, clicks, pos)``: items whose estimated rank in ``month`` is ``k`` or better.

    Counts are sketch estimates within 0.001 of the month's click total;
    ties in the estimate are kept whole among all items that the sketch
    counts.
    """
    in_month = commerce.filter_month(clicks.select("ts", "item_id"), month)
    estimates = approx.approx_item_counts(in_month, "item_id", max_items, "clicks", max_items)
    kept = ranking.keep_top_ranks(estimates, "clicks", k)
    return ranking.number_small(kept, [F.desc("clicks"), F.asc("item_id")])
