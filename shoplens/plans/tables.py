"""Reports and operators run over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``click_log``, ``buy_log``, ``click_lines``, ``buy_lines``,
``corpus_lines``, ``stop_list``) and returns a DataFrame.  Full sorts run when
called and leave their sorted rows in the checkpoint folder; the others are
lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import commerce, ranking, records, sessions, text, together
from shoplens.plans import reports
from shoplens.sources.lake import read_table


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").select("path", "line_no", "text")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_log")


def _buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "buy_log")


def _log_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name).select("path", "line_no", "line")


# Text ---------------------------------------------------------------------


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, token)``: every whitespace-separated token of the corpus."""
    return text.tokenize(_corpus(spark, tables_dir))


def normalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, word)``: corpus tokens as lower-case ASCII words."""
    return text.normalize_words(text.tokenize(_corpus(spark, tables_dir)))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, word)``: corpus words without the default stop words."""
    return text.words_of(_corpus(spark, tables_dir))


def remove_listed_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, word)``: corpus words without the entries of ``stop_list``."""
    words = text.normalize_words(text.tokenize(_corpus(spark, tables_dir)))
    return text.remove_listed_stop_words(words, read_table(spark, tables_dir, "stop_list"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of every non-stop word of the corpus."""
    return text.word_counts(text.words_of(_corpus(spark, tables_dir).select("text")))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, pos)``: the 2,000 most frequent non-stop words of the corpus."""
    return reports.top_words(_corpus(spark, tables_dir).select("text"))


def top_words_with_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, pos)``: top 2,000 words without default or ``stop_list`` stop words."""
    return reports.top_words_with_stop_list(
        _corpus(spark, tables_dir).select("text"), read_table(spark, tables_dir, "stop_list")
    )


# Buys and hours -----------------------------------------------------------


def with_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy rows with their two-digit wall-clock ``hour``."""
    return commerce.with_hour_of_day(_buys(spark, tables_dir))


def with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy rows with ``revenue`` = price × quantity."""
    return commerce.with_revenue(_buys(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour, revenue)``: revenue per hour of day over all dates."""
    return commerce.revenue_by_hour(_buys(spark, tables_dir).select("ts", "price", "quantity"))


def hours_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour, revenue, pos)``: hours of the day by revenue, largest first."""
    return reports.hours_by_revenue(_buys(spark, tables_dir))


def legacy_hours_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hour, revenue, pos)`` with totals wrapped to signed 32 bits."""
    return reports.legacy_hours_by_revenue(_buys(spark, tables_dir))


# Clicks and items ---------------------------------------------------------


def filter_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows of April, any year."""
    return commerce.filter_month(_clicks(spark, tables_dir), 4)


def item_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks)``: click rows per item."""
    return commerce.item_click_counts(_clicks(spark, tables_dir).select("item_id"))


def sort_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks, pos)``: every item by clicks descending, then item id."""
    return ranking.sort_by_measure(item_click_counts(spark, tables_dir), "clicks", "item_id")


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks, pos)``: the 25 most clicked items, cut even inside a tie."""
    return ranking.top_k(item_click_counts(spark, tables_dir), "clicks", "item_id", 25)


def top_k_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks, pos)``: items ranked 25 or better by clicks, ties kept whole."""
    return ranking.top_k_with_ties(item_click_counts(spark, tables_dir), "clicks", "item_id", 25)


def top_items_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks, pos)``: April's items ranked 9 or better, ties kept whole."""
    return reports.top_items_in_month(_clicks(spark, tables_dir), 4, 9)


def monthly_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(month, item_id, clicks, rank)``: each month's items ranked 9 or better."""
    return reports.monthly_top_items(_clicks(spark, tables_dir), 9)


# Buys against clicks ------------------------------------------------------


def combine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, kind)``: buy rows and click rows as one tagged table."""
    return commerce.combine_events(_buys(spark, tables_dir), _clicks(spark, tables_dir))


def item_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, buys, clicks)`` per item text."""
    return commerce.item_event_counts(combine_events(spark, tables_dir))


def with_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, buys, clicks, success_rate)`` per item text."""
    return reports.success_rates(_buys(spark, tables_dir), _clicks(spark, tables_dir))


def items_by_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id bigint, success_rate, pos)``: every item by its buy-to-click ratio."""
    return reports.items_by_success_rate(_buys(spark, tables_dir), _clicks(spark, tables_dir))


def sort_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of ``items_by_success_rate``."""
    return reports.items_by_success_rate(_buys(spark, tables_dir), _clicks(spark, tables_dir), 10)


# Raw log lines ------------------------------------------------------------


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, kind)`` for every record of the click and buy log lines."""
    lines = _log_lines(spark, tables_dir, "click_lines").unionByName(
        _log_lines(spark, tables_dir, "buy_lines")
    )
    return records.classify_events(records.log_records(lines.select("line")))


def validate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, path, line_no, record)``: records the log readers would reject."""
    return records.bad_records(
        _log_lines(spark, tables_dir, "click_lines"), _log_lines(spark, tables_dir, "buy_lines")
    )


# Approximate reports ------------------------------------------------------


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, pos)``: approximate top 2,000 non-stop words with bounded count error."""
    return reports.approx_top_words(_corpus(spark, tables_dir).select("text"))


def approx_top_items_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, clicks, pos)``: approximate top April items with bounded count error."""
    return reports.approx_top_items_in_month(_clicks(spark, tables_dir))


# Sessions and finer cuts ----------------------------------------------------


def hours_by_revenue_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(weekday, hour, revenue, pos)``: revenue per weekday and hour of day, largest first."""
    return reports.hours_by_revenue_per_weekday(_buys(spark, tables_dir))


def top_items_in_month_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(category, item_id, clicks, rank)``: April's most clicked items within each category."""
    return reports.top_items_in_month_by_category(_clicks(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session with its clicks, purchases and revenue."""
    return sessions.session_summary(_clicks(spark, tables_dir), _buys(spark, tables_dir))


def match_buys_to_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the last earlier click on its item in the same session."""
    return sessions.match_buys_to_clicks(_buys(spark, tables_dir), _clicks(spark, tables_dir))


def items_clicked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, other_item_id, sessions, pos)``: the ten items most often clicked in the same sessions as each item."""
    return together.items_clicked_together(_clicks(spark, tables_dir), 10)


def rising_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, week, clicks, past_clicks)``: items clicked at least twice as often as in their past 8 weeks."""
    return reports.rising_items(_clicks(spark, tables_dir))


def common_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first_item, second_item, third_item, sessions, pos)``: the 100 most frequent paths of three items."""
    return reports.common_click_paths(_clicks(spark, tables_dir))
