"""Readers for headerless comma-separated click and buy log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.records import buy_records, classify_events, click_records, log_records
from shoplens.sources.text_files import read_lines


def read_log_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every log file under ``path``, with ``record`` and ``fields``."""
    return log_records(read_lines(spark, path, "line"), "line")


def read_buy_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed buys ``(session_id, ts, item_id, price, quantity)`` from buy log files.

    Fails on the first record lacking a field, with a bad time, or with a
    price or quantity that is not an integer.
    """
    return buy_records(read_log_records(spark, path))


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed clicks ``(session_id, ts, item_id, category)`` from click log files.

    Fails on the first record with fewer than 3 fields or a bad time.
    """
    return click_records(read_log_records(spark, path))


def read_mixed_log(spark: SparkSession, path: str) -> DataFrame:
    """``(item_id, kind)`` for one folder holding click and buy files together.

    File names play no part: a record with exactly 5 fields is a buy, any
    other a click.  Times and prices are not read.
    """
    return classify_events(read_log_records(spark, path))
