"""Readers and writers: Parquet tables, text and log files, saved aggregates and reports."""

from shoplens.sources.key_values import (
    read_key_values,
    read_report,
    read_report_lines,
    write_key_values,
    write_ranked_report,
)
from shoplens.sources.lake import read_table, table_path
from shoplens.sources.logs import (
    read_buy_log,
    read_click_log,
    read_log_records,
    read_mixed_log,
)
from shoplens.sources.text_files import read_lines, read_text_corpus

__all__ = [
    "read_key_values",
    "read_report",
    "read_report_lines",
    "write_key_values",
    "write_ranked_report",
    "read_table",
    "table_path",
    "read_buy_log",
    "read_click_log",
    "read_log_records",
    "read_mixed_log",
    "read_lines",
    "read_text_corpus",
]
