"""Structured Streaming versions of the aggregates and reports.

Each ``start_*`` function takes a streaming DataFrame, an output location
and a checkpoint folder, and returns the running ``StreamingQuery``.
Running totals live in Spark's checkpointed state store; after every
micro-batch the changed totals are upserted into a keyed table (see
``shoplens.sources.keyed_table``) or the full report is rewritten.  A
restarted query resumes from its checkpoint: no input row is lost or
counted twice, and a replayed batch rewrites the same table version.
"""

from shoplens.streaming.loading import load_logs, read_bad_records, read_loaded
from shoplens.streaming.running import (
    parquet_stream,
    start_hours_by_revenue_from_files,
    start_item_click_counts,
    start_revenue_by_hour,
    start_success_rates,
    start_top_items_in_month,
    start_word_counts,
)

__all__ = [
    "load_logs",
    "parquet_stream",
    "read_bad_records",
    "read_loaded",
    "start_hours_by_revenue_from_files",
    "start_item_click_counts",
    "start_revenue_by_hour",
    "start_success_rates",
    "start_top_items_in_month",
    "start_word_counts",
]
