"""DataFrame-to-DataFrame operators that compose with ``DataFrame.transform``."""

from shoplens.operators.commerce import (
    combine_events,
    filter_month,
    item_click_counts,
    item_event_counts,
    numeric_item_ids,
    revenue_by_hour,
    with_hour_of_day,
    with_revenue,
    with_success_rate,
)
from shoplens.operators.ranking import (
    keep_top_ranks,
    kth_largest,
    number_in_file_order,
    number_in_order,
    number_small,
    sort_by_measure,
    sort_by_rate,
    top_k,
    top_k_order,
    top_k_rows,
    top_k_with_ties,
)
from shoplens.operators.records import (
    bad_records,
    buy_records,
    classify_events,
    click_records,
    log_records,
)
from shoplens.operators.text import (
    normalize_words,
    remove_listed_stop_words,
    remove_stop_words,
    tokenize,
    word_counts,
    words_of,
)

__all__ = [
    "bad_records",
    "buy_records",
    "classify_events",
    "click_records",
    "log_records",
    "combine_events",
    "filter_month",
    "item_click_counts",
    "item_event_counts",
    "numeric_item_ids",
    "revenue_by_hour",
    "with_hour_of_day",
    "with_revenue",
    "with_success_rate",
    "keep_top_ranks",
    "kth_largest",
    "number_in_file_order",
    "number_in_order",
    "number_small",
    "sort_by_measure",
    "sort_by_rate",
    "top_k",
    "top_k_order",
    "top_k_rows",
    "top_k_with_ties",
    "normalize_words",
    "remove_listed_stop_words",
    "remove_stop_words",
    "tokenize",
    "word_counts",
    "words_of",
]
