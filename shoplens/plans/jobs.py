"""File-to-file jobs: read log or text files, save the aggregate, write the report.

Every job takes an input path, an aggregate folder and a report folder.  It
first saves its full aggregate as ``key<TAB>value`` part files, then ranks
that saved aggregate into a one-file report.  The second half is available
on its own (``rerank_saved_*``): after a stop, a report can be rebuilt from
the saved aggregate without reading the input again.

The three folders must not overlap; a job checks that before it writes anything.

Each job returns the written report read back as typed rows with ``pos``,
its 1-based line number.  Any bad record or failed step raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.folders import refuse_overlap
from shoplens.functions.measures import wrap_to_int32
from shoplens.operators import commerce, ranking, text
from shoplens.plans import reports
from shoplens.sources.key_values import (
    read_key_values,
    read_report,
    write_key_values,
    write_ranked_report,
)
from shoplens.sources.logs import read_buy_log, read_click_log, read_mixed_log
from shoplens.sources.text_files import read_text_corpus

WORD_TYPES = ("string", "bigint")
HOUR_TYPES = ("string", "bigint")
ITEM_CLICK_TYPES = ("string", "bigint")
RATE_TYPES = ("bigint", "float")


# Top words ----------------------------------------------------------------


def top_words_job(
    spark: SparkSession,
    input_path: str,
    aggregate_path: str,
    report_path: str,
    k: int = 2000,
    partitions: int = 10,
) -> DataFrame:
    """Count every non-stop word under ``input_path``; report the ``k`` most frequent.

    The aggregate folder gets ``word<TAB>n`` for every word in ``partitions``
    part files.  Files whose names start with ``_`` or ``.`` are skipped.
    """
    refuse_overlap(spark, input=input_path, aggregate=aggregate_path, report=report_path)
    counts = text.word_counts(text.words_of(read_text_corpus(spark, input_path)))
    write_key_values(counts, aggregate_path, "word", "n", partitions)
    return rerank_saved_word_counts(spark, aggregate_path, report_path, k)


def rerank_saved_word_counts(
    spark: SparkSession, aggregate_path: str, report_path: str, k: int = 2000
) -> DataFrame:
    """Rebuild the top-``k`` word report from a saved ``word<TAB>n`` folder."""
    counts = read_key_values(spark, aggregate_path, ("word", "n"), WORD_TYPES)
    not_a_word = F.raise_error(F.concat(F.lit("not a word in a saved word count: "), F.col("word")))
    counts = counts.where(F.when(F.col("word").rlike("^[^ \\t\\f]+$"), F.lit(True)).otherwise(not_a_word))
    top = ranking.top_k_rows(counts, "n", "word", k)
    write_ranked_report(top, report_path, "word", "n", ranking.top_k_order("n", "word"), small=True)
    return read_report(spark, report_path, ("word", "n"), WORD_TYPES)


# Hours by revenue ---------------------------------------------------------


def hours_by_revenue_job(
    spark: SparkSession, input_path: str, aggregate_path: str, report_path: str
) -> DataFrame:
    """Sum buy revenue per hour of day from buy log files; report hours largest first."""
    refuse_overlap(spark, input=input_path, aggregate=aggregate_path, report=report_path)
    buys = read_buy_log(spark, input_path).select("ts", "price", "quantity")
    write_key_values(commerce.revenue_by_hour(buys), aggregate_path, "hour", "revenue")
    return rerank_saved_hour_revenue(spark, aggregate_path, report_path)


def rerank_saved_hour_revenue(spark: SparkSession, aggregate_path: str, report_path: str) -> DataFrame:
    """Rebuild the hours-by-revenue report from a saved ``hour<TAB>revenue`` folder."""
    hours = read_key_values(spark, aggregate_path, ("hour", "revenue"), HOUR_TYPES)
    write_ranked_report(hours, report_path, "hour", "revenue", [F.desc("revenue"), F.asc("hour")], small=True)
    return read_report(spark, report_path, ("hour", "revenue"), HOUR_TYPES)


# Top items in a month -----------------------------------------------------


def top_items_in_month_job(
    spark: SparkSession,
    input_path: str,
    aggregate_path: str,
    report_path: str,
    month: int = 4,
    k: int = 9,
) -> DataFrame:
    """Count clicks per item in ``month`` from click log files; report ranks ``k`` or better."""
    refuse_overlap(spark, input=input_path, aggregate=aggregate_path, report=report_path)
    clicks = read_click_log(spark, input_path)
    ranking.require_checkpoint_dir(clicks)
    counts = reports.month_click_counts(clicks, month)
    write_key_values(counts, aggregate_path, "item_id", "clicks")
    return rerank_saved_item_clicks(spark, aggregate_path, report_path, k)


def rerank_saved_item_clicks(
    spark: SparkSession, aggregate_path: str, report_path: str, k: int = 9
) -> DataFrame:
    """Rebuild the tie-aware top-items report from a saved ``item<TAB>clicks`` folder."""
    counts = read_key_values(spark, aggregate_path, ("item_id", "clicks"), ITEM_CLICK_TYPES)
    kept = ranking.keep_top_ranks(counts, "clicks", k)
    write_ranked_report(kept, report_path, "item_id", "clicks", [F.desc("clicks"), F.asc("item_id")])
    return read_report(spark, report_path, ("item_id", "clicks"), ITEM_CLICK_TYPES)


# Items by success rate ----------------------------------------------------


def items_by_success_rate_job(
    spark: SparkSession, input_path: str, aggregate_path: str, report_path: str
) -> DataFrame:
    """Rank every item by buy records ÷ click records from one folder of mixed log files.

    The aggregate folder gets ``item<TAB>rate`` for every item text in one
    part file; the report reads item ids as numbers.
    """
    refuse_overlap(spark, input=input_path, aggregate=aggregate_path, report=report_path)
    events = read_mixed_log(spark, input_path)
    ranking.require_checkpoint_dir(events)
    rates = commerce.with_success_rate(commerce.item_event_counts(events))
    write_key_values(rates, aggregate_path, "item_id", "success_rate", partitions=1)
    return rerank_saved_success_rates(spark, aggregate_path, report_path)


def rerank_saved_success_rates(spark: SparkSession, aggregate_path: str, report_path: str) -> DataFrame:
    """Rebuild the full success-rate report from a saved ``item<TAB>rate`` folder."""
    rates = read_key_values(spark, aggregate_path, ("item_id", "success_rate"), RATE_TYPES)
    order = [F.desc("success_rate"), F.asc("item_id")]
    write_ranked_report(rates, report_path, "item_id", "success_rate", order)
    return read_report(spark, report_path, ("item_id", "success_rate"), RATE_TYPES)


# Reports in the old layout -----------------------------------------------


def legacy_report_files(
    spark: SparkSession,
    corpus_path: str,
    buy_path: str,
    click_path: str,
    mixed_path: str,
    output_path: str,
) -> DataFrame:
    """Write the four reports as older jobs printed them, for comparison as text.

    ``output_path`` gets four one-file reports: ``top_words``,
    ``hours_by_revenue`` (each hour's total wrapped to signed 32 bits, as a
    32-bit accumulator printed it), ``top_items_in_month`` and
    ``items_by_success_rate``.  Lines are ``key<TAB>value`` with integers in
    decimal and rates as Java prints a float.  Returns ``(report, line, pos)``.
    """
    from shoplens.sources.key_values import read_report_lines

    for name, path in {"corpus": corpus_path, "buys": buy_path, "clicks": click_path, "mixed": mixed_path}.items():
        refuse_overlap(spark, **{name: path}, output=output_path)
    base = output_path.rstrip("/")
    words = text.word_counts(text.words_of(read_text_corpus(spark, corpus_path)))
    write_ranked_report(
        ranking.top_k_rows(words, "n", "word", 2000), f"{base}/top_words", "word", "n",
        ranking.top_k_order("n", "word"), small=True,
    )
    hours = commerce.revenue_by_hour(read_buy_log(spark, buy_path).select("ts", "price", "quantity"))
    wrapped = hours.select("hour", wrap_to_int32("revenue").alias("revenue"))
    write_ranked_report(
        wrapped, f"{base}/hours_by_revenue", "hour", "revenue",
        [F.desc("revenue"), F.asc("hour")], small=True,
    )
    april = reports.month_click_counts(read_click_log(spark, click_path), 4)
    write_ranked_report(
        ranking.keep_top_ranks(april, "clicks", 9), f"{base}/top_items_in_month", "item_id", "clicks",
        [F.desc("clicks"), F.asc("item_id")],
    )
    rates = commerce.with_success_rate(commerce.item_event_counts(read_mixed_log(spark, mixed_path)))
    numeric = commerce.numeric_item_ids(rates.select("item_id", "success_rate"))
    write_ranked_report(
        numeric, f"{base}/items_by_success_rate", "item_id", "success_rate",
        [F.desc("success_rate"), F.asc("item_id")],
    )
    names = ("top_words", "hours_by_revenue", "top_items_in_month", "items_by_success_rate")
    parts = [
        read_report_lines(spark, f"{base}/{n}").select(F.lit(n).alias("report"), "line", "pos")
        for n in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
