"""Streaming queries that keep the aggregates and reports current."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import folders
from shoplens.operators import commerce, ranking, records, text
from shoplens.sources.key_values import write_ranked_report
from shoplens.sources.keyed_table import committed_versions, read_keyed_table, upsert_latest


#: Partitions of totals by hour of day, which have at most 24 keys.
HOUR_PARTITIONS = 4


def parquet_stream(
    spark: SparkSession,
    folder: str,
    name_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` (optionally only names matching a glob).

    Subfolders are searched too, so a table saved as a folder of part files is
    streamed whole; ``folder`` may also be a table that is a single file.  The
    schema is taken from the files already there, so it is fixed when the stream
    starts.
    """
    if folders.is_file(spark, folder):  # streams read folders and patterns only
        parent, _, name = folder.rpartition("/")
        folder = f"{parent or '.'}/{{{name}}}"
    batch = spark.read.option("recursiveFileLookup", "true")
    stream = spark.readStream.option("recursiveFileLookup", "true")
    if name_pattern is not None:
        batch = batch.option("pathGlobFilter", name_pattern)
        stream = stream.option("pathGlobFilter", name_pattern)
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.schema(batch.parquet(folder).schema).parquet(folder)


def _start(
    df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: dict | None,
    name: str,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the query; ``partitions`` limits those of its state where there are few keys."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if partitions is None:
        return writer.start()
    # A query takes the session's settings when it starts and keeps them.
    settings, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = settings.get(name)
    settings.set(name, str(min(int(usual), partitions)))
    try:
        return writer.start()
    finally:
        settings.set(name, usual)


def _refuse_lost_state(spark: SparkSession, table_path: str, checkpoint_path: str) -> None:
    """Raise when a new query would start counting from nothing over a table that already has totals."""
    started = folders.exists(spark, f"{checkpoint_path.rstrip('/')}/metadata")
    if not started and committed_versions(spark, table_path):
        raise ValueError(
            f"{table_path} holds totals, but {checkpoint_path} is no query's checkpoint: "
            "restart with the checkpoint that made them, or write to a new table"
        )


def _upsert_into(output_path: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(changes: DataFrame, batch_id: int) -> None:
        upsert_latest(changes, output_path, key, version=batch_id + 1)

    return write


def start_revenue_by_hour(
    buys: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(hour, revenue)`` totals current while buy rows stream in."""
    _refuse_lost_state(buys.sparkSession, output_path, checkpoint_path)
    totals = commerce.revenue_by_hour(buys.select("ts", "price", "quantity"))
    return _start(totals, _upsert_into(output_path, ["hour"]), checkpoint_path, trigger, "revenue_by_hour", HOUR_PARTITIONS)


def start_item_click_counts(
    clicks: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(item_id, clicks)`` counts current while click rows stream in."""
    _refuse_lost_state(clicks.sparkSession, output_path, checkpoint_path)
    counts = commerce.item_click_counts(clicks.select("item_id"))
    return _start(counts, _upsert_into(output_path, ["item_id"]), checkpoint_path, trigger, "item_click_counts")


def start_success_rates(
    buys: DataFrame,
    clicks: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``(item_id, buys, clicks, success_rate)`` current while both logs stream in."""
    _refuse_lost_state(buys.sparkSession, output_path, checkpoint_path)
    events = commerce.combine_events(buys.select("item_id"), clicks.select("item_id"))
    rates = commerce.with_success_rate(commerce.item_event_counts(events))
    return _start(rates, _upsert_into(output_path, ["item_id"]), checkpoint_path, trigger, "success_rates")


def start_word_counts(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    col: str = "text",
) -> StreamingQuery:
    """Keep ``(word, n)`` counts of non-stop words current while text lines stream in."""
    _refuse_lost_state(lines.sparkSession, output_path, checkpoint_path)
    counts = text.word_counts(text.words_of(lines.select(col), col))
    return _start(counts, _upsert_into(output_path, ["word"]), checkpoint_path, trigger, "word_counts")


def start_top_items_in_month(
    clicks: DataFrame,
    counts_path: str,
    report_path: str,
    checkpoint_path: str,
    month: int = 4,
    k: int = 9,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the month's tie-aware top-items report current while clicks stream in.

    Per-item counts of the month are kept in state and upserted into the
    keyed table at ``counts_path``; after each batch the whole report is
    rewritten from that table as one ordered ``item<TAB>clicks`` file.
    """
    _refuse_lost_state(clicks.sparkSession, counts_path, checkpoint_path)
    in_month = commerce.filter_month(clicks.select("ts", "item_id"), month)
    counts = commerce.item_click_counts(in_month)

    def write(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        upsert_latest(changes, counts_path, ["item_id"], version=batch_id + 1)
        saved = read_keyed_table(spark, counts_path)
        kept = ranking.keep_top_ranks(saved, "clicks", k)
        write_ranked_report(kept, report_path, "item_id", "clicks", [F.desc("clicks"), F.asc("item_id")])

    return _start(counts, write, checkpoint_path, trigger, "top_items_in_month")


def start_hours_by_revenue_from_files(
    spark: SparkSession,
    input_path: str,
    totals_path: str,
    report_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch ``input_path`` for buy log files and keep the hours-by-revenue report current.

    Each file is read once (the checkpoint remembers which files were
    taken).  Hour totals live in state and are upserted into the keyed table
    at ``totals_path``; after each batch the ordered report is rewritten.  A
    bad record fails the query.
    """
    _refuse_lost_state(spark, totals_path, checkpoint_path)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(input_path).withColumnRenamed("value", "line")
    buys = records.buy_records(records.log_records(lines, "line"))
    totals = commerce.revenue_by_hour(buys.select("ts", "price", "quantity"))

    def write(changes: DataFrame, batch_id: int) -> None:
        upsert_latest(changes, totals_path, ["hour"], version=batch_id + 1)
        saved = read_keyed_table(changes.sparkSession, totals_path)
        write_ranked_report(
            saved, report_path, "hour", "revenue", [F.desc("revenue"), F.asc("hour")], small=True
        )

    return _start(totals, write, checkpoint_path, trigger, "hours_by_revenue_from_files", HOUR_PARTITIONS)
