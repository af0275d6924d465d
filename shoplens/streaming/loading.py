"""Load newly arrived log files into typed tables.

Exporters drop click and buy log files into two folders.  Each run takes the
files that no earlier run has taken, adds their good records to a saved click
table and a saved buy table, and sets bad records aside as they were written.

Three streams do the work, one for each table.  A table keeps its stream's
progress in a folder of its own, ``_progress``, so the two cannot be parted.  A
stream adds whole batches: readers see a batch's files once it is complete, and
after a stop the next run repeats only what was not.  So however often and
wherever a run is stopped, every record ends up in its table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.folders import refuse_overlap
from shoplens.operators.records import log_records, typed_buys, typed_clicks

CLICKS = "session_id bigint, ts timestamp_ntz, item_id string, category string"
BUYS = "session_id bigint, ts timestamp_ntz, item_id string, price bigint, quantity bigint"
BAD = "source string, file string, record string"
#: How long after newer files an older one may still arrive.
ANY_AGE = "36500d"


def _new_records(spark: SparkSession, folder: str, files_per_batch: int | None) -> DataFrame:
    """Records of the files in a folder, with the ``file`` that each comes from."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return log_records(reader.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")))


def _append(rows: DataFrame, table: str) -> StreamingQuery:
    return (
        rows.writeStream.format("parquet").option("checkpointLocation", f"{table.rstrip('/')}/_progress")
        .trigger(availableNow=True).start(table)
    )


def load_logs(
    spark: SparkSession, click_folder: str, buy_folder: str, click_table: str, buy_table: str, bad_table: str,
    files_per_batch: int | None = None,
) -> None:
    """Add the records of new files in the two folders to the saved tables.

    A file counts as new by its path, so files are not to be changed once they
    are there.  Names starting with ``_`` or ``.`` are skipped.  A record is bad
    when a field is missing, a number is not a 64-bit integer or the time is not
    an ISO-8601 date-time; a click's category may be missing.  Bad records go to
    ``bad_table`` with their file.
    """
    refuse_overlap(
        spark, clicks=click_folder, buys=buy_folder, click_table=click_table, buy_table=buy_table, bad_table=bad_table
    )
    clicks = typed_clicks(_new_records(spark, click_folder, files_per_batch))
    buys = typed_buys(_new_records(spark, buy_folder, files_per_batch))

    def bad(records: DataFrame, source: str) -> DataFrame:
        return records.where(~F.col("good")).select(F.lit(source).alias("source"), "file", "record")

    queries = [
        _append(clicks.where("good").select("session_id", "ts", "item_id", "category"), click_table),
        _append(buys.where("good").select("session_id", "ts", "item_id", "price", "quantity"), buy_table),
        _append(bad(clicks, "clicks").unionByName(bad(buys, "buys")), bad_table),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_loaded(spark: SparkSession, click_table: str, buy_table: str) -> DataFrame:
    """Both loaded tables as one, with the ``kind`` of each row; the other kind's columns are null."""
    clicks, buys = spark.read.schema(CLICKS).parquet(click_table), spark.read.schema(BUYS).parquet(buy_table)
    rows = clicks.withColumn("kind", F.lit("click")).unionByName(buys.withColumn("kind", F.lit("buy")), allowMissingColumns=True)
    return rows.select("kind", "session_id", "ts", "item_id", "category", "price", "quantity")


def read_bad_records(spark: SparkSession, bad_table: str) -> DataFrame:
    """Records set aside, as they were written: (source, file, record)."""
    return spark.read.schema(BAD).parquet(bad_table)
