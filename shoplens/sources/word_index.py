"""An index of a corpus by word, saved so that one word is found without reading the rest.

Rows are sorted by word across all files and within each, and the files are cut
into small row groups.  A look-up compares the word with the first and last word
of each row group, which the files' footers hold, and reads only those between
which it can lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.folders import refuse_own_input
from shoplens.operators.text import words_of

INDEX = "word string, path string, n bigint, lines array<bigint>"
#: Size of a row group before compression.
GROUP_BYTES = 4 << 20


def index_words(lines: DataFrame) -> DataFrame:
    """``(word, path, n, lines)``: where each non-stop word of ``(path, line_no, text)`` occurs, and how often in a file."""
    return words_of(lines.select("path", "line_no", "text")).groupBy("word", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines")
    )


def write_word_index(lines: DataFrame, index_path: str, group_bytes: int = GROUP_BYTES) -> None:
    """Index ``(path, line_no, text)`` and save the index, replacing the one that is there.

    A word that many files have may fill several output files, so it never ends
    up in a single task.
    """
    refuse_own_input(lines, index_path)
    order = ["word", "path"]
    (
        index_words(lines).repartitionByRange(*order).sortWithinPartitions(*order)
        .write.mode("overwrite").option("parquet.block.size", group_bytes).parquet(index_path)
    )


def read_word_index(spark: SparkSession, index_path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(index_path)


def find_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Files and lines that hold ``word``, given in lower case as the reports print it."""
    return read_word_index(spark, index_path).where(F.col("word") == word)
