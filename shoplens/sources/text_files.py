"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, col: str = "text", with_file: bool = False) -> DataFrame:
    """Read a file, folder (searched recursively) or glob as one row per line.

    Lines end at LF, CR or CRLF and keep everything else, blanks included.
    Files and folders whose names start with ``_`` or ``.`` are skipped, and
    compressed files (``.gz``, ``.bz2`` …) are read as their contents.  With
    ``with_file`` a ``file`` column names the file each line came from.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    cols = [F.col("value").alias(col)]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("file"))
    return raw.select(*cols)


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every text file under ``path`` as ``(text)``."""
    return read_lines(spark, path, "text")
