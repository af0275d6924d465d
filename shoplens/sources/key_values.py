"""Saved aggregates and ranked reports as ``key<TAB>value`` text files.

An aggregate folder holds part files of ``key<TAB>value`` lines with no
header, quoting or escaping.  A ranked report is the same format in exactly
one file whose line order is the report order.  Both can be read back with
the types they were written with, so writing then reading is the identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import folders
from shoplens.folders import checkpointed, refuse_own_input
from shoplens.operators.ranking import number_in_file_order, require_checkpoint_dir
from shoplens.sources.text_files import read_lines

# A saved line: a key, which may be empty or hold blanks, then a tab, then a value.
LINE_PATTERN = "^([^\\t]*)\\t([^\\t]*)$"


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(value)`` text lines ``key<TAB>value``; a null, a tab or a line end in either raises."""
    k = F.col(key).cast("string")
    v = F.col(value).cast("string")
    line = F.when(
        k.isNull() | v.isNull() | k.rlike("[\\t\\n\\r]") | v.rlike("[\\t\\n\\r]"),
        F.raise_error(F.lit(f"a null, tab or line end in {key} or {value} cannot be written as a key<TAB>value line")),
    ).otherwise(F.concat(k, F.lit("\t"), v))
    return df.select(line.alias("value"))


def write_key_values(
    df: DataFrame, path: str, key: str, value: str, partitions: int | None = None,
    read_from: Sequence[str] | None = None,
) -> None:
    """Save ``df`` as ``key<TAB>value`` part files in ``path``, replacing what was there.

    With ``partitions`` the rows are spread evenly over exactly that many
    part files, some of them empty if there are fewer rows; otherwise each
    partition of ``df`` with any rows writes one.  A folder that the rows come
    from is never replaced; ``read_from`` names such folders where ``df`` was
    checkpointed by the caller.
    """
    refuse_own_input(df, path, read_from)
    lines = key_value_lines(df, key, value)
    if partitions is not None:
        lines = lines.repartition(partitions)
    lines.write.mode("overwrite").text(path)
    if partitions is not None:
        _add_empty_parts(df.sparkSession, path, partitions)


def _add_empty_parts(spark: SparkSession, path: str, partitions: int) -> None:
    """Create the part files that Spark leaves out because their partitions are empty."""
    written = {name[:10] for name in folders.names(spark, path)}
    for name in (f"part-{i:05d}" for i in range(partitions)):
        if name not in written:
            folders.create_empty(spark, f"{path.rstrip('/')}/{name}-empty.txt")


def parse_key_values(
    lines: DataFrame, names: Sequence[str], types: Sequence[str], col: str = "text"
) -> DataFrame:
    """Typed ``(key, value)`` columns from ``key<TAB>value`` lines; a bad line raises."""
    line = F.col(col)
    key_text = F.regexp_extract(line, LINE_PATTERN, 1)
    value_text = F.regexp_extract(line, LINE_PATTERN, 2)

    def typed(text: Column, type_name: str) -> Column:
        return text if type_name == "string" else text.try_cast(type_name)

    key, value = typed(key_text, types[0]), typed(value_text, types[1])
    bad = ~line.rlike(LINE_PATTERN) | key.isNull() | value.isNull()
    message = F.concat(
        F.lit(f"not a key<TAB>value line of types {types[0]}/{types[1]}: "), line
    )
    checked = lines.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    others = [c for c in lines.columns if c != col]
    return checked.select(*others, key.alias(names[0]), value.alias(names[1]))


def read_key_values(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = ("key", "value"),
    types: Sequence[str] = ("string", "bigint"),
) -> DataFrame:
    """Reload a saved aggregate with the given column names and Spark types.

    A line without a tab, or with a key or value that does not parse as its
    type, raises.  String keys are kept exactly as written.
    """
    return parse_key_values(read_lines(spark, path), names, types)


def write_ranked_report(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    order: Sequence[Column | str],
    small: bool = False,
    read_from: Sequence[str] | None = None,
) -> None:
    """Save ``df`` as one ``key<TAB>value`` file ordered by ``order``, replacing ``path``.

    The sort runs across the cluster and its result is checkpointed; one task
    then only concatenates the sorted partitions into the single file.  With
    ``small`` (a result of a few thousand rows) the sort runs in that task.  A
    folder that the rows come from is never replaced; ``read_from`` names such
    folders where ``df`` was checkpointed by the caller.
    """
    refuse_own_input(df, path, read_from)
    if small:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        require_checkpoint_dir(df)
        ordered = checkpointed(df.orderBy(*order)).coalesce(1)
    key_value_lines(ordered, key, value).write.mode("overwrite").text(path)


def read_report(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = ("key", "value"),
    types: Sequence[str] = ("string", "bigint"),
    pos: str = "pos",
) -> DataFrame:
    """Read a ranked report back as typed rows with ``pos``, the 1-based line number."""
    numbered = number_in_file_order(read_lines(spark, path), pos)
    return parse_key_values(numbered, names, types).select(*names, pos)


def read_report_lines(spark: SparkSession, path: str, pos: str = "pos") -> DataFrame:
    """A report's raw lines ``(line, pos)`` in file order."""
    return number_in_file_order(read_lines(spark, path, "line"), pos)
