"""Folders in whatever file system holds them: what they hold, and which of them a table comes from.

Writers replace whole folders, so they ask here first whether that would delete
their own input.  All calls to the file system API of Spark's JVM are in this
module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Folders that checkpointed tables were made from, by application and table.
_made_from: dict[tuple[str, int], list[str]] = {}


def _open(spark: SparkSession, path: str):
    """The file system of ``path``, and the path in it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _open(spark, path)
    return files.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    files, place = _open(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    files, place = _open(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []


def create_empty(spark: SparkSession, path: str) -> None:
    files, place = _open(spark, path)
    files.create(place).close()


def resolved(spark: SparkSession, path: str) -> str:
    """Full address of a folder, the same for every way of writing its path."""
    files, place = _open(spark, path)
    place = files.makeQualified(place).toUri()
    return f"{files.getUri()}|{place.getPath().rstrip('/')}/"


def refuse_overlap(spark: SparkSession, **folders: str) -> None:
    """Raise if any two of the named folders are the same or one lies in the other."""
    places = [(name, path, resolved(spark, path)) for name, path in folders.items()]
    for i, (name, path, place) in enumerate(places):
        for other_name, other_path, other in places[:i]:
            if place.startswith(other) or other.startswith(place):
                raise ValueError(
                    f"refusing to start: {other_name} ({other_path}) and {name} ({path}) need separate folders"
                )


def _checkpoint(leaf) -> tuple[str, int] | None:
    """Name of the checkpointed table that a leaf of a plan reads, if it does."""
    if leaf.getClass().getSimpleName() != "LogicalRDD" or not leaf.rdd().isCheckpointed():
        return None
    return leaf.rdd().sparkContext().applicationId(), leaf.rdd().id()


def sources(df: DataFrame) -> list[str] | None:
    """Folders that ``df`` is read from; None if it goes back to a checkpoint of unknown origin."""
    leaves, found = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if (table := _checkpoint(leaf)) is not None:
            if table not in _made_from:
                return None
            found += _made_from[table]
        elif leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(i).toString() for i in range(roots.size())]
    return found


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, remembering the folders that its rows come from."""
    origin, out = sources(df), df.checkpoint(eager=True)
    if origin is not None:
        leaves = out._jdf.queryExecution().analyzed().collectLeaves()
        _made_from[_checkpoint(leaves.apply(0))] = origin
    return out


def refuse_own_input(df: DataFrame, path: str, read_from: Sequence[str] | None = None) -> None:
    """Raise when writing ``df`` to ``path`` would delete some of its own input.

    A table that was checkpointed no longer shows where its rows come from.  If
    the library did it, it remembers; otherwise name the folders in
    ``read_from``, or write to a folder that does not exist yet.
    """
    spark = df.sparkSession
    found = sources(df) if read_from is None else [*read_from, *(sources(df) or [])]
    if found is None:
        if names(spark, path):
            raise ValueError(
                f"refusing to replace {path}: the rows to write were checkpointed, so they may be read from there; "
                "name the folders that they come from"
            )
        return
    target = resolved(spark, path)
    for folder in found:
        source = resolved(spark, folder)
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"refusing to replace {path}: the rows to write are read from {folder}")
