"""A keyed Parquet table that is updated by writing whole new versions.

Layout: ``<table>/version=<n>/`` holds version ``n`` as Parquet files; a
version counts once Spark has committed it (its ``_SUCCESS`` marker
exists).  Readers see the highest committed version.  An update never
overwrites the version it reads from, so a failed update leaves the table
as it was, and rewriting version ``n`` from version ``n - 1`` again gives
the same result, which makes per-batch updates safe to replay.

Every version holds each key once: updates group by the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import folders


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at ``path``, ascending."""
    found = [name for name in folders.names(spark, path) if name.startswith("version=")]
    return sorted(
        int(name.split("=", 1)[1]) for name in found if folders.exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")
    )


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def read_keyed_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest committed version of the table (or ``version`` when given)."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version of a keyed table at {path}")
    chosen = versions[-1] if version is None else version
    if chosen not in versions:
        raise FileNotFoundError(f"version {chosen} of {path} is not committed")
    return spark.read.parquet(version_path(path, chosen))


def _base(spark: SparkSession, path: str, below: int | None) -> DataFrame | None:
    versions = [v for v in committed_versions(spark, path) if below is None or v < below]
    return spark.read.parquet(version_path(path, versions[-1])) if versions else None


def _next_version(spark: SparkSession, path: str) -> int:
    versions = committed_versions(spark, path)
    return versions[-1] + 1 if versions else 1


def write_keyed_table(df: DataFrame, path: str, key: Sequence[str], version: int | None = None) -> int:
    """Save ``df`` as a new version; raises if a key appears twice.  Returns the version."""
    spark = df.sparkSession
    version = _next_version(spark, path) if version is None else version
    once = df.withColumn("_copies", F.count(F.lit(1)).over(_by(key)))
    checked = once.where(
        F.when(F.col("_copies") > 1, F.raise_error(F.lit("a key appears twice"))).otherwise(F.lit(True))
    ).drop("_copies")
    checked.write.mode("overwrite").parquet(version_path(path, version))
    return version


def _by(key: Sequence[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*key)


def merge_add(
    batch: DataFrame, path: str, key: Sequence[str], measures: Sequence[str], version: int | None = None
) -> int:
    """Upsert ``batch`` into the table, adding its ``measures`` to those already saved.

    A key in both gets the sum, a new key is inserted and a key absent from
    the batch keeps its value.  This is a full outer merge done as one
    union and one grouping (partial sums before the shuffle), with no join.
    Returns the new version.
    """
    spark = batch.sparkSession
    version = _next_version(spark, path) if version is None else version
    cols = [*key, *measures]
    base = _base(spark, path, version)
    rows = batch.select(*cols) if base is None else base.select(*cols).unionByName(batch.select(*cols))
    merged = rows.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures])
    merged.write.mode("overwrite").parquet(version_path(path, version))
    return version


def upsert_latest(changes: DataFrame, path: str, key: Sequence[str], version: int | None = None) -> int:
    """Upsert ``changes`` into the table: their rows replace saved rows with the same key.

    Done as one union and one grouping that keeps, per key, the row from the
    newer side, so ``changes`` is read once.  Returns the new version.
    """
    spark = changes.sparkSession
    version = _next_version(spark, path) if version is None else version
    values = [c for c in changes.columns if c not in key]
    fresh = changes.select(*key, F.struct(*values).alias("_row"), F.lit(1).alias("_side"))
    base = _base(spark, path, version)
    rows = fresh
    if base is not None:
        rows = base.select(*key, F.struct(*values).alias("_row"), F.lit(0).alias("_side")).unionByName(fresh)
    latest = rows.groupBy(*key).agg(F.max_by("_row", "_side").alias("_row"))
    latest.select(*key, "_row.*").write.mode("overwrite").parquet(version_path(path, version))
    return version
