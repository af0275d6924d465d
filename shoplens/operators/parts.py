"""Rows dealt to as many tasks as a table's size asks for, so that a task needs no more memory as the table grows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows for each part.
PART_ROWS = 500_000


def parts_for(rows: int) -> int:
    """Number of parts for work on so many rows."""
    return max(1, math.ceil(rows / PART_ROWS))


def dealt(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``rows`` with their ``part``, a number by their keys; each part is one task's.

    Groupings, windows and joins by ``part`` and more columns then need no other exchange.
    """
    return rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).repartitionById(parts, "part")
