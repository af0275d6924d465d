"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: (node, root).

    ``links`` has columns (a, b) of one type that can be ordered.  In each
    round a node takes the smallest root among its own and its neighbours',
    and then the root that this one has, so paths halve as well as grow.
    Every round is checkpointed; only the number of changes reaches the
    driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("of")).agg(F.min("root").alias("near"))
        )
        nearer = roots.join(near, F.col("node") == F.col("of")).select(
            "node", "root", F.least("root", "near").alias("next")
        )
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = nearer.join(above, "next").select(
            "node", F.least("next", "above").alias("root"), (F.least("next", "above") < F.col("root")).alias("changed")
        ).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots
