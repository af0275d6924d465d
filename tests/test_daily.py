"""Daily summaries: their errors, and days that are added or replaced."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.sources import daily
from shoplens.sources.lake import read_table


def files(folder):
    return {f.parent.name: {g.name for g in f.parent.glob("*.parquet")} for f in Path(folder).glob("day=*/*.parquet")}


def test_visitors_of_any_days(spark, scratch):
    """Item i has 4 ** i sessions a day, half of which come back the next day."""
    def clicks(day):
        rows = spark.range(8).select("id", F.explode(F.sequence(F.lit(1), F.pow(F.lit(4), "id").cast("int"))).alias("n"))
        return rows.select(F.lit(f"2014-11-0{day} 10:00:00").cast("timestamp_ntz").alias("ts"), F.col("id").cast("string").alias("item_id"),
                           (F.col("n") + day * F.ceil(F.pow(F.lit(4), "id") / 2)).alias("session_id"))

    path = f"{scratch}/visitors"
    daily.save_visitors(clicks(1).unionByName(clicks(2)).unionByName(clicks(2)), path)
    before = files(path)
    daily.save_visitors(clicks(3), path)
    daily.save_visitors(clicks(3), path)  # repeated after a stop, say
    assert len(files(path)) == 3 and all(files(path)[day] == names for day, names in before.items())
    for first, last in ((1, 1), (1, 3), (2, 3)):
        found = dict(map(tuple, daily.visitors_per_item(spark, path, f"2014-11-0{first}", f"2014-11-0{last}").collect()))
        assert len(found) == 8
        for i in range(8):
            true = 4**i + (last - first) * -(-(4**i) // 2)
            assert abs(found[str(i)] - true) <= max(1, 0.05 * true)
    sizes = spark.read.parquet(path).groupBy("item_id").agg(F.max(F.length("visitors")).alias("n")).collect()
    assert {r.item_id: r.n < 1000 for r in sizes}["0"] and max(r.n for r in sizes) < 40_000


def test_quantiles_are_near_the_true_ones(spark, scratch, small_tables):
    buys = read_table(spark, small_tables, "buy_log")
    daily.save_purchase_values(buys, f"{scratch}/values")
    values = {}
    for r in buys.select("ts", (F.col("price") * F.col("quantity")).alias("v")).where("v > 0").collect():
        values.setdefault(r.ts.isoweekday(), []).append(r.v)
    found = daily.purchase_value_quantiles(spark, f"{scratch}/values").collect()
    assert {r.weekday: r.purchases for r in found} == {day: len(all_) for day, all_ in values.items()}
    for r in found:
        for q, v in ((0.5, r.median), (0.95, r.p95)):
            of_day = values[r.weekday]
            assert v in of_day
            assert sum(x < v for x in of_day) / len(of_day) <= q + 0.01
            assert sum(x <= v for x in of_day) / len(of_day) >= q - 0.01


def test_summaries_are_not_written_over_their_own_input(spark, scratch):
    spark.range(1).select(F.lit("a").alias("item_id"), F.lit(1).alias("session_id"), F.current_timestamp().alias("ts")).write.parquet(f"{scratch}/clicks")
    with pytest.raises(ValueError, match="read from"):
        daily.save_visitors(spark.read.parquet(f"{scratch}/clicks"), f"{scratch}/clicks")
