"""Streaming aggregates: batches, stop and restart, and the keyed output table."""

from __future__ import annotations

import datetime as dt
import os

from shoplens import streaming
from shoplens.sources.key_values import read_report
from shoplens.sources.keyed_table import (
    committed_versions,
    merge_add,
    read_keyed_table,
    upsert_latest,
    write_keyed_table,
)

ONCE = {"availableNow": True}
CLICK_SCHEMA = "session_id long, ts timestamp_ntz, item_id string, category string"


def add_clicks(spark, folder, name, rows):
    spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def clicks(n, item, month=4):
    return [(i, dt.datetime(2014, month, 1 + i % 28, i % 24), item, None) for i in range(n)]


def test_item_counts_survive_a_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    add_clicks(spark, src, "b1", clicks(50, "hot") + clicks(2, "009") + clicks(2, "9"))
    stream = streaming.parquet_stream(spark, src, max_files_per_trigger=1)
    streaming.start_item_click_counts(stream, out, ckpt, ONCE).awaitTermination()
    first = {r.item_id: r.clicks for r in read_keyed_table(spark, out).collect()}
    assert first == {"hot": 50, "009": 2, "9": 2}
    # New files land while the query is stopped; the restart takes only those.
    add_clicks(spark, src, "b2", clicks(30, "hot") + clicks(1, "new"))
    add_clicks(spark, src, "b3", clicks(3, "009"))
    streaming.start_item_click_counts(streaming.parquet_stream(spark, src, max_files_per_trigger=1),
                                      out, ckpt, ONCE).awaitTermination()
    final = {r.item_id: r.clicks for r in read_keyed_table(spark, out).collect()}
    assert final == {"hot": 80, "009": 5, "9": 2, "new": 1}
    assert len(committed_versions(spark, out)) == 3
    # Restarting with no new input changes nothing.
    streaming.start_item_click_counts(streaming.parquet_stream(spark, src), out, ckpt, ONCE).awaitTermination()
    assert {r.item_id: r.clicks for r in read_keyed_table(spark, out).collect()} == final


def test_top_items_report_is_rewritten_per_batch(spark, scratch):
    src = f"{scratch}/src"
    add_clicks(spark, src, "b1", clicks(5, "a") + clicks(4, "b") + clicks(9, "c", month=5))
    add_clicks(spark, src, "b2", clicks(3, "b") + clicks(1, "d"))
    q = streaming.start_top_items_in_month(
        streaming.parquet_stream(spark, src, max_files_per_trigger=1),
        f"{scratch}/counts", f"{scratch}/report", f"{scratch}/ckpt", k=2, trigger=ONCE)
    q.awaitTermination()
    rows = [tuple(r) for r in read_report(spark, f"{scratch}/report", ("item_id", "clicks")).collect()]
    assert rows == [("b", 7, 1), ("a", 5, 2)]


def test_hours_report_from_landing_files(spark, scratch):
    watched = f"{scratch}/watched"
    os.makedirs(watched)
    with open(f"{watched}/f1.dat", "w") as f:
        f.write("1,2014-04-06T18:44:00.000Z,100,1200,2\n")
    args = (spark, watched, f"{scratch}/totals", f"{scratch}/report", f"{scratch}/ckpt", ONCE)
    streaming.start_hours_by_revenue_from_files(*args).awaitTermination()
    with open(f"{watched}/f2.dat", "w") as f:
        f.write("2,2014-05-07T18:01:00.000Z,101,600,1 3,2014-04-06T09:40:00.000Z,100,500,3\n")
    streaming.start_hours_by_revenue_from_files(*args).awaitTermination()
    rows = [tuple(r) for r in read_report(spark, f"{scratch}/report", ("hour", "revenue")).collect()]
    assert rows == [("18", 3000, 1), ("09", 1500, 2)]


def test_hour_totals_are_kept_in_few_partitions(spark, scratch):
    """A batch costs a task for each partition, however few hours there are."""
    os.makedirs(f"{scratch}/watched")
    with open(f"{scratch}/watched/f1.dat", "w") as f:
        f.write("1,2014-04-06T18:44:00.000Z,100,1200,2\n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streaming.start_hours_by_revenue_from_files(
        spark, f"{scratch}/watched", f"{scratch}/totals", f"{scratch}/report", f"{scratch}/ckpt", ONCE).awaitTermination()
    assert len([name for name in os.listdir(f"{scratch}/ckpt/state/0") if name.isdigit()]) <= 4 < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_merge_adds_and_never_duplicates_keys(spark, scratch):
    path = f"{scratch}/totals"
    write_keyed_table(spark.createDataFrame([("a", 1), ("b", 2)], "item_id string, clicks long"), path, ["item_id"])
    batch = spark.createDataFrame([("b", 5), ("c", 1)], "item_id string, clicks long")
    merge_add(batch, path, ["item_id"], ["clicks"])
    assert sorted(tuple(r) for r in read_keyed_table(spark, path).collect()) == [("a", 1), ("b", 7), ("c", 1)]
    # Replaying the same version from the same base gives the same table.
    merge_add(batch, path, ["item_id"], ["clicks"], version=2)
    assert sorted(tuple(r) for r in read_keyed_table(spark, path).collect()) == [("a", 1), ("b", 7), ("c", 1)]
    upsert_latest(spark.createDataFrame([("a", 9)], "item_id string, clicks long"), path, ["item_id"])
    assert sorted(tuple(r) for r in read_keyed_table(spark, path).collect()) == [("a", 9), ("b", 7), ("c", 1)]


def test_keyed_table_refuses_a_repeated_key(spark, scratch):
    import pytest

    df = spark.createDataFrame([("a", 1), ("a", 2)], "item_id string, clicks long")
    with pytest.raises(Exception, match="twice"):
        write_keyed_table(df, f"{scratch}/dup", ["item_id"])
    assert committed_versions(spark, f"{scratch}/dup") == []
