"""Loading new log files: several runs, stops between the tables, and bad records."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from shoplens.streaming import load_logs, loading, read_bad_records, read_loaded


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def tables(scratch):
    return [f"{scratch}/{name}" for name in ("clicks", "buys", "bad")]


def load(spark, scratch):
    load_logs(spark, f"{scratch}/in/clicks", f"{scratch}/in/buys", *tables(scratch), files_per_batch=1)
    rows = read_loaded(spark, *tables(scratch)[:2]).collect()
    bad = read_bad_records(spark, tables(scratch)[2]).collect()
    return sorted((r.kind, r.session_id) for r in rows), sorted((r.source, os.path.basename(r.file), r.record) for r in bad)


def test_each_record_is_loaded_once_over_several_runs(spark, scratch):
    # Made-up log lines, some of them broken on purpose.
    write(f"{scratch}/in/clicks/d1/a.dat", "1,2014-04-01T10:00:00+05:00,7 2,2014-04-01,7\f3,2014-04-01T10:00:00Z,,S,x,\n")
    write(f"{scratch}/in/buys/a.dat", "4,2014-04-01T10:00:00Z,7,5,2,x\t5,2014-04-01T10:00:00Z,7,5\n\n  \n")
    good, bad = load(spark, scratch)
    assert good == [("buy", 4), ("click", 1), ("click", 3)]
    assert bad == [("buys", "a.dat", "5,2014-04-01T10:00:00Z,7,5"), ("clicks", "a.dat", "2,2014-04-01,7")]
    assert load(spark, scratch) == (good, bad)
    rows = {r.session_id: r for r in read_loaded(spark, *tables(scratch)[:2]).collect()}
    assert rows[1].ts == datetime(2014, 4, 1, 10) and rows[1].category is None and (rows[3].item_id, rows[3].category) == ("", "S")
    assert (rows[4].price, rows[4].quantity) == (5, 2)

    # Files that arrive later, one of them with an old date, and a repeated record, which stays.
    write(f"{scratch}/in/clicks/d2/a.dat", "6,2014-04-02T10:00:00Z,7 6,2014-04-02T10:00:00Z,7\n")
    write(f"{scratch}/in/clicks/d0/late.dat", "x,2014-04-02T10:00:00Z,7 7,2014-04-02T10:00:00Z,7\n1.0,2014-04-02T10:00:00Z,8\n")
    os.utime(f"{scratch}/in/clicks/d0/late.dat", (1, 1))
    good, bad = load(spark, scratch)
    assert good == [("buy", 4), ("click", 1), ("click", 3), ("click", 6), ("click", 6), ("click", 7)]
    assert [record[:3] for _, name, record in bad if name == "late.dat"] == ["1.0", "x,2"]


@pytest.mark.parametrize("done", [0, 1, 2])
def test_a_run_goes_on_after_a_stop_between_two_tables(spark, scratch, monkeypatch, done):
    write(f"{scratch}/in/clicks/a.dat", "1,2014-04-01T10:00:00Z,7 bad\n")
    write(f"{scratch}/in/buys/a.dat", "4,2014-04-01T10:00:00Z,7,5,2\n")
    append, started = loading._append, []

    def stopping(rows, table):
        if len(started) == done:
            raise RuntimeError("stopped")
        query = append(rows, table)
        query.awaitTermination()
        started.append(table)
        return query

    with monkeypatch.context() as stopped:
        stopped.setattr(loading, "_append", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            load(spark, scratch)
    for _ in range(2):
        assert load(spark, scratch) == ([("buy", 4), ("click", 1)], [("clicks", "a.dat", "bad")])


def test_folders_must_be_separate(spark, scratch):
    with pytest.raises(ValueError, match="separate folders"):
        load_logs(spark, f"{scratch}/in", f"{scratch}/in/buys", *tables(scratch))
