"""The command line's argument parsing and job dispatch."""

from __future__ import annotations

import os

import pytest

from shoplens.__main__ import parse, run


def test_top_items_job_from_the_command_line(spark, scratch):
    os.makedirs(f"{scratch}/clicks")
    with open(f"{scratch}/clicks/a.dat", "w") as f:
        f.write("1,2014-04-01T10:00:00Z,7\n2,2015-04-01T10:00:00Z,7 3,2014-04-02T10:00:00Z,8\n")
    args = parse(["top-items-in-month", f"{scratch}/clicks", f"{scratch}/agg", f"{scratch}/report", "--k", "1"])
    assert (args.month, args.k) == (4, 1)
    assert run(spark, args) == 1
    again = parse(["rerank-item-clicks", f"{scratch}/agg", f"{scratch}/report2", "--k", "2"])
    assert run(spark, again) == 2


def test_loading_from_the_command_line(spark, scratch):
    for kind, line in (("clicks", "1,2014-04-01T10:00:00Z,7"), ("buys", "1,2014-04-01T10:00:00Z,7,5,2")):
        os.makedirs(f"{scratch}/{kind}")
        with open(f"{scratch}/{kind}/a.dat", "w") as f:
            f.write(line + "\n")
    folders = [f"{scratch}/{name}" for name in ("clicks", "buys", "click_table", "buy_table", "bad_table")]
    assert run(spark, parse(["load-logs", *folders])) == 2


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        parse(["no-such-job", "a", "b", "c"])
