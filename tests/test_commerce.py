"""Hours by revenue, top items in a month and success rates on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import commerce, records
from shoplens.plans import reports


def records_df(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return records.log_records(df, "line")


# Made-up buy records: a line with two records, an offset zone and a zero-priced buy.
BUY_LINES = [
    "1,2014-04-06T18:44:00.000Z,100,1200,2",
    "2,2014-05-07T18:01:00.000Z,101,600,1",
    "3,2014-04-06T09:40:00.000Z,100,500,3 4,2014-04-06T23:30:00.000-05:00,102,1500,1",
    "5,2014-03-09T02:30:00.000Z,103,0,0",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_by_revenue_golden(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        buys = records.buy_records(records_df(spark, BUY_LINES))
        rows = [tuple(r) for r in reports.hours_by_revenue(buys).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [("18", 3000, 1), ("09", 1500, 2), ("23", 1500, 3), ("02", 0, 4)]


def test_hourly_sum_goes_past_32_bits_and_legacy_wraps(spark):
    lines = ["1,2014-04-06T18:00:00Z,1,1500000000,1", "2,2014-04-07T18:30:00Z,2,1500000000,1"]
    buys = records.buy_records(records_df(spark, lines))
    assert [tuple(r) for r in reports.hours_by_revenue(buys).collect()] == [("18", 3000000000, 1)]
    assert [tuple(r) for r in reports.legacy_hours_by_revenue(buys).collect()] == [("18", -1294967296, 1)]


def test_revenue_overflow_fails(spark):
    big = 2**62
    buys = spark.createDataFrame(
        [(1, dt.datetime(2014, 1, 1, 1), "1", big, 1), (2, dt.datetime(2014, 1, 1, 1), "2", big, 1)],
        "session_id long, ts timestamp_ntz, item_id string, price long, quantity long",
    )
    with pytest.raises(Exception, match="overflow"):
        commerce.revenue_by_hour(buys).collect()
    with pytest.raises(Exception, match="overflow"):
        commerce.with_revenue(buys.withColumn("quantity", buys.price)).collect()


def test_null_revenues(spark):
    buys = spark.createDataFrame(
        [(1, dt.datetime(2014, 1, 1, 1), "1", None, 2), (2, dt.datetime(2014, 1, 1, 2), "2", 3, 2),
         (3, dt.datetime(2014, 1, 1, 2), "2", 4, None)],
        "session_id long, ts timestamp_ntz, item_id string, price long, quantity long",
    )
    assert sorted(tuple(r) for r in commerce.revenue_by_hour(buys).collect()) == [("01", None), ("02", 6)]


# Made-up click records: two years of April, a buy record read as a click and a non-numeric id.
CLICK_LINES = [
    "1,2014-04-01T00:00:00.000Z,100,0",
    "2,2015-04-30T23:59:59.999Z,100,S",
    "3,2014-03-31T23:59:59.999Z,100,0",
    "4,2014-05-04T04:04:04.000Z,101,0",
    "5,2014-04-10T10:00:00.000Z,102,500,1",
    "6,2014-04-10T10:00:00.000Z,sku-a",
]


def test_top_items_in_month_golden(spark):
    clicks = records.click_records(records_df(spark, CLICK_LINES))
    rows = [tuple(r) for r in reports.top_items_in_month(clicks).collect()]
    assert rows == [("100", 2, 1), ("102", 1, 2), ("sku-a", 1, 3)]


# Made-up mixed log: trailing commas, a six-field record, an id with leading zeros.
MIXED_LINES = [
    "1,2014-04-01T10:00:00.000Z,10,100,5",
    "2,2014-04-01T10:00:00.000Z,9,100,1",
    "3,2014-04-01T10:00:00.000Z,20,100,1",
    "4,2014-04-01T10:00:00.000Z,20,100,1,",
    "5,2014-04-01T10:00:00.000Z,30,100,1",
    "1,2014-04-01T09:00:00.000Z,10,0",
    "3,not-a-time,20,0",
    "5,2014-04-01T09:00:00.000Z,30,0",
    "6,2014-04-01T09:00:00.000Z,30",
    "7,2014-04-01T09:00:00.000Z,30,100,",
    "8,2014-04-01T09:00:00.000Z,40,100,1,x",
    "9,2014-04-01T09:00:00.000Z,009,0",
]


def test_items_by_success_rate_golden(spark):
    events = records.classify_events(records_df(spark, MIXED_LINES))
    rates = commerce.with_success_rate(commerce.item_event_counts(events))
    rows = [tuple(r) for r in reports.rank_success_rates(rates).collect()]
    assert [(i, round(r, 8), p) for i, r, p in rows] == [
        (20, 2.0, 1), (9, 1.0, 2), (10, 1.0, 3), (30, 0.33333334, 4), (9, 0.0, 5), (40, 0.0, 6),
    ]


def test_success_rate_counts_add_up(spark):
    events = records.classify_events(records_df(spark, MIXED_LINES))
    counts = commerce.item_event_counts(events).collect()
    assert sum(r.buys + r.clicks for r in counts) == len(MIXED_LINES)


def test_all_items_are_reported(spark):
    buys = spark.createDataFrame([(str(i),) for i in range(12)], "item_id string")
    clicks = spark.createDataFrame([(str(i),) for i in range(0, 12, 2)], "item_id string")
    assert reports.items_by_success_rate(buys, clicks).count() == 12


def test_non_numeric_item_fails_the_ranked_report(spark):
    events = records.classify_events(records_df(spark, ["1,2014-04-01T10:00:00Z,sku-a,0"]))
    rates = commerce.with_success_rate(commerce.item_event_counts(events))
    with pytest.raises(Exception, match="64-bit integer"):
        reports.rank_success_rates(rates).collect()


@pytest.mark.parametrize(
    "reader, line, expected",
    [
        ("buy", "1,20140401T0000,100,5,1", ("1", dt.datetime(2014, 4, 1), "100", 5, 1)),
        ("click", "1,2014-04-01T10:00:00Z,100", ("1", dt.datetime(2014, 4, 1, 10), "100", None)),
    ],
)
def test_odd_but_readable_records(spark, reader, line, expected):
    parse = records.buy_records if reader == "buy" else records.click_records
    assert [tuple(r) for r in parse(records_df(spark, [line])).collect()] == [expected]


@pytest.mark.parametrize(
    "reader, line",
    [
        ("buy", "1,2014-04-01T10:00:00Z,100,0"),
        ("buy", "1,2014-04-01T10:00:00Z,100,9.99,1"),
        ("buy", "1,2014-04-31T25:00:00Z,100,5,1"),
        ("click", "session,timestamp,item,category"),
        ("click", "1,2014-04-01T10:00:00Z"),
        ("mixed", "1,2014-04-01T10:00:00Z"),
    ],
)
def test_bad_records_fail(spark, reader, line):
    parse = {"buy": records.buy_records, "click": records.click_records, "mixed": records.classify_events}[reader]
    with pytest.raises(Exception, match="bad"):
        parse(records_df(spark, [line])).select("item_id").collect()


def test_bad_records_are_listed(spark):
    clicks = spark.createDataFrame(
        [("c.dat", 1, "1,2014-04-01T10:00:00Z,100 2,2014-04-01T10:00:00Z"), ("c.dat", 2, "x,never,1")],
        "path string, line_no long, line string",
    )
    buys = spark.createDataFrame([("b.dat", 7, "  1,2014-04-01T10:00:00Z,100,9.99,1\t")], "path string, line_no long, line string")
    rows = sorted(tuple(r) for r in records.bad_records(clicks, buys).collect())
    assert rows == [
        ("buys", "b.dat", 7, "1,2014-04-01T10:00:00Z,100,9.99,1"),
        ("clicks", "c.dat", 1, "2,2014-04-01T10:00:00Z"),
        ("clicks", "c.dat", 2, "x,never,1"),
    ]
