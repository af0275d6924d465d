"""Readers, writers and file-to-file jobs on files written by the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from shoplens.operators import ranking
from shoplens.plans import jobs
from shoplens.sources import key_values, logs, text_files
from shoplens.sources.key_values import read_key_values, write_key_values


def write(path, text, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt") as f:
        f.write(text)


def test_read_text_corpus_skips_hidden_and_reads_gzip(spark, scratch):
    write(f"{scratch}/in/a/one.txt", "first line\n\n  \nlast\n")
    write(f"{scratch}/in/two.txt.gz", "zipped\r\nline\r\n", gzip.open)
    write(f"{scratch}/in/_ignored.txt", "hidden\n")
    write(f"{scratch}/in/.ignored.txt", "hidden\n")
    rows = sorted(r.text for r in text_files.read_text_corpus(spark, f"{scratch}/in").collect())
    assert rows == ["", "  ", "first line", "last", "line", "zipped"]


def test_key_values_round_trip_and_replace(spark, scratch):
    target = f"{scratch}/agg"
    write(f"{target}/old-part", "stale\tline\n")
    df = spark.createDataFrame([("009", 3), ("9", 5), ("a", 0)], "item_id string, clicks long")
    key_values.write_key_values(df, target, "item_id", "clicks", partitions=2)
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(files) == 2 and "old-part" not in os.listdir(target)
    back = key_values.read_key_values(spark, target, ("item_id", "clicks"), ("string", "bigint"))
    assert sorted(tuple(r) for r in back.collect()) == [("009", 3), ("9", 5), ("a", 0)]


def test_rates_read_back_as_numbers(spark, scratch):
    df = spark.createDataFrame([("009", 1.0 / 3), ("10", 1e-4)], "item_id string, success_rate float")
    key_values.write_key_values(df, f"{scratch}/rates", "item_id", "success_rate")
    back = key_values.read_key_values(spark, f"{scratch}/rates", ("item_id", "success_rate"), ("bigint", "float"))
    rows = sorted(tuple(r) for r in back.collect())
    assert [r[0] for r in rows] == [9, 10]
    assert abs(rows[0][1] - 0.33333334) < 1e-8


@pytest.mark.parametrize("line", ["no tab here", "word\tnot-a-number", "w\t1\t2"])
def test_bad_saved_lines_fail(spark, scratch, line):
    write(f"{scratch}/bad/part-0", line + "\n")
    with pytest.raises(Exception, match="key<TAB>value"):
        key_values.read_key_values(spark, f"{scratch}/bad").collect()


def test_null_key_fails_the_write(spark, scratch):
    df = spark.createDataFrame([(None, 1)], "k string, v long")
    with pytest.raises(Exception, match="null"):
        key_values.write_key_values(df, f"{scratch}/nulls", "k", "v")


def test_ranked_report_is_one_ordered_file(spark, scratch):
    df = spark.range(0, 3000, numPartitions=6).selectExpr("cast(id as string) as k", "(id * 7919) % 1000 as v")
    key_values.write_ranked_report(df, f"{scratch}/report", "k", "v", ["v", "k"])
    files = [f for f in os.listdir(f"{scratch}/report") if not f.startswith((".", "_"))]
    assert len(files) == 1
    with open(f"{scratch}/report/{files[0]}") as f:
        lines = f.read().splitlines()
    keyed = [(int(line.split("\t")[1]), line.split("\t")[0]) for line in lines]
    assert keyed == sorted(keyed) and len(keyed) == 3000
    back = key_values.read_report_lines(spark, f"{scratch}/report").collect()
    assert [r.line for r in back] == lines and [r.pos for r in back] == list(range(1, 3001))


def test_writers_refuse_to_replace_their_input(spark, scratch):
    write(f"{scratch}/agg/part-0", "a\t1\n")
    df = key_values.read_key_values(spark, f"{scratch}/agg")
    with pytest.raises(ValueError, match="refusing"):
        key_values.write_key_values(df, f"{scratch}/agg", "key", "value")


def test_log_readers(spark, scratch):
    # Made-up log lines: blanks around records, a trailing comma, a sixth field.
    write(f"{scratch}/logs/buys/d1/log.dat", " 1,2014-04-01T10:00:00Z,7,3,2,  2,2014-04-01T11:00:00+02:00,8,1,1,x\n\n")
    write(f"{scratch}/logs/clicks/d1/log.dat", "3,2014-04-01T12:00:00,7\t4,2014-04-01T13:00:00Z,7,S,\n")
    buys = logs.read_buy_log(spark, f"{scratch}/logs/buys").collect()
    assert sorted((r.item_id, r.price, r.quantity, r.ts.hour) for r in buys) == [("7", 3, 2, 10), ("8", 1, 1, 11)]
    clicks = logs.read_click_log(spark, f"{scratch}/logs/clicks").collect()
    assert sorted((r.item_id, r.category or "") for r in clicks) == [("7", ""), ("7", "S")]
    mixed = logs.read_mixed_log(spark, f"{scratch}/logs").collect()
    assert sorted(tuple(r) for r in mixed) == [("7", "buy"), ("7", "click"), ("7", "click"), ("8", "click")]


def test_jobs_end_to_end_and_rerank(spark, scratch):
    # Made-up corpus spread over two files.
    write(f"{scratch}/corpus/a.txt", "The quick, quick fox doesn't jump.\nState-of-the-art FOX! 123 ...\n")
    write(f"{scratch}/corpus/b.txt", "\n  Café well fox zebra apple\n")
    report = jobs.top_words_job(spark, f"{scratch}/corpus", f"{scratch}/agg", f"{scratch}/report")
    rows = [tuple(r) for r in report.collect()]
    assert rows[:2] == [("fox", 3, 1), ("quick", 2, 2)] and len(rows) == 7
    parts = [f for f in os.listdir(f"{scratch}/agg") if f.startswith("part-")]
    assert len(parts) == 10
    again = jobs.rerank_saved_word_counts(spark, f"{scratch}/agg", f"{scratch}/report2")
    assert [tuple(r) for r in again.collect()] == rows


def test_success_rate_job(spark, scratch):
    write(f"{scratch}/mixed/one.dat", "1,2014-04-01T10:00:00Z,10,100,5\n1,2014-04-01T09:00:00Z,10,0\n")
    write(f"{scratch}/mixed/two.dat", "9,2014-04-01T09:00:00Z,009,0 2,2014-04-01T10:00:00Z,9,100,1\n")
    rows = [tuple(r) for r in jobs.items_by_success_rate_job(
        spark, f"{scratch}/mixed", f"{scratch}/agg", f"{scratch}/report").collect()]
    assert rows == [(9, 1.0, 1), (10, 1.0, 2), (9, 0.0, 3)]
    assert len([f for f in os.listdir(f"{scratch}/agg") if f.startswith("part-")]) == 1


def test_job_fails_on_bad_record(spark, scratch):
    write(f"{scratch}/buys/log.dat", "1,2014-04-01T10:00:00Z,100,9.99,1\n")
    with pytest.raises(Exception, match="bad buy record"):
        jobs.hours_by_revenue_job(spark, f"{scratch}/buys", f"{scratch}/agg", f"{scratch}/report")


def test_word_aggregate_has_ten_parts(spark, scratch):
    words = " ".join(f"word{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(6))
    write(f"{scratch}/corpus/a.txt", words + "\n")
    jobs.top_words_job(spark, f"{scratch}/corpus", f"{scratch}/agg", f"{scratch}/report").collect()
    parts = [f for f in os.listdir(f"{scratch}/agg") if f.startswith("part-")]
    assert len(parts) == 10


def test_legacy_report_files(spark, scratch):
    # Made-up logs: two large buys in one hour push the hour past 2^31.
    write(f"{scratch}/corpus/a.txt", "fox fox quick\n")
    write(f"{scratch}/buys/a.dat", "1,2014-04-06T18:00:00Z,1,1500000000,1 2,2014-04-07T18:30:00Z,2,1500000000,1\n"
                                   "3,2014-04-07T09:30:00Z,2,5,1\n")
    write(f"{scratch}/clicks/a.dat", "1,2014-04-01T10:00:00Z,7\n2,2015-04-01T10:00:00Z,7\n3,2014-05-01T10:00:00Z,8\n")
    write(f"{scratch}/mixed/a.dat", "1,2014-04-01T10:00:00Z,7,1,1\n2,2014-04-01T10:00:00Z,7\n3,2014-04-01T10:00:00Z,7\n")
    out = jobs.legacy_report_files(spark, f"{scratch}/corpus", f"{scratch}/buys", f"{scratch}/clicks",
                                   f"{scratch}/mixed", f"{scratch}/reports")
    lines = {}
    for r in out.collect():
        lines.setdefault(r.report, []).append((r.pos, r.line))
    text_of = {k: [line for _, line in sorted(v)] for k, v in lines.items()}
    assert text_of["top_words"] == ["fox\t2", "quick\t1"]
    assert text_of["hours_by_revenue"] == ["09\t5", "18\t-1294967296"]
    assert text_of["top_items_in_month"] == ["7\t2"]
    assert text_of["items_by_success_rate"] == ["7\t0.5"]
    for name in text_of:
        assert len([f for f in os.listdir(f"{scratch}/reports/{name}") if not f.startswith((".", "_"))]) == 1


@pytest.mark.parametrize("n", [0, 3, 12])
def test_asked_number_of_part_files(spark, scratch, n):
    rows = spark.range(n).selectExpr("concat('w', id) AS word", "id AS n")
    for _ in range(2):  # the second write replaces the first
        write_key_values(rows, f"{scratch}/agg", "word", "n", partitions=10)
    assert len([f for f in os.listdir(f"{scratch}/agg") if f.startswith("part-")]) == 10
    assert read_key_values(spark, f"{scratch}/agg").count() == n


def test_any_key_survives_a_round_trip(spark, scratch):
    rows = [("", 1), ("sku 1", 2), (" x ", 3)]
    write_key_values(spark.createDataFrame(rows, "k string, v bigint"), f"{scratch}/agg", "k", "v")
    assert sorted(map(tuple, read_key_values(spark, f"{scratch}/agg").collect())) == sorted(rows)


@pytest.mark.parametrize("given", ["{0}/my agg", "file:{0}/my agg", "{0}/other/../my agg", "{0}"])
def test_own_input_is_not_replaced(spark, scratch, given):
    write_key_values(spark.createDataFrame([("a", 1)], "k string, v bigint"), f"{scratch}/my agg", "k", "v")
    saved = read_key_values(spark, f"{scratch}/my agg", ("k", "v"))
    with pytest.raises(ValueError, match="refusing"):
        write_key_values(saved, given.format(scratch), "k", "v")
    assert saved.count() == 1


def test_item_without_an_id_goes_through_the_job(spark, scratch):
    write(f"{scratch}/clicks/a.dat", "1,2014-04-01T10:00:00Z,,S\n")
    report = jobs.top_items_in_month_job(spark, f"{scratch}/clicks", f"{scratch}/agg", f"{scratch}/report")
    assert [tuple(r) for r in report.collect()] == [("", 1, 1)]


JOBS = [jobs.top_words_job, jobs.hours_by_revenue_job, jobs.top_items_in_month_job, jobs.items_by_success_rate_job]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("aggregate, report", [
    ("agg", "in"), ("in", "report"), ("agg", "agg"), ("agg", "in/report"), ("agg", "."), ("agg", "agg/../in"), ("out/agg", "out"),
])
def test_jobs_refuse_folders_that_overlap_before_they_write(spark, scratch, job, aggregate, report):
    write(f"{scratch}/in/a.dat", "1,2014-04-01T10:00:00Z,7,3,2\n")
    with pytest.raises(ValueError, match="separate folders"):
        job(spark, f"{scratch}/in", f"{scratch}/{aggregate}", f"{scratch}/{report}")
    assert os.listdir(scratch) == ["in"] and os.listdir(f"{scratch}/in") == ["a.dat"]


def test_report_never_replaces_the_source_of_a_checkpointed_table(spark, scratch):
    source = f"{scratch}/counts"
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint").write.parquet(source)
    ranked = ranking.sort_by_measure(spark.read.parquet(source), "v", "k")
    by_caller = spark.read.parquet(source).checkpoint()
    for rows, read_from in ((ranked, None), (by_caller, None), (by_caller, [source])):
        with pytest.raises(ValueError, match="refusing"):
            key_values.write_ranked_report(rows, source, "k", "v", ["v"], read_from=read_from)
    # A new folder is always free; an old one if the rows are known to come from elsewhere.
    key_values.write_ranked_report(by_caller, f"{scratch}/report", "k", "v", ["v"])
    key_values.write_ranked_report(by_caller, f"{scratch}/report", "k", "v", ["k"], read_from=[source])
    key_values.write_ranked_report(ranked, f"{scratch}/report", "k", "v", ["k"])
    assert spark.read.parquet(source).count() == 2
    assert [r.line for r in key_values.read_report_lines(spark, f"{scratch}/report").collect()] == ["a\t1", "b\t2"]
