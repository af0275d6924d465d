"""The saved word index: its rows, and how little of it a look-up reads."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from shoplens.plans import tables
from shoplens.sources.lake import read_table
from shoplens.sources.word_index import find_word, read_word_index, write_word_index

SCHEMA = "path string, line_no bigint, text string"


def test_words_are_found_where_they_stand(spark, scratch):
    rows = [("a", 2, "Fox fox, the café"), ("a", 1, "fox"), ("b", 9, "a fox!"), ("b", 3, None), ("b", 4, "Well ill id")]
    write_word_index(spark.createDataFrame(rows, SCHEMA), f"{scratch}/index")
    found = sorted(tuple(r) for r in find_word(spark, f"{scratch}/index", "fox").collect())
    assert found == [("fox", "a", 3, [1, 2]), ("fox", "b", 1, [9])]
    assert find_word(spark, f"{scratch}/index", "the").count() == 0
    # A new index replaces the old one.
    write_word_index(spark.createDataFrame(rows[:1], SCHEMA), f"{scratch}/index")
    assert sorted(r.word for r in read_word_index(spark, f"{scratch}/index").collect()) == ["caf", "fox"]


def test_counts_add_up_and_a_look_up_skips_most_row_groups(spark, scratch, small_tables):
    write_word_index(read_table(spark, small_tables, "corpus_lines"), f"{scratch}/index", group_bytes=1 << 14)
    index = read_word_index(spark, f"{scratch}/index")
    totals = {r[0]: r[1] for r in index.groupBy("word").sum("n").collect()}
    assert totals == {r.word: r.n for r in tables.word_counts(spark, small_tables).collect()}

    word = max(totals, key=totals.get)
    groups = []
    for file in Path(f"{scratch}/index").glob("*.parquet"):
        footer = pq.ParquetFile(file).metadata
        groups += [footer.row_group(i).column(0).statistics for i in range(footer.num_row_groups)]
    assert len(groups) > 20
    assert sum(group.min <= word <= group.max for group in groups) <= 3
    plan = find_word(spark, f"{scratch}/index", word)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(word,{word})" in plan
