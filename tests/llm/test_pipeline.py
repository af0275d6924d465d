"""Each stage of the corpus pipeline alone, on rows with nulls, blank texts and copies."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from shoplens.llm.words import n_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(["ka", "lo", "mi", "na", "ru", "te"], k=3)) for _ in range(n))


def table(spark, texts, labelled=1000):
    rows = [(i, text, "aa" if i < labelled else None, "web" if i % 3 else None, None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def run(spark, stage, docs):
    found = STAGES[stage](spark, docs, "")
    if stage != "tokens":
        assert found.columns == docs.columns
    return found.collect()


def test_language_keeps_known_ones(spark):
    texts = [prose(i) for i in range(80)] + [None, "", " \n ", "123 456", "qxqx zzvw wqqk xvxz qqqq"]
    assert {r.doc_id for r in run(spark, "language", table(spark, texts, labelled=80))} == set(range(80))


def test_lines_lose_a_notice_and_empty_documents_go(spark):
    notice = "Please read our terms of use before you copy this page"
    texts = [f"{prose(i)}\n{notice}" for i in range(30)] + [f"\n\n{notice}\n", None, "", prose(99)]
    found = {r.doc_id: r for r in run(spark, "lines", table(spark, texts))}
    assert sum(notice in (r.text or "") for r in found.values()) == 1
    assert 30 not in found and found[33].text == texts[33]
    assert all(r.n_chars == len(r.text) for r in found.values() if r.text)
    assert all(texts[i].split("\n")[0] in found[i].text for i in range(30))


def test_near_copies_leave_the_first_of_a_group(spark):
    texts = [prose(1), prose(2), f"{prose(1)} more", prose(1), None, ""]
    docs = table(spark, texts)
    assert sorted(r.doc_id for r in run(spark, "near copies", docs.unionByName(docs))) == [0, 1, 4, 5]


def test_mix_takes_no_document_more_than_twice(spark):
    docs = table(spark, [prose(i) for i in range(90)] + [None, ""])
    found = run(spark, "mix", docs)
    times = [sum(r.doc_id == i for r in found) for i in range(92)]
    assert max(times) == 2
    total = docs.select(n_words(docs.text).alias("n")).groupBy().sum("n").first()[0]
    assert sum(len(r.text.split()) for r in found if r.text) == pytest.approx(1.5 * total, rel=0.05)


def test_tokens_decode_to_the_text(spark):
    texts = [prose(1), None, "", "café \U0001f600\r\n", "x" * 5000]
    found = {r.doc_id: r for r in run(spark, "tokens", table(spark, texts))}
    assert len(found) == len(texts) and all(r.intact and r.n_tokens == len(r.ids) for r in found.values())
    assert found[1].ids == found[2].ids == []


@pytest.mark.parametrize("stage", list(STAGES))
def test_stages_take_an_empty_table(spark, stage):
    assert run(spark, stage, table(spark, ["x"]).limit(0)) == []


@pytest.mark.parametrize("stage", list(STAGES))
def test_stages_hand_texts_to_python_in_small_batches(spark, stage):
    """Long texts in Spark's usual batches take much of an executor's memory."""
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    spark.conf.set(corpus_pipeline.BATCH_SETTING, "10000")
    try:
        STAGES[stage](spark, table(spark, [prose(i) for i in range(20)]), "")
        rows = spark.range(0, 3000, 1, 1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long"
        )
        sizes = [row.n for row in rows.collect()]
    finally:
        spark.conf.set(corpus_pipeline.BATCH_SETTING, usual)
    assert sum(sizes) == 3000 and max(sizes) <= 1000
