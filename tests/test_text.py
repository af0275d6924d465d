"""Top words and the text operators on small hand-made lines."""

from __future__ import annotations

from shoplens.functions.text import DEFAULT_STOP_WORDS
from shoplens.operators import text
from shoplens.plans import reports

# Made-up review lines covering punctuation, case, digits, accents and blank lines.
LINES = [
    "The quick, quick fox doesn't jump.",
    "State-of-the-art FOX! 123 ...",
    "",
    "  Café well fox zebra apple",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(t,) for t in lines], "text string")


def test_default_stop_words_are_172_distinct():
    assert len(DEFAULT_STOP_WORDS) == 174
    assert len(set(DEFAULT_STOP_WORDS)) == 172
    assert {"well", "ill", "id", "its", "were"} <= set(DEFAULT_STOP_WORDS)
    assert "can" not in DEFAULT_STOP_WORDS


def test_top_words_golden(spark):
    rows = [tuple(r) for r in reports.top_words(lines_df(spark, LINES)).collect()]
    assert rows == [
        ("fox", 3, 1), ("quick", 2, 2), ("apple", 1, 3), ("caf", 1, 4),
        ("jump", 1, 5), ("stateoftheart", 1, 6), ("zebra", 1, 7),
    ]


def test_top_words_cuts_inside_a_tie(spark):
    rows = [r.word for r in reports.top_words(lines_df(spark, LINES), k=4).collect()]
    assert rows == ["fox", "quick", "apple", "caf"]


def test_separators(spark):
    df = lines_df(spark, ["x\ty", "x\fy", "x\u000by", "x y", "x　y", "x\ry", None])
    words = sorted(r.word for r in text.words_of(df).collect())
    assert words == ["x", "x", "x", "xy", "xy", "xy", "y", "y", "y"]


def test_tokenize_keeps_tokens_as_written(spark):
    df = spark.createDataFrame([("p", 1, " A-b  c\tA-b "), ("p", 2, None), ("p", 3, "   ")],
                               "path string, line_no long, text string")
    rows = sorted(tuple(r) for r in text.tokenize(df).collect())
    assert rows == [("p", 1, "A-b"), ("p", 1, "A-b"), ("p", 1, "c")]


def test_normalize_deletes_before_lower_casing(spark):
    # Kelvin sign, dotted capital I, sharp s and the fi ligature are not ASCII letters.
    df = spark.createDataFrame([("Kelvin",), ("İstanbul",), ("straße",), ("ﬁne",), ("42",)], "token string")
    assert [r.word for r in text.normalize_words(df).collect()] == ["elvin", "stanbul", "strae", "ne"]


def test_fused_words_equal_token_by_token_words(spark):
    df = lines_df(spark, LINES + ["Mixed CASE\tand-dashes", "été d'accord"])
    fused = sorted(r.word for r in text.words_of(df).collect())
    stepwise = sorted(
        r.word for r in text.remove_stop_words(text.normalize_words(text.tokenize(df))).collect()
    )
    assert fused == stepwise


def test_listed_stop_words_are_matched_exactly(spark):
    words = spark.createDataFrame([("item",), ("price",), ("product",), ("fox",)], "word string")
    # An editor's list with capitals, blanks, an empty entry, a null and a repeat.
    stops = spark.createDataFrame([("item",), ("Product",), (" price",), ("",), (None,), ("item",)], "word string")
    kept = sorted(r.word for r in text.remove_listed_stop_words(words, stops).collect())
    assert kept == ["fox", "price", "product"]


def test_word_counts_add_up(spark):
    df = lines_df(spark, LINES * 3)
    counts = text.word_counts(text.words_of(df))
    total = sum(r.n for r in counts.collect())
    assert total == text.words_of(df).count() == 30
