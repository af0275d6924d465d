"""Each operator against a plain computation, on small rows that include odd ones."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter, defaultdict
from datetime import date
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_bpe, components, language_id, line_templates, merkle, minhash, mixing, repeated_text, repetition, secret_scan, url_lists,
)
from shoplens.llm.byte_bpe import SPLIT, Tokenizer, load
from shoplens.llm.queries import near_duplicates, rank_file, read
from shoplens.llm.words import n_words

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, key string, n int, `range` int, doc string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice(WORDS) + str(r.randrange(30)) for _ in range(n)]


def docs(spark, rows):
    """Documents from (doc_id, text[, lang, source])."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y", 1, 2, "z") for r in rows], SCHEMA)


BASE = prose(1, 300)
ODD = [
    (1, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join(BASE[:280] + prose(2, 20))), (4, " ".join(BASE[60:])),
    (5, None), (6, ""), (7, " \n\t"), (8, "one"), (9, "ONE"), (10, "a" * 5000), (11, "é字😀\n" * 40),
    (12, " ".join(prose(3, 4000))), (None, " ".join(prose(4, 90))), (13, " ".join(prose(5, 90))), (13, " ".join(prose(5, 90))),
]


def one_by_key(df):
    return {r[0]: r for r in df.collect()}


@pytest.fixture(scope="module")
def vocabulary():
    lines = [line.split() for line in open(rank_file(), "rb")]
    ranks = {base64.b64decode(a): int(b) for a, b in lines}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_near_duplicates_equal_brute_force(spark):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(k, shingles(t)) for k, t in ODD if k is not None]
    group = {k: k for k, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.near_duplicates(docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(dict(sets)[r.doc_id]), group[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)


def test_estimated_similarity_is_near_the_true_one():
    a, b = minhash.shingles(" ".join(BASE)), minhash.shingles(" ".join(BASE[:280] + prose(2, 20)))
    x, y = (minhash.minima(s) & 15 for s in (a, b))
    true = len(set(a) & set(b)) / len(set(a) | set(b))
    assert abs(((x == y).mean() - minhash.CHANCE) / (1 - minhash.CHANCE) - true) < 0.12


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components.connected_components(links).collect()} == {
        **dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_dated_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("l", "Bad.example", date(2024, 1, 10), True), ("l", "bad.example", date(2024, 2, 1), False),
         ("p", "ok.example/x", date(2024, 1, 1), True), ("l", None, date(2024, 1, 1), True)],
        "list string, entry string, day date, added boolean")
    seen = [("http://www.bad.example:80/a", 9), ("http://www.bad.example/a", 10), ("http://u@BAD.example", 31),
            ("https://notbad.example/", 15), ("http://ok.example/x/?q=1#f", 15), ("http://ok.example/xy", 15), (None, 15), ("junk", 15)]
    captures = spark.createDataFrame([(i, u, date(2024, 1, d), "s") for i, (u, d) in enumerate(seen)] * 2,
                                     "page_id int, url string, fetched date, entry string")
    found = url_lists.filter_captures(captures, changes).select("capture.page_id", "kept", "lists").collect()
    assert len(found) == 2 * len(seen)
    assert {r.page_id for r in found if not r.kept} == {1, 2, 4}
    assert url_lists.filter_captures(captures, changes.limit(0)).where("kept").count() == len(found)


def test_listed_pages_keep_the_case_of_their_path(spark):
    changes = spark.createDataFrame([("p", "Example.org/wiki/Main_Page/", date(2024, 1, 1), True)], "list string, entry string, day date, added boolean")
    urls = ["http://example.ORG/wiki/Main_Page", "http://example.org/wiki/Main_Page/?q=1", "http://example.org/wiki/main_page"]
    captures = spark.createDataFrame([(u, date(2024, 1, 2)) for u in urls], "url string, fetched date")
    found = url_lists.filter_captures(captures, changes).select("capture.url", "kept").collect()
    assert {r.url for r in found if not r.kept} == set(urls[:2])


def test_an_entry_with_a_slash_is_one_page(spark):
    changes = spark.createDataFrame(
        [("home", "a.example/", date(2024, 1, 1), True), ("site", "b.example", date(2024, 1, 1), True)],
        "list string, entry string, day date, added boolean")
    urls = ["http://a.example", "http://a.example/?q", "http://a.example/x", "http://www.a.example/", "http://b.example/x", "http://www.b.example"]
    captures = spark.createDataFrame([(u, date(2024, 1, 2)) for u in urls], "url string, fetched date")
    found = {r.url: r.lists for r in url_lists.filter_captures(captures, changes).select("capture.url", "lists").collect()}
    assert list(map(found.get, urls)) == [["home"], ["home"], [], [], ["site"], ["site"]]


def test_dated_lists_equal_brute_force(spark):
    r = random.Random(8)
    sites = ["a.example", "x.a.example", "y.x.a.example", "b.example", "example"]
    pages = [f"{site}{path}" for site in sites[:4] for path in ("/", "/p", "/p/q")]
    changes = list({(r.choice("lm"), r.choice(sites + pages), r.randrange(1, 28)): r.random() < 0.6 for _ in range(60)}.items())
    captures = [(i, r.choice(pages), r.randrange(1, 28)) for i in range(300)]

    def lists(page, day):
        names = {page} | {site for site in sites if f".{page.split('/')[0]}".endswith(f".{site}")}
        last = {}
        for (name, entry, at), added in sorted(changes, key=lambda change: change[0][2]):
            if entry in names and at <= day:
                last[name, entry] = added
        active = [key for key, added in last.items() if added]
        return sorted({name for name, _ in active}), min((e for _, e in active), key=lambda e: (-len(e), e), default=None)

    found = url_lists.filter_captures(
        spark.createDataFrame([(i, f"https://{page}", date(2024, 1, day)) for i, page, day in captures], "id int, url string, fetched date"),
        spark.createDataFrame([(name, entry, date(2024, 1, at), added) for (name, entry, at), added in changes],
                              "list string, entry string, day date, added boolean"))
    by = {row.id: (row.lists, row.entry) for row in found.select("capture.id", "lists", "entry").collect()}
    assert by == {i: lists(page, day) for i, page, day in captures}


def test_token_ids_equal_the_library_and_decode_again(spark, vocabulary):
    r = random.Random(5)
    parts = ["the", " The", "é", "字", "😀", "  ", "\n", "\x1c", "\xa0", "'ll", "'s", "12", "==", "AKIA", "́", "<|endoftext|>", "\x00"]
    texts = ["".join(r.choices(parts, k=r.randrange(50))) for _ in range(500)] + ["ab" * 2000, "=" * 700, "q" * 257]
    bpe = load(open(rank_file(), "rb").read())
    for text, ids in zip(texts, bpe.encode(texts)):
        assert list(ids) == vocabulary.encode_ordinary(text) and bpe.decode(ids).decode() == text
    tokenizer = Tokenizer(spark, rank_file())
    rows = docs(spark, ODD).select("text", tokenizer.encode(F.col("text")).alias("ids"), tokenizer.round_trip(F.col("text")).alias("both"))
    for row in rows.select("text", "ids", "both", tokenizer.decode(F.col("ids")).alias("bytes")).collect():
        assert row.ids == row.both.ids == vocabulary.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == bytes(row.both.decoded) == (row.text or "").encode()


def test_secrets(spark, vocabulary):
    # Made-up credentials.
    text = 'Password = "abcdefghijkl" token: short AKIAABCDEFGHIJKLMN 0123456789abcdef é passwd:token=aaaaaaaaaaaa'
    kinds = [(k, text[a:b]) for k, a, b in secret_scan.find(text, vocabulary)]
    assert kinds == [("assign", 'Password = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef"),
                     ("assign", "passwd:token=aaaaaaaaaaaa")]
    random_ = "x9Kq2LmZ8vTr4WbN7cYp3Hd6"
    assert [k for k, *_ in secret_scan.find(f"see {random_} now", vocabulary)] == ["random"]
    for harmless in (sha256(b"a").hexdigest().upper(), "configuration_management_2024", "123E4567-E89B-12D3-A456-426614174000"):
        assert secret_scan.find(harmless, vocabulary) == []
    found = docs(spark, ODD).select(secret_scan.find_secrets(spark, F.col("text"), rank_file()).alias("s"))
    assert found.where("size(s) = 0 AND s IS NOT NULL").count() >= 3


def test_random_strings_of_letters_in_one_case_are_secrets(vocabulary):
    # Made-up keys.
    r = random.Random(6)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        keys = ["".join(r.choices(letters, k=32)) for _ in range(200)]
        assert sum(secret_scan.is_random(key, vocabulary) for key in keys) >= 180
    for name in ("2024-01-15-10-30-45-123456", "MAX_RETRY_COUNT_PER_HOST_2", "getHTTPResponseCodeFromServer"):
        assert not secret_scan.is_random(name, vocabulary)


@pytest.mark.parametrize("common", [5000, 1])
def test_repeated_text_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    seen, expected = set(), {}
    for key, text in sorted((k, t or "") for k, t in ODD[:13] if k is not None):
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[key] = (len(data), bytes(b for b, g in zip(data, gone) if not g), spans)
    found = repeated_text.remove_repeated(docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in found if r.doc_id in expected} == expected


def test_fingerprints(spark):
    found = merkle.compare_with_next(docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    by = {r.doc_id: r for r in found}
    assert by[1].fingerprint == by[2].fingerprint and by[2].near_next == 1.0
    assert by[3].near_next > 0 and 0.4 < by[12].near_edited < 0.7 and by[13].near_next < 0.1
    text = dict(ODD)
    assert by[12].edited == text[12][: -(len(text[12]) // 2)] + text[11][: len(text[12]) // 2]
    assert by[5].n_chars == 0 and by[5].edited == ""
    alone = merkle.compare_with_next(docs(spark, ODD[:1])).first()
    assert alone.near_next == 1.0


def test_fingerprints_count_repeats_and_locate_edits(spark):
    line = "the same four words"
    rows = [("\n".join([line] * 500), "\n".join([line] * 250 + [" ".join(prose(i, 4)) for i in range(250)])),
            ("a\nb\n\nc\nd\n\ne", "a\nb\n\nc\nx\n\ne\nf"), ("a\n\nb", "a"), ("a", "a"), ("", "a")]
    table = spark.createDataFrame(rows, "a string, b string").select(*[merkle.fingerprint(F.col(n)).alias(n) for n in "ab"])
    found = merkle.likeness(table, {"near": ("a", "b")}).withColumn("at", merkle.differences(F.col("a"), F.col("b"))).collect()
    assert [round(r.near, 3) for r in found] == [0.5, round(8 / 11, 3), round(2 / 3, 3), 1.0, 0.0]
    assert [r["at"] for r in found] == [[f"1.{i}" for i in range(251, 501)], ["2.2", "3.2"], ["2.1"], [], ["1.1"]]


def test_fingerprints_follow_text_that_has_shifted(spark):
    words = prose(1, 400)
    lines = [" ".join(prose(i, 12)) for i in range(20)]
    rows = [(" ".join(words), " ".join(["new", *words])), ("\n".join(lines), "\n".join(["one new line", *lines])),
            ("\n".join(lines), "\n".join(lines[:7] + lines[8:])), ("\n\n".join(lines), "\n\n".join(lines[::-1]))]
    table = spark.createDataFrame(rows, "a string, b string").select(*[merkle.fingerprint(F.col(n)).alias(n) for n in "ab"])
    a, b = F.col("a"), F.col("b")
    found = merkle.likeness(table, {"near": ("a", "b")}).select("near", merkle.differences(a, b).alias("at")).collect()
    assert all(r.near > 0.9 for r in found)
    assert [r["at"] for r in found] == [["1.1"], ["1.1"], ["1.8"], []]


def test_repetition_equals_brute_force():
    for text in [t or "" for _, t in ODD] + ["a b c d\na b c d\n\n\n# x", "x y z " * 30]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n, chars, symbols, dup_lines, repeats, _, _, failed, kept = repetition.measure(text)
        assert (n, chars, dup_lines, repeats) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert symbols == sum(c in "#*$%&|<>" for c in text)
        assert failed == (n < 50 or 100 * repeats > 50 * n) and not (failed and kept)


def test_languages_of_unseen_texts(spark):
    # Invented words of two made-up languages.
    r = random.Random(3)
    word = {"aa": lambda: "".join(r.choices(["ka", "lo", "mi", "na"], k=3)), "bb": lambda: "".join(r.choices(["str", "eng", "oth", "ick"], k=3))}
    make = lambda lang: " ".join(word[lang]() for _ in range(60))
    seen = docs(spark, [(i, make(lang), lang) for i in range(60) for lang in word] + [(None, "x", "aa"), (1, None, "bb"), (2, "y", None)])
    identifier = language_id.train(seen)
    assert all(identifier.identify([make(lang)])[0][::3] == (lang, True) for lang in word for _ in range(20))
    assert not identifier.identify(["zqzq wxwx vvqz zxqv qqqq"])[0][3]
    odd = docs(spark, ODD).select(language_id.identify(spark, identifier, F.col("text")).alias("f"), "text").select("text", "f.*")
    assert all((x.lang == "und") == (not re.search(r"[^\W\d_]", x.text or "")) and 0 <= x.score <= 1 for x in odd.collect())
    assert language_id.train(seen.limit(0)).identify(["kalomi"])[0][0] == "und"


def test_words_keep_their_combining_marks(spark):
    # Invented words in a script that writes vowels as marks.
    r = random.Random(4)
    make = lambda: " ".join("".join(r.choices(["कि", "लो", "मु", "ने", "स्त"], k=3)) for _ in range(60))
    identifier = language_id.train(docs(spark, [(i, make(), "hi") for i in range(60)]))
    assert all(identifier.identify([make()])[0][::3] == ("hi", True) for _ in range(20))


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, ["a", "b", "c", None][(i * i) % 4 if i % 3 else 0]) for i in range(3000)]
    rows += [(9001, None, None, "a"), (9002, "", None, "z"), (5, "w", None, "a"), (None, "w w", None, "b")]
    mixed = mixing.mix_sources(docs(spark, rows), n_words(F.col("text")))
    found = mixed.select("doc.source", "doc.doc_id", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mixed.select("doc.source", "doc.doc_id", "size", "source_size", "target", "copies").collect()))
    total = sum(r["size"] for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - 1.5 * total) < 1e-6 * total
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine) and mine[0].target <= 2 * mine[0].source_size
        assert abs(sum(r["size"] * r.copies for r in mine) - mine[0].target) <= 30


def test_templates_with_variable_fields_are_dropped_but_once(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"]
    rows = [(i, " ".join(prose(50 + i, 12)) + f"\nPosted on 2024-01-{i:02d} by {name} in the news of the day\n" + " ".join(prose(80 + i, 9)))
            for i, name in enumerate(names)]
    found = line_templates.drop_recurring_lines(docs(spark, rows + ODD[4:7])).select("doc.doc_id", "kept", "n_dropped", "doc.text").collect()
    assert len(found) == len(rows) + 3
    for r in found:
        if r.doc_id in range(1, 5) or (r.doc_id in (5, 6) and r.text and "Posted" in r.text):
            assert r.n_dropped == 1 and "Posted" not in r.kept and r.kept.count("\n") == 1
        if r.doc_id == 0 or not r.text:
            assert r.n_dropped == 0 and r.kept == r.text


@pytest.mark.parametrize("size", [20, 300, 1000])
def test_templates_with_recurring_field_values_are_dropped_at_any_size(spark, size):
    r = random.Random(size)
    rows = [(i, f"own{i} text\nThis message was sent by N{chr(97 + r.randrange(26))} from {r.choice(WORDS)} to all members of the list")
            for i in range(size)]
    found = line_templates.drop_recurring_lines(docs(spark, rows)).select("doc.doc_id", "n_dropped").collect()
    assert {r.doc_id for r in found if r.n_dropped == 0} == {0}


@pytest.mark.parametrize("size", [100, 1000, 10_000])
def test_ordinary_sentences_stay_and_notices_go_at_any_size(spark, size):
    """An invented sentence that one text in 400 has, and a notice that one in 50 of one source has."""
    rows = [
        (i, f"own{i} text" + "\nShe smiled at him." * (i % 800 < 2) + "\nWrite to us for help." * (i % 100 in (6, 56))
         + "\nMade by hand." * (i % 10 == 3), None, f"s{i % 2}")
        for i in range(size)
    ]
    found = line_templates.drop_recurring_lines(docs(spark, rows), source="source").select("doc.doc_id", "kept", "doc.text").collect()
    lost = {r.doc_id: set(r.text.split("\n")) - set(r.kept.split("\n")) for r in found}
    assert all("She smiled at him." not in lines for lines in lost.values())
    assert {i for i, lines in lost.items() if "Made by hand." in lines} == set(range(13, size, 10))
    if size > 100:
        assert {i for i, lines in lost.items() if "Write to us for help." in lines} == {i for i in range(7, size) if i % 100 in (6, 56)}


def test_long_texts_with_many_lost_lines(spark):
    lines = "\n".join(f"line {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)} here" for i in range(15_000))
    found = line_templates.drop_recurring_lines(docs(spark, [(i, f"{lines}\nown{i} text") for i in range(6)])).select("doc.doc_id", "kept").collect()
    assert {r.doc_id: len(r.kept) for r in found} == {i: len(lines) + 10 if i == 0 else 9 for i in range(6)}


def test_scanning_for_secrets_ends_on_long_digit_strings(vocabulary):
    started = time.monotonic()
    secret_scan.find("9" * 10_000 + "_x_1_y " + "57782765273721557395704271573512345678_x_1_y", vocabulary)
    assert time.monotonic() - started < 1


def test_base_secrets_equal_a_plain_reading(vocabulary):
    """Made-up assignments and keys, cut from random characters."""
    r = random.Random(9)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "=", ": ", " ", '"', "'", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "x", "é", "/+", "zz-._", "\n"]
    for _ in range(3000):
        text, expected = "".join(r.choices(parts, k=12)), []
        for order, (kind, pattern, part, least) in enumerate((
            ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
            ("access", r"(AKIA[A-Z0-9]+)", 1, 18), ("hex", r"([0-9a-f]+)", 1, 16),
        )):
            expected += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[part]) >= least]
        found = [span for span in secret_scan.find(text, vocabulary) if span[0] != "random"]
        assert found == [(kind, start, end) for start, _, kind, end in sorted(expected)]


@pytest.mark.parametrize("text", ["❤️", "\u0301\u0302", "123 !?", "\ufe0f"])
def test_texts_without_a_letter_have_no_language(text):
    identifier = language_id.Identifier({"xx": (["\x02\x02\x02a", "\x02\x02a\x03"], np.array([3, 3]))})
    assert identifier.identify([text])[0] == ("und", 0.0, None, False)


def test_similar_members_are_those_of_a_plain_comparison():
    """Variants of one text, some on either side of the least similarity."""
    r = random.Random(13)
    texts = []
    for i in range(150):
        words = list(BASE)
        for at in r.sample(range(300), r.randrange(4, 14)):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words))
    sets = [minhash.shingles(text) for text in texts]
    both = [(s, minhash.low_bits(minhash.minima(s)).view(np.uint64)) for s in sets]
    found = dict(minhash.similar_members(both[:100], both[100:], 75))
    for i, other in enumerate(sets[100:]):
        assert (i in found) == any(minhash.alike(s, other, 75) for s in sets[:100])
        assert i not in found or minhash.alike(sets[found[i]], other, 75)
    assert 5 < len(found) < 45


def test_near_duplicates_equal_brute_force_on_the_tables(spark, small_tables):
    rows = read(spark, small_tables, "documents").select("doc_id", "text").collect()
    sets, having, root = {r.doc_id: minhash.shingles(r.text or "") for r in rows}, defaultdict(list), {r.doc_id: r.doc_id for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for key in sorted(sets):
        shared = Counter(other for s in sets[key].tolist() for other in having[s])
        for other, n in shared.items():
            if 100 * n >= 75 * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((top(key), top(other)))
                root[b] = a
        for s in sets[key].tolist():
            having[s].append(key)
    found = near_duplicates(spark, small_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        key: (len(s), top(key), top(key) == key) for key, s in sets.items()
    }


def test_near_duplicates_of_short_sets_at_the_least_similarity(spark):
    """Pairs that share exactly three quarters of their shingles, from 3 of 4 on."""
    rows, shared = [], random.Random(11)
    for i in range(300):
        n = shared.choice([3, 6, 9, 12, 24, 48])
        words = [f"w{i}x{j}" for j in range(n + 4)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + [f"new{i}y{j}" for j in range(n // 3)]))]
    found = minhash.near_duplicates(docs(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_short_lines_and_lines_of_mostly_fields_are_dropped(spark):
    rows = [(i, f"own{i} text\nAll rights reserved.\nUpdated {i} May 2024 at 10:{i + 30}\n}}\n12 13 14 15 16") for i in range(1, 8)]
    found = line_templates.drop_recurring_lines(docs(spark, rows)).select("doc.doc_id", "kept", "doc.text").collect()
    assert {r.doc_id: r.kept for r in found} == {i: text if i == 1 else f"own{i} text\n}}\n12 13 14 15 16" for i, text in rows}


def test_long_equal_lines_are_dropped_from_their_second_document_on(spark):
    passage, sentence = " ".join(prose(7, 60)), " ".join(prose(8, 12))
    rows = [(i, f"own{i} text\n{passage}\n{sentence}") for i in (1, 2)]
    found = line_templates.drop_recurring_lines(docs(spark, rows)).select("doc.doc_id", "kept").collect()
    assert {r.doc_id: r.kept for r in found} == {1: rows[0][1], 2: f"own2 text\n{sentence}"}


def test_operators_take_empty_tables(spark):
    none = docs(spark, ODD).limit(0)
    for result in (
        minhash.near_duplicates(none), repeated_text.remove_repeated(none), merkle.compare_with_next(none),
        mixing.mix_sources(none, n_words(F.col("text"))), line_templates.drop_recurring_lines(none),
        none.select(repetition.repetition(F.col("text"))), none.select(Tokenizer(spark, rank_file()).round_trip(F.col("text"))),
    ):
        assert result.count() == 0


def test_tasks_leave_no_pieces_behind():
    """Spark keeps the processes of finished tasks, so what they still hold adds up."""
    bpe = load(Path(rank_file()).read_bytes())
    for block in byte_bpe._blocks_for(bpe, iter([pd.Series(["some words", None, "unheardofpieces"])])):
        bpe.encode(block)
        assert bpe.place_of
    assert not bpe.place_of and not len(bpe.ids)


def test_words_scored_in_parts_give_the_same_languages(monkeypatch):
    counts = {"aa": (["\x02\x02\x02a", "\x02\x02ab", "\x02aba"], np.array([3, 2, 1])), "bb": (["\x02\x02\x02b", "\x02\x02bc"], np.array([4, 1]))}
    texts = ["ab aba abc bc", "bcb bc b", "", "a b c d e f"]
    whole = language_id.Identifier(counts).measure(texts)
    monkeypatch.setattr(language_id, "WORDS_TOGETHER", 2)
    assert language_id.Identifier(counts).measure(texts) == whole
