"""Token alignment against a plain computation with the public tokenizer libraries."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import token_alignment as ta
from shoplens.llm.queries import aligned_tokens, read, tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCHEMA = "doc_id bigint, text string, id int, part string, sha string, pairs int, copies int, docs int"


@pytest.fixture(scope="module")
def tokenizers():
    byte_level = Tokenizer.from_file(tokenizer_file(FILES[0]))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))


def groups_of(text, tokenizers, tokens):
    """Groups of a text as pairs of id lists."""
    if not text:
        return []
    a = tokenizers[0].encode(" " + text, add_special_tokens=False).ids
    b = tokenizers[1].encode(text)
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for table, ids in zip(tokens, (a, b))):
        return []
    groups, rest = [], [list(zip(ids, table_ends(ids, table))) for table, ids in zip(tokens, (a, b))]
    cuts = sorted({end for _, end in rest[0]} & {end for _, end in rest[1]}, reverse=True)
    rest = [ids[::-1] for ids in rest]
    while cuts:
        cut, group = cuts.pop(), ([], [])
        for side, ids in zip(group, rest):
            while ids and ids[-1][1] <= cut:
                side.append(ids.pop()[0])
        groups.append(group)
    return groups


def table_ends(ids, table):
    return accumulate(len(table[i]) for i in ids)


def plain(rows, tokenizers, digest=lambda s: s):
    letters = {b: c for c, b in ta._byte_letters().items()}
    back = {c: b for b, c in letters.items()}
    vocabulary = tokenizers[0].get_vocab()
    tokens = (
        {i: bytes(back[c] for c in t) for t, i in vocabulary.items() if t != "<|endoftext|>"},
        ta.Pieces(open(tokenizer_file(FILES[1]), "rb").read()).tokens,
    )
    all_groups = [groups_of(text, tokenizers, tokens) for _, text in rows]
    links = [Counter((a, b) for xs, ys in groups for a in xs for b in ys) for groups in all_groups]
    docs = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    return sorted(
        (str(key), sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values()),
         sum(n * docs[p] for p, n in found.items()), sum(n for p, n in found.items() if docs[p] == best[p[0]]),
         digest(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
        for (key, _), groups, found in zip(rows, all_groups, links)
    )


def result(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


ODD = [
    (1, None), (2, ""), (3, " "), (4, "one"), (4, "one"), (None, "One  two\n\n three\t!"), (5, "é字😀🤷🏽‍♀️ naïve Ωmega"), (6, "a▁b"),
    (7, "<|endoftext|> </s> <0x41>"), (8, "\x00\x7f 　x"), (9, "1234567 x=y;z"), (10, "abab" * 300), (11, " lead"), (12, "end "),
    *[(100 + i, "copied words stay together") for i in range(50)],
]


@pytest.mark.parametrize("frequent, large", [(1 << 19, 4096), (5, 0), (0, 2)])
def test_odd_texts(spark, tokenizers, monkeypatch, frequent, large):
    monkeypatch.setattr(ta, "LARGE_GROUP", large)
    aligner = ta.Aligner(*(open(tokenizer_file(name), "rb").read() for name in FILES))
    expected = plain(ODD, tokenizers)
    assert [g for g in aligner.align([t or "" for _, t in ODD]).groups if g] == [
        row[-1] for row in sorted(expected, key=lambda r: [str(k) for k, _ in ODD].index(r[0])) if row[-1]
    ]
    df = spark.createDataFrame([(*row, 1, "x", "y", 2, 3, 4) for row in ODD], SCHEMA)
    found = ta.align_tokens(df, *map(tokenizer_file, FILES), written=str, frequent_pairs=frequent)
    assert result(found) == expected
    assert ta.align_tokens(df.limit(0), *map(tokenizer_file, FILES)).count() == 0


def test_long_texts_do_not_hang():
    aligner = ta.Aligner(*(open(tokenizer_file(name), "rb").read() for name in FILES))
    texts = ["a" * 300_000, " " * 300_000, "0123456789" * 30_000, "字" * 100_000]
    found = aligner.align(texts)
    assert (found.measures["n_a"] > 0).all()


def test_equals_a_plain_computation_on_the_tables(spark, small_tables, tokenizers):
    rows = [tuple(r) for r in read(spark, small_tables, "documents").select("doc_id", "text").collect()]
    expected = plain(rows, tokenizers, lambda groups: sha256(groups.encode()).hexdigest() if groups else "")
    found = aligned_tokens(spark, small_tables)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best", "groups_sha256"]
    assert result(found) == expected
