"""Find secrets in texts: by their form, and by how poorly a tokenizer compresses them.

Words, names and paths are made of long vocabulary entries; a random string
falls apart into tokens of one or two characters.  Long strings with few
characters per token are reported unless they are digests or identifiers,
which look random but give no access to anything.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_bpe import SPLIT

SPAN = "array<struct<kind:string,start:int,end:int>>"

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNED_LENGTH = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Strings tried for randomness.
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Digests of the usual lengths, in hexadecimal: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Form of names and paths: parts that are letters, capitalised letters or numbers.
IDENTIFIER = re.compile(r"[/_=+-]*(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++)(?:[/_=+-]+|(?=[A-Z0-9])|$))+")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CHARS_PER_TOKEN = 2.0


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(value: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether ``value`` has few characters per token and is no digest, UUID or name made of words."""
    def falls_apart(part: str) -> bool:
        return len(part) < chars_per_token * len(encoding.encode_ordinary(part))

    if len(value) in DIGEST_LENGTHS and DIGEST.fullmatch(value) or UUID.fullmatch(value) or not falls_apart(value):
        return False
    return not IDENTIFIER.fullmatch(value) or any(map(falls_apart, PART.findall(value)))


def find(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start; at one start in the order assign, access, hex, random."""
    spans = [
        (m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH
    ]
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    spans += [
        (m.start(), 3, "random", m.end()) for m in LONG.finditer(text) if is_random(m[0], encoding, chars_per_token)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def find_secrets(spark: SparkSession, text: Column, rank_file: str, chars_per_token: float = CHARS_PER_TOKEN) -> Column:
    """Column of the spans (kind, start, end) of secrets in a text, in characters, end exclusive.

    Kinds: ``assign`` (a value assigned to a name like password), ``access``
    (a cloud access key), ``hex`` (16 or more hexadecimal digits) and
    ``random`` (a string of 20 or more characters that the vocabulary in
    ``rank_file`` compresses to fewer than ``chars_per_token`` characters per
    token).  Spans of different kinds may overlap.  A null text has none.
    """
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.pandas_udf(SPAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = vocabulary(ranks.value)
        for texts in batches:
            yield pd.Series(
                [
                    [{"kind": k, "start": a, "end": b} for k, a, b in find(t or "", encoding, chars_per_token)]
                    for t in texts
                ],
                dtype=object,
            )

    return scan(text)


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
