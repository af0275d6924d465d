"""Merkle-tree fingerprints of documents.

A document is a tree: sections (parted by blank lines) hold paragraphs
(lines), and paragraphs hold leaves of a few words.  The words themselves say
where a leaf ends, so an inserted word changes the leaf that it is in and leaves
those after it as they were.  A leaf's digest is a hash of its words, and every
other node's digest is a hash of its children's.  The root alone tells whether
two texts are equal; below it, only branches with different digests need a look
to find an edit.

A fingerprint is the tree written as text::

    root|section:paragraph=leaf leaf,paragraph=leaf;section:...

A leaf's digest is followed by its number of words less one, as a hexadecimal
digit, so that likeness can count words.
The root is a SHA-256 of the whole text together with the sections' digests,
so it also differs when only white space does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import number_in_order

#: Words of a leaf on average, and at most.
LEAF_WORDS = 4
MOST_LEAF_WORDS = 16


def _digest(value: Column) -> Column:
    """Eight hexadecimal digits."""
    return F.substring(F.lpad(F.hex(F.xxhash64(value)), 16, "0"), 1, 8)


def fingerprint(text: Column, leaf_words: int = LEAF_WORDS) -> Column:
    """Fingerprint of ``text``; a null text counts as empty, and an empty one has only a root."""
    text = F.coalesce(text, F.lit(""))
    leaf = F.lit(rf"\S++(?: \S++){{0,{MOST_LEAF_WORDS - 1}}}+")

    def with_gap(word: Column) -> Column:
        """A word and what parts it from the next: a line feed if it is the last of its leaf."""
        return F.concat(word, F.when(F.pmod(F.xxhash64(word), F.lit(leaf_words)) == 0, "\n").otherwise(" "))

    def node(mark: str):
        return lambda children: F.concat(_digest(children), F.lit(mark), children)

    def nodes(children: Column, mark: str, between: str) -> Column:
        """Digests of the nodes that have children, each before its children."""
        # Each step binds its values to a lambda's variable; written out more than once, they would be computed as often.
        return F.array_join(F.transform(F.filter(children, lambda one: one != ""), node(mark)), between)

    def leaf_node(words: Column) -> Column:
        return F.concat(_digest(words), F.hex(F.length(words) - F.length(F.replace(words, F.lit(" ")))))

    def paragraph(line: Column) -> Column:
        words = F.transform(F.regexp_extract_all(line, F.lit(r"\S++"), F.lit(0)), with_gap)
        return F.array_join(F.transform(F.regexp_extract_all(F.array_join(words, ""), leaf, F.lit(0)), leaf_node), " ")

    def section(part: Column) -> Column:
        return nodes(F.transform(F.split(part, "\n"), paragraph), "=", ",")

    sections = nodes(F.transform(F.split(text, r"\n[ \t\r]*+\n"), section), ":", ";")
    return F.concat(F.sha2(text, 256), F.lit("|"), sections)


def leaves(print_: Column) -> Column:
    """The leaves of a fingerprint, each as often as it occurs."""
    return F.regexp_extract_all(print_, F.lit("[= ]([0-9A-F]{9})"), F.lit(1))


def _words(leaf: Column) -> Column:
    """Number of words of a leaf, from its last digit."""
    return F.instr(F.lit("0123456789ABCDEF"), F.substring(leaf, 9, 1))


def words_of(x: Column) -> Column:
    return F.aggregate(x, F.lit(0), lambda total, leaf: total + _words(leaf))


def in_common(x: Column, y: Column) -> Column:
    """Number of words in the leaves that two arrays share, repeats included."""
    both = F.sort_array(F.concat(F.transform(x, lambda leaf: F.concat(leaf, F.lit("+"))), F.transform(y, lambda leaf: F.concat(leaf, F.lit("-")))))

    # Of equal leaves, those of x come first; each of y then takes one of them.
    def step(seen: Column, one: Column) -> Column:
        leaf, first = F.left(one, F.lit(9)), F.endswith(one, F.lit("+"))
        left = F.when(leaf == seen["leaf"], seen["left"]).otherwise(0)
        return F.struct(
            leaf.alias("leaf"), F.when(first, left + 1).otherwise(F.greatest(left - 1, F.lit(0))).alias("left"),
            (seen["common"] + F.when(~first & (left > 0), _words(one)).otherwise(0)).alias("common"),
        )

    start = F.struct(F.lit("").alias("leaf"), F.lit(0).alias("left"), F.lit(0).alias("common"))
    return F.aggregate(both, start, step, lambda seen: seen["common"])


def _lacking(x: Column, y: Column) -> Column:
    """Nodes of ``y`` with a digest that no node of ``x`` has; of equal ones, the first.

    Both are arrays of structs that start with ``digest``.  Sorted together, a
    node that is new stands behind another digest, so no node is searched for.
    """
    def tagged(nodes: Column, side: int) -> Column:
        return F.transform(nodes, lambda node: F.struct(node["digest"].alias("digest"), F.lit(side).alias("side"), node.alias("node")))

    def new(both: Column) -> Column:
        return F.filter(both, lambda one, at: (one["side"] == 1) & ~F.get(both, at - 1)["digest"].eqNullSafe(one["digest"]))

    # The sorted array is bound to a lambda's variable, so it is sorted once.
    found = F.transform(F.array(F.sort_array(F.concat(tagged(x, 0), tagged(y, 1)))), new)
    return F.transform(found[0], lambda one: one["node"])


def differences(a: Column, b: Column) -> Column:
    """Places ``section.paragraph``, from 1, of the paragraphs that only one of two fingerprints has.

    The trees are compared from the root down.  Nodes are matched by their
    digests wherever they stand, and only what is below unmatched sections is
    looked at, so text that has only moved is no difference.  A paragraph that
    changed in its place is given once, and of equal new ones the first.
    Sections and paragraphs without words have no node and are not counted.
    """
    def sections(print_: Column) -> Column:
        parts = F.filter(F.split(F.substring_index(print_, "|", -1), ";"), lambda part: part != "")
        return F.transform(parts, lambda part, at: F.struct(
            F.left(part, F.lit(8)).alias("digest"), (at + 1).alias("section"), F.substring(part, 10, 2**31 - 1).alias("below")
        ))

    def paragraphs(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda one: F.transform(F.split(one["below"], ","), lambda part, at: F.struct(
            F.left(part, F.lit(8)).alias("digest"), one["section"].alias("section"), (at + 1).alias("paragraph")
        ))))

    x, y = sections(a), sections(b)
    sides = F.struct(paragraphs(_lacking(y, x)).alias("a"), paragraphs(_lacking(x, y)).alias("b"))
    found = F.transform(F.array(sides), lambda both: F.concat(_lacking(both["b"], both["a"]), _lacking(both["a"], both["b"])))[0]
    places = F.array_sort(F.array_distinct(F.transform(
        found, lambda one: F.struct(one["section"].alias("section"), one["paragraph"].alias("paragraph"))
    )))
    equal = F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1)
    return F.when(equal, F.array().cast("array<string>")).otherwise(
        F.transform(places, lambda one: F.concat_ws(".", one["section"], one["paragraph"]))
    )


def likeness(table: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the likeness, from 0 to 1, of pairs of fingerprint columns: 1 for equal roots, else the share of words in leaves that they have in common, repeats included.

    ``pairs`` maps new column names to the two columns each.  Two different
    texts without any word have a likeness of 0.
    """
    # Leaves are columns of their own, so Spark takes them from a fingerprint once.
    used = sorted({name for pair in pairs.values() for name in pair})
    table = table.withColumns({f"leaves of {name}": leaves(F.col(name)) for name in used})
    table = table.withColumns({f"words of {name}": words_of(F.col(f"leaves of {name}")) for name in used})

    def of(a: str, b: str) -> Column:
        x, y = F.col(f"leaves of {a}"), F.col(f"leaves of {b}")
        total = F.col(f"words of {a}") + F.col(f"words of {b}")
        equal = F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1)
        return F.when(equal, 1.0).when(total == 0, 0.0).otherwise(2.0 * in_common(x, y) / total)

    return table.withColumns({name: of(*pair) for name, pair in pairs.items()}).drop(
        *[f"{part} of {name}" for name in used for part in ("leaves", "words")]
    )


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, the same document after an edit, and compare with the next document.

    The next document is the one that follows in descending order of ``key``
    (after the last, the first).  The edit replaces the last half of a text,
    rounded down, by as many characters from the start of the next text, or by
    all of it if it is shorter.

    Returns one row per row of ``docs``: the key, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``
    and ``edited_at``, the places of the edit by ``differences``.  A null text counts as empty; null keys come last.  Rows
    with equal keys and different texts follow each other in the order of a
    hash of their texts; rows equal in both have the same next document and
    so the same result.  A document that stands alone is its own next one.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # As one value, a key and a version can be compared even where the key is null.
    docs = docs.select(F.struct("key", F.xxhash64("text").alias("version")).alias("name"), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    places = number_in_order(
        docs.select("name", half.alias("half")).distinct(),
        [F.desc_nulls_last("name.key"), F.asc("name.version")], "place",
    )
    last = places.agg(F.max("place")).scalar()
    # Each document is asked for the start of its text by the one before it.
    asked = places.select(
        F.col("name").alias("for"), "half",
        F.when(F.col("place") == last, F.lit(1)).otherwise(F.col("place") + 1).alias("place"),
    ).join(places.select(F.col("name").alias("of"), "place"), "place").drop("place")
    given = docs.join(asked, F.col("name") == F.col("of")).select(
        "for", F.expr("substring(text, 1, half)").alias("start"), fingerprint(F.col("text")).alias("next_fingerprint")
    ).dropDuplicates(["for"])
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 2)"), F.col("start"))
    prints = docs.join(given, F.col("name") == F.col("for")).select(
        F.col("name.key").alias("key"), F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"),
        "next_fingerprint", fingerprint(F.col("text")).alias("fingerprint"),
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return likeness(prints, {
        "near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "next_fingerprint")
    }).select(
        F.col("key").alias(key), "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        differences(F.col("fingerprint"), F.col("edited_fingerprint")).alias("edited_at"),
    )
